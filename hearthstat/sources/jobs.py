"""Jobs that ingest raw downloads and stored pages."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthstat.sources import metro_pages, price_download, region_extracts
from hearthstat.sources.tables import Tables
from hearthstat.storage.workspace import Workspace


def _ingest_price_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    table = Workspace(spark, out_dir).table(price_download.LINES_TABLE)
    return price_download.ingest_lines(Tables(spark, data_dir)["price_lines"], table)


def price_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw price download into a typed table and quarantine malformed lines."""
    return price_download.get_loaded_prices(
        _ingest_price_lines(spark, data_dir, out_dir)
    )


def price_csv_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every line quarantined by the price load, with its rejection reason."""
    return price_download.get_rejected_lines(
        _ingest_price_lines(spark, data_dir, out_dir)
    )


def price_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each price file's column types to detect mismatches with the declared schema."""
    return price_download.infer_column_types(Tables(spark, data_dir)["price_lines"])


def region_extract_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one region table per extract date from retried and overlapping pages."""
    pages = Tables(spark, data_dir)["region_pages"]
    return region_extracts.ingest_extracts(pages, Workspace(spark, out_dir))


def region_snapshot_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_date: str = region_extracts.SNAPSHOT_DATE,
) -> DataFrame:
    """Save the region table as a dated CSV snapshot and read it back, as a later run would."""
    workspace = Workspace(spark, out_dir)
    snapshot_day = datetime.date.fromisoformat(snapshot_date)
    region_extracts.save_snapshot(
        Tables(spark, data_dir)["regions"], workspace, snapshot_day
    )
    return region_extracts.load_snapshot(workspace, snapshot_day)


def metro_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every data row from each stored page's ranking table."""
    return metro_pages.explode_table_rows(
        metro_pages.scrape_pages(Tables(spark, data_dir)["metro_pages"])
    )


def metro_list_head_tail(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Return the first and last names scraped from each page, to check it was fully parsed."""
    scraped = metro_pages.scrape_pages(Tables(spark, data_dir)["metro_pages"])
    return metro_pages.get_first_and_last_names(scraped, n)


def metro_vocabulary_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect the metro names from all stored pages and save them as a CSV list."""
    pages = Tables(spark, data_dir)["metro_pages"]
    return metro_pages.save_metro_list(pages, Workspace(spark, out_dir))
