"""Ingest dated region extracts from paginated CSV, and save and load region CSV snapshots."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions import csv_text
from hearthstat.operators.staging import checkpoint
from hearthstat.sources.tables import SCHEMAS
from hearthstat.storage.csv_files import read_csv
from hearthstat.storage.workspace import Workspace

FIELDS = ("region_id", "region_type", "region")
EXTRACTS_TABLE = "region_extracts"
QUARANTINE_TABLE = "region_quarantine"
SNAPSHOT_DATE = "2022-12-31"

_PAGE_KEY = ("extract_date", "page_no", "page_id")


def validate_records(pages: DataFrame) -> DataFrame:
    """Parse the latest version of each page into records, setting ``reason`` on invalid ones.

    An unparseable page yields a single row with record number 0 and the whole body as its record.
    A valid ``region_id`` consists of digits with an optional leading minus sign.
    """
    latest_pages = pages.groupBy("extract_date", "page_no").agg(
        F.expr("max(page_id) AS page_id"), F.expr("max_by(body, page_id) AS body")
    )
    page_error = F.expr(f"""CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN records IS NULL THEN 'unclosed_quote'
            WHEN get(records, 0) <> '{",".join(FIELDS)}' THEN 'no_header'
        END""")
    records = (
        latest_pages.withColumn("records", csv_text.split_records(F.col("body")))
        .withColumn("page_fault", page_error)
        .selectExpr(
            *_PAGE_KEY,
            "page_fault",
            "posexplode(if(page_fault IS NULL, records, array(body))) AS (record_no, record)",
        )
        .where("page_fault IS NOT NULL OR (record_no > 0 AND record <> '')")
        .withColumn("fields", csv_text.split_fields(F.col("record")))
    )
    typed_df = records.withColumns(
        {
            "region_id": csv_text.to_integer(csv_text.get_field("fields", 0)),
            "region_type": csv_text.get_field("fields", 1),
            "region": csv_text.get_field("fields", 2),
        }
    )
    reason = f"""CASE
        WHEN page_fault IS NOT NULL THEN page_fault
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN size(fields) <> {len(FIELDS)} THEN 'field_count'
        WHEN region_id IS NULL OR startswith(fields[0], '+') THEN 'bad_region_id'
    END AS reason"""
    return typed_df.selectExpr(*_PAGE_KEY, "record_no", "record", *FIELDS, reason)


def assemble_extracts(validated_df: DataFrame) -> DataFrame:
    """Keep the last valid record per extract date and region, by page and record number."""
    last_record = F.expr(
        "max_by(struct(region_type, region), struct(page_no, record_no)) AS last"
    )
    return (
        validated_df.where("reason IS NULL")
        .groupBy("extract_date", "region_id")
        .agg(last_record)
        .select("extract_date", "region_id", "last.*")
    )


def read_extracts(pages: DataFrame) -> DataFrame:
    """Parse the raw pages into extracts without writing any output."""
    return assemble_extracts(validate_records(pages))


def ingest_extracts(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Write one snapshot per extract date and quarantine invalid records."""
    validated_df = checkpoint(validate_records(pages))
    rejected_df = validated_df.where("reason IS NOT NULL").drop(*FIELDS)
    workspace.table(QUARANTINE_TABLE).replace(rejected_df)
    extracts = workspace.table(EXTRACTS_TABLE).replace(
        assemble_extracts(validated_df), partition_by="extract_date"
    )
    return extracts.select("extract_date", *FIELDS)


def list_extract_dates(extracts: DataFrame) -> list[datetime.date]:
    """Return the extract dates in ascending order. There is at most one extract per day."""
    return sorted(
        row.extract_date for row in extracts.select("extract_date").distinct().collect()
    )


def get_latest_extract(extracts: DataFrame) -> tuple[datetime.date | None, DataFrame]:
    """Return the latest extract's date and regions, or ``None`` and no rows if there is none."""
    max_date = max(list_extract_dates(extracts), default=None)
    return max_date, extracts.where(F.col("extract_date") == F.lit(max_date)).select(
        *FIELDS
    )


def save_snapshot(
    regions: DataFrame, workspace: Workspace, snapshot_date: datetime.date
) -> None:
    """Write the CSV snapshot for a date. Fails before committing if any ``region_id`` is null."""
    non_null_id = F.expr(
        "coalesce(region_id, raise_error('A region has no region_id.'))"
    )
    validated_df = regions.select(*FIELDS).withColumn("region_id", non_null_id)
    workspace.export_csv(_snapshot_name(snapshot_date), validated_df)


def load_snapshot(workspace: Workspace, snapshot_date: datetime.date) -> DataFrame:
    """Read the snapshot for a date. Empty strings and the null token are read as null."""
    path = workspace.folder(_snapshot_name(snapshot_date)).latest().path
    return read_csv(workspace.spark, path, SCHEMAS["regions"], csv_text.NULL_TOKEN)


def _snapshot_name(snapshot_date: datetime.date) -> str:
    return f"region_snapshots/{snapshot_date.isoformat()}"
