"""Streaming jobs. Each resumes from its checkpoint when rerun with the same ``out_dir``.

``files_per_batch`` limits the micro-batch size; by default a batch includes all pending files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.panel.prices import RENTALS
from hearthstat.panel.star import Panel
from hearthstat.sources.price_download import count_outcomes_by_file
from hearthstat.sources.tables import Tables
from hearthstat.storage.workspace import Workspace
from hearthstat.streaming import deliveries, downloads


def _read_rental_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> Panel:
    stream = Tables(spark, data_dir).stream("observation_updates", files_per_batch)
    return Panel.around(stream, data_dir).of(RENTALS)


def stream_price_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new raw price lines, quarantine invalid ones, and return outcome counts per file."""
    lines = Tables(spark, data_dir).stream("price_lines", files_per_batch)
    path = Workspace(spark, out_dir).path_of("live_price_lines")
    return count_outcomes_by_file(downloads.ingest_line_stream(lines, path))


def stream_rental_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich new rentals with place and indicator data and append them to the dashboard table."""
    rentals = _read_rental_stream(spark, data_dir, files_per_batch)
    return deliveries.append_to_panel(rentals, Workspace(spark, out_dir))


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest price per series, handling late, duplicate and corrected rows."""
    stream = Tables(spark, data_dir).stream("observation_updates", files_per_batch)
    return deliveries.upsert_latest_values(stream, Workspace(spark, out_dir))


def stream_metro_monthly_rent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update monthly rent statistics per metro, deduplicating redelivered rows."""
    rentals = _read_rental_stream(spark, data_dir, files_per_batch)
    return deliveries.update_metro_monthly_stats(rentals, Workspace(spark, out_dir))


def stream_delivery_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track daily counts of missing values, null keys and unknown regions, and maximum data age."""
    tables = Tables(spark, data_dir)
    stream = tables.stream("observation_updates", files_per_batch)
    workspace = Workspace(spark, out_dir)
    return deliveries.monitor_quality(
        stream, tables["indicators"], tables["regions"], workspace
    )


def stream_price_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    factor: float = 2.0,
) -> DataFrame:
    """Alert once per new price more than ``factor`` times above or below the last stored price."""
    tables = Tables(spark, data_dir)
    stream = tables.stream("observation_updates", files_per_batch)
    workspace = Workspace(spark, out_dir)
    return deliveries.append_jump_alerts(
        stream, tables["observations"], workspace, factor
    )
