"""Streaming ingestion of raw price lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthstat.sources.price_download import validate_lines
from hearthstat.streaming.batches import run_available_now


def ingest_line_stream(lines: DataFrame, path: str) -> DataFrame:
    """Append validated lines to ``path``, partitioned by outcome, and return the full table.

    Spark's file sink commits a batch's prices and quarantined lines atomically and exactly once.
    """
    validated_df = validate_lines(lines)
    writer = (
        validated_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path)
    )
    run_available_now(writer, f"{path}/_stream")
    return lines.sparkSession.read.schema(validated_df.schema).parquet(path)
