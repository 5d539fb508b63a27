"""Helpers for writing micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hearthstat.operators.joins import join_null_safe
from hearthstat.storage.table import StoredTable


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data that has arrived since the checkpoint, blocking until the query ends."""
    configured = writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    )
    configured.start().awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> DataFrame:
    """Call ``write_batch`` with each micro-batch and its label, then return the target table.

    On restart, Spark replays the unfinished batch with the same label, so a write that passes the
    label to the table is idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"batch{batch_id}")
    )
    run_available_now(writer, f"{table.path}/_stream")
    if not table.exists():
        write_batch(stream.sparkSession.createDataFrame([], stream.schema), "empty")
    return table.read()


def append_deduplicated(
    df: DataFrame, table: StoredTable, label: str, near: str
) -> DataFrame:
    """Append the distinct rows that are not already in the table, and return them.

    Duplicates are removed however far apart they arrive, without unbounded executor state.
    ``near`` names a non-null column used to prune the scan: only stored rows between the batch's
    minimum and maximum of that column are read.
    """
    new_df = df.distinct()
    if table.exists():
        # Collect the bounds as strings to avoid time zone conversion in Python.
        [(low, high)] = df.selectExpr(
            f"string(min({near}))", f"string(max({near}))"
        ).collect()
        data_type = df.schema[near].dataType
        in_range = F.col(near).between(
            F.lit(low).cast(data_type), F.lit(high).cast(data_type)
        )
        new_df = join_null_safe(
            new_df, table.read().where(in_range), df.columns, "left_anti"
        )
    return table.append(new_df, label)
