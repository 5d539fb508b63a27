"""Ordered row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import Staged, checkpoint, stage
from hearthstat.session import group_limit


def with_row_number(
    table: Staged, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add each row's zero-based row number within its group as ``output_col``.

    ``group_col`` must not be null, and ``order_by`` must define a total order. A table too large
    for one window is range-partitioned. Each partition is numbered independently and offset by
    the group's row count in the preceding partitions.
    """
    n_partitions = -(-table.n_rows // group_limit(table.rows.sparkSession))
    if n_partitions <= 1:
        row_index = (
            F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by)) - 1
        )
        return table.rows.withColumn(output_col, row_index.cast("bigint"))

    partitioned_df = table.rows.repartitionByRange(n_partitions, group_col, *order_by)
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    partition_counts = partitioned_df.groupBy(group_col, "_range").count()
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("count")
    offsets = stage(
        partition_counts.select(group_col, "_range", offset.alias("_before"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(group_col, "_range").orderBy(*order_by))
        - 1
    )
    return join_lookup(partitioned_df, offsets, [group_col, "_range"]).select(
        *table.rows.columns, (F.col("_before") + local_index).alias(output_col)
    )
