"""Operators for counted rows, where ``copies`` is the number of duplicates a row represents.

Jobs keep duplicates collapsed for as long as possible, because a counted row costs the same
regardless of its count. Rows are only exploded when the output needs the individual duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.staging import checkpoint, deal_by, stage
from hearthstat.session import group_limit, shuffle_partitions, tasks_for

COPIES_COLUMN = "copies"


def sum_copies(alias: str, condition: str = "true") -> Column:
    """Return an aggregate summing ``copies`` over rows that match a SQL condition; never null."""
    return F.expr(f"coalesce(sum(if({condition}, {COPIES_COLUMN}, 0)), 0) AS `{alias}`")


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record their count in ``copies``, summing any existing counts."""
    group_cols = [column for column in df.columns if column != COPIES_COLUMN]
    total_copies = F.sum(COPIES_COLUMN) if COPIES_COLUMN in df.columns else F.count("*")
    return df.groupBy(*group_cols).agg(total_copies.alias(COPIES_COLUMN))


def collapse_and_checkpoint(df: DataFrame) -> DataFrame:
    """Collapse duplicates and checkpoint, minimising the size of data that is read repeatedly."""
    return checkpoint(collapse_duplicates(df))


def collapse_and_partition_by(
    counted_df: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> DataFrame:
    """Collapse and checkpoint counted rows into bounded-size partitions, co-located by ``keys``.

    Each row counts ``row_weight`` times towards the per-task and per-key limits, leaving headroom
    for a later step to explode or widen it. A key over the limit is salted into buckets that fit
    within it, after its duplicates have been pre-aggregated.
    """
    df = checkpoint(counted_df)
    key_hash = F.xxhash64(*keys).alias("_key")
    max_group_size = group_limit(df.sparkSession)
    key_sizes_df = checkpoint(
        df.groupBy(key_hash).agg(F.expr(f"{row_weight} * count(*) AS size"))
    )
    total_size, max_key_size = key_sizes_df.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    if tasks_for(df.sparkSession, total_size) == 1:
        return collapse_and_checkpoint(df)
    if max_key_size <= max_group_size:
        return collapse_and_checkpoint(deal_by(df, keys, total_size))

    bucket_counts_df = key_sizes_df.selectExpr(
        "_key", f"ceil(size / {max_group_size}) AS _n_pieces"
    )
    keyed_df = df.select("*", key_hash)
    hot_keys_df = stage(bucket_counts_df.where("_n_pieces > 1")).for_join()
    salt = F.pmod(F.hash(*df.drop(COPIES_COLUMN).columns), "_n_pieces").alias("_piece")
    salted_df = collapse_duplicates(keyed_df.join(hot_keys_df, "_key")).select(
        *df.columns, salt
    )
    unsalted_df = keyed_df.join(hot_keys_df, "_key", "left_anti").selectExpr(
        *df.columns, "0L AS _piece"
    )
    return collapse_and_checkpoint(
        deal_by(unsalted_df.unionByName(salted_df), [*keys, "_piece"], total_size)
    ).drop("_piece")


def explode_copies(counted_df: DataFrame) -> DataFrame:
    """Explode each counted row into ``copies`` identical rows, without a shuffle."""
    return counted_df.selectExpr(
        "*", f"explode(sequence(1L, {COPIES_COLUMN})) AS _copy"
    ).drop(COPIES_COLUMN, "_copy")


def explode_numbered_copies(counted_df: DataFrame, index_col: str) -> DataFrame:
    """Explode each counted row, numbering its copies from 1 in ``index_col``.

    Rows with very large counts are split into chunks and repartitioned to avoid skew.
    """
    spark = counted_df.sparkSession
    chunk_size = group_limit(spark)
    low_count_df = counted_df.where(f"{COPIES_COLUMN} <= {chunk_size}").selectExpr(
        "*", "1L AS _first"
    )
    high_count_df = (
        counted_df.where(f"{COPIES_COLUMN} > {chunk_size}")
        .selectExpr(
            "*", f"explode(sequence(1L, {COPIES_COLUMN}, {chunk_size}L)) AS _first"
        )
        .repartition(shuffle_partitions(spark), "_first", *counted_df.columns)
    )
    index_expr = f"explode(sequence(_first, least({COPIES_COLUMN}, _first + {chunk_size - 1}))) AS {index_col}"
    return (
        low_count_df.unionByName(high_count_df)
        .selectExpr("*", index_expr)
        .drop(COPIES_COLUMN, "_first")
    )
