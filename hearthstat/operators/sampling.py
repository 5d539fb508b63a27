"""Deterministic samples and splits that depend only on the input and the seed.

``DataFrame.sample`` and ``randomSplit`` depend on row position within a partition, so their
results change with the cluster size and even with a retried shuffle. These functions use a hash in
the ``row_key`` column instead, which differs even between duplicate rows. Input that already has
this column needs no shuffle. Otherwise duplicates are counted first, which requires one.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.values import deterministic_uniform
from hearthstat.operators.copies import collapse_duplicates, explode_numbered_copies

ROW_KEY = "row_key"


def with_row_keys(df: DataFrame) -> DataFrame:
    """Add ``row_key`` if it is missing, by hashing each row with its index among its duplicates."""
    if ROW_KEY in df.columns:
        return df
    numbered_df = explode_numbered_copies(collapse_duplicates(df), ROW_KEY)
    return numbered_df.withColumn(ROW_KEY, F.xxhash64(*numbered_df.columns))


def sample_rows(
    df: DataFrame, fraction: float, seed: int, *salt_cols: str
) -> DataFrame:
    """Sample each row, including each duplicate, independently with probability ``fraction``.

    Rows with the same row key are sampled independently if they differ in ``salt_cols``.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}.")
    sampled_df = with_row_keys(df).where(
        deterministic_uniform(seed, ROW_KEY, *salt_cols) < fraction
    )
    return sampled_df.select(*df.columns)


def split_rows(
    df: DataFrame,
    weights: Mapping[str | int, float],
    seed: int,
    output_col: str = "split",
) -> DataFrame:
    """Add ``output_col``, a split label from ``weights`` drawn independently per row and duplicate."""
    if not weights or min(weights.values()) < 0 or not any(weights.values()):
        raise ValueError(
            f"The weights must be non-negative and not all zero: {dict(weights)}"
        )
    *thresholds, total = accumulate(weights.values())
    uniform = deterministic_uniform(seed, ROW_KEY)
    split_index = sum(
        ((uniform >= threshold / total).cast("int") for threshold in thresholds),
        F.lit(0),
    )
    split_label = F.array(*map(F.lit, weights))[split_index]
    return with_row_keys(df).select(*df.columns, split_label.alias(output_col))
