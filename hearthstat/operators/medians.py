"""Exact medians for groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This is the
fastest option for typical groups but fails for very large ones. Clamping values to a bracket
(lower and upper bounds) around the median does not change it, so each oversized group is first
clamped to a bracket with few distinct values. The bracket is found with histograms, which use
map-side aggregation and narrow it by a factor of thousands per pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.operators.copies import COPIES_COLUMN
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import Staged, checkpoint, stage
from hearthstat.session import group_limit

_BUCKETS = 4096
# greatest and least skip nulls, so values in groups without a bracket are unchanged.
_CLAMP_SQL = "greatest(_low, least(_high, {}))"
# Upper bound on the number of distinct values. Whole-dollar prices have low cardinality
# regardless of the row count, so they rarely need narrowing.
_MAX_DISTINCT_SQL = "least(count(*), if(every(_value = rint(_value)), max(_value) - min(_value) + 1, NULL))"


def grouped_median(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    *also: Column,
    value: str = "value",
    all_small: bool = False,
) -> DataFrame:
    """Return each group's exact median of ``value`` as ``name``, plus the aggregates in ``also``.

    Values must be finite. Rows are weighted by ``COPIES_COLUMN`` if it is present. For an even
    count, the median is the mean of the two middle values. ``rows`` is scanned more than once, so
    checkpoint it first if it is expensive to compute. If every group is known to be within the
    per-task row limit, set ``all_small`` to scan it only once.
    """
    group_key = F.struct(*keys).alias("_group")
    frequency = COPIES_COLUMN if COPIES_COLUMN in rows.columns else "1"
    weighted_df = rows.select(
        group_key, F.expr(f"{value} AS _value"), F.expr(f"{frequency} AS _weight")
    )
    brackets = None if all_small else _find_median_brackets(weighted_df)
    if brackets is not None:
        rows = join_lookup(rows.select("*", group_key), brackets, ["_group"], "left")
        value = _CLAMP_SQL.format(value)
    median = F.expr(f"percentile({value}, 0.5, {frequency}) AS {name}")
    # This aggregation sorts by its keys, and a leading hash short-circuits most comparisons.
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(median, *also)
        .drop("_hash")
    )


def _find_median_brackets(weighted_df: DataFrame) -> Staged | None:
    """For each oversized group, find a range that contains the median and few distinct values."""
    is_too_wide = F.expr(
        f"_size > {group_limit(weighted_df.sparkSession)} AND _low < _high"
    )
    ranges = weighted_df.groupBy("_group").agg(
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
        F.expr(f"{_MAX_DISTINCT_SQL} AS _size"),
    )
    pending_df = checkpoint(ranges.where(is_too_wide))
    result_df = None
    while not pending_df.isEmpty():
        narrowed_df = checkpoint(
            _narrow_brackets(join_lookup(weighted_df, stage(pending_df), ["_group"]))
        )
        converged_df = narrowed_df.where(~is_too_wide).drop("_size")
        result_df = (
            converged_df if result_df is None else result_df.unionByName(converged_df)
        )
        pending_df = narrowed_df.where(is_too_wide)
    return None if result_df is None else stage(result_df)


def _narrow_brackets(bracketed_df: DataFrame) -> DataFrame:
    """Narrow each bracket to the histogram bucket that contains the group's median."""
    clamped_value = F.expr(_CLAMP_SQL.format("_value"))
    bucket = F.width_bucket("_value", "_low", "_high", _BUCKETS)
    histogram = bracketed_df.groupBy("_group", bucket).agg(
        F.min("_value").alias("start"),
        F.min(clamped_value).alias("least"),
        F.max(clamped_value).alias("greatest"),
        F.sum("_weight").alias("weight"),
        F.expr(_MAX_DISTINCT_SQL).alias("size"),
    )
    group_window = Window.partitionBy("_group")
    median_buckets = histogram.withColumns(
        {
            "through": F.sum("weight").over(group_window.orderBy("start")),
            "total": F.sum("weight").over(group_window),
        }
    ).where("2 * through >= total AND 2 * (through - weight) <= total")
    # If the median falls between two buckets, the middle values are the lower bucket's maximum
    # and the upper bucket's minimum.
    return median_buckets.groupBy("_group").agg(
        F.expr("if(count(*) = 1, min(least), min(greatest)) AS _low"),
        F.expr("if(count(*) = 1, max(greatest), max(least)) AS _high"),
        F.expr("if(count(*) = 1, sum(size), 0) AS _size"),
    )
