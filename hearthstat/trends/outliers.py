"""Price outlier detection within peer groups, using the median absolute deviation (MAD)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.copies import (
    COPIES_COLUMN,
    collapse_and_checkpoint,
    sum_copies,
)
from hearthstat.operators.joins import hot_keys, join_lookup
from hearthstat.operators.medians import grouped_median
from hearthstat.operators.staging import stage
from hearthstat.panel.star import Panel

_PEER_GROUP_KEY = ("indicator_id", "metro", "year")
_PRICE_KEY = ("indicator_id", "metro", "region_id", "date")
_ABS_DEVIATION_EXPR = "abs(value - peer_median)"


def find_peer_outliers(panel: Panel, min_peers: int, threshold: float) -> DataFrame:
    """Return prices more than ``threshold`` MADs from their peer group's median.

    Peer groups are keyed by indicator, metro and year. Rows are deduplicated, and groups with
    fewer than ``min_peers`` values or a zero MAD are skipped. The prices are scanned twice: once
    to build the value counts used for both the median and the MAD, and once to select outliers.
    """
    filtered_panel = panel.where("date IS NOT NULL").where_region("metro IS NOT NULL")
    prices_df = filtered_panel.values_by(*_PRICE_KEY, "year(date) AS year").drop(
        COPIES_COLUMN
    )
    counts_df = collapse_and_checkpoint(
        prices_df.distinct().select(*_PEER_GROUP_KEY, "value")
    )
    skewed_keys = hot_keys(counts_df, _PEER_GROUP_KEY)
    compute_median = partial(grouped_median, all_small=not skewed_keys.hashes)

    medians_df = compute_median(
        counts_df, _PEER_GROUP_KEY, "peer_median", sum_copies("n_peers")
    )
    eligible_groups = stage(medians_df.where(f"n_peers >= {min_peers}"))
    with_median_df = join_lookup(
        counts_df, eligible_groups, _PEER_GROUP_KEY, find_hot=lambda: skewed_keys
    )
    mad_df = compute_median(
        with_median_df,
        eligible_groups.rows.columns,
        "peer_mad",
        value=_ABS_DEVIATION_EXPR,
    )
    return (
        join_lookup(prices_df, stage(mad_df.where("peer_mad > 0")), _PEER_GROUP_KEY)
        .where(F.expr(_ABS_DEVIATION_EXPR) > threshold * F.col("peer_mad"))
        .select(*_PRICE_KEY, "value", "peer_median", "peer_mad", "n_peers")
        .distinct()
        .withColumn("score", F.expr("(value - peer_median) / peer_mad"))
    )
