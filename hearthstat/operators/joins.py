"""Skew-aware joins between a fact table and a lookup table that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.values import all_not_null
from hearthstat.operators.staging import Staged, stage, with_tickets
from hearthstat.session import group_limit, shuffle_partitions

# Any key outside the top 1,000 holds less than 0.1% of the rows and is joined without salting.
_MAX_SALTED_KEYS = 1000
# Salts are hash-partitioned, so several per task are needed for every task to receive rows.
_SALTS_PER_TASK = 8


class HotKeys(NamedTuple):
    """Hashes of the skewed join keys, and whether rows with a null key are also skewed."""

    hashes: list[int]
    many_keyless: bool


def join_lookup(
    facts: DataFrame,
    lookup: Staged,
    keys: Sequence[str],
    how: str = "inner",
    find_hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on shared key columns; ``how`` is inner or a left join type.

    A small lookup is broadcast, which avoids shuffling the facts. Otherwise both sides are
    shuffled, and hot keys are salted to spread their rows over all tasks. Detecting hot keys takes
    an extra pass over the facts unless ``find_hot`` caches them, so facts already aggregated to a
    few rows per key should join ``lookup.for_join()`` directly.
    """
    keys = list(keys)
    if lookup.fits_broadcast:
        return facts.join(lookup.for_join(), keys, how)

    skew = find_hot() if find_hot else hot_keys(facts, keys)
    handle_null_skew = skew.many_keyless and how not in ("inner", "left_semi")
    if skew.hashes:
        return _salted_join(
            facts, lookup.rows, keys, how, skew.hashes, handle_null_skew
        )
    if handle_null_skew:
        joined_df = facts.where(all_not_null(*keys)).join(lookup.rows, keys, how)
        return joined_df.unionByName(
            facts.where(~all_not_null(*keys)), allowMissingColumns=True
        )
    return facts.join(lookup.rows, keys, how)


def hot_keys(facts: DataFrame, keys: Sequence[str], size: str = "count(*)") -> HotKeys:
    """Find the keys that exceed the per-task row limit, reading only the key columns.

    ``size`` is the SQL aggregate for a key's row count, such as a sum for pre-aggregated facts.
    """
    key_hash = F.when(all_not_null(*keys), F.xxhash64(*keys))
    key_counts = facts.groupBy(key_hash).agg(F.expr(f"{size} AS count"))
    skewed_keys = key_counts.where(f"count > {group_limit(facts.sparkSession)}")
    hashes = [
        row[0] for row in skewed_keys.orderBy(F.desc("count")).head(_MAX_SALTED_KEYS)
    ]
    return HotKeys([h for h in hashes if h is not None], None in hashes)


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_hashes: list[int],
    salt_nulls: bool,
) -> DataFrame:
    """Join with hot keys salted. Only their rows incur the sort needed to assign salts."""
    n_salts = _SALTS_PER_TASK * shuffle_partitions(facts.sparkSession)
    is_hot = F.when(all_not_null(*keys), F.xxhash64(*keys).isin(hot_hashes)).otherwise(
        salt_nulls
    )
    hot_df = with_tickets(facts.where(is_hot), "_salt").withColumn(
        "_salt", F.pmod("_salt", n_salts)
    )
    salted_df = facts.where(~is_hot).withColumn("_salt", F.lit(0)).unionByName(hot_df)
    salts = F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0)))
    return salted_df.join(
        lookup.withColumn("_salt", salts), [*keys, "_salt"], how
    ).drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The grouping keys must not be null.

    An unbounded window gives the same result, but shuffles each group into a single task.
    """
    return join_lookup(df, stage(df.groupBy(*keys).agg(*aggregates)), keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns, treating nulls as equal as ``groupBy`` does."""
    join_key = F.struct(*keys)
    keyed_right = right.withColumn("_key", join_key).drop(*keys)
    return left.withColumn("_key", join_key).join(keyed_right, "_key", how).drop("_key")
