"""Salted join of group aggregates back to their rows, for data with skewed keys.

Every row gets one of 64 salts. The aggregation records in a bitmask which salts occur in each
group, and the group's row is replicated for those salts only. A small group is therefore never
replicated more times than it has rows, a hot key is spread over many tasks, and no extra pass is
needed to detect skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS_COLUMN = "salts"


def collect_salts(salt_by: str) -> Column:
    """Aggregate the salt bitmask for ``join_salted``; ``salt_by`` should vary within a group."""
    return F.expr(f"bit_or(shiftleft(1L, {_salt(salt_by)})) AS {SALTS_COLUMN}")


def join_salted(
    df: DataFrame, aggregates: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``aggregates``, which must be computed from it with ``collect_salts``."""
    explode_salts = (
        f"explode(filter(sequence(0, 63), bit -> getbit({SALTS_COLUMN}, bit) = 1))"
    )
    replicated = aggregates.withColumn("salt", F.expr(explode_salts)).drop(SALTS_COLUMN)
    salted = df.withColumn("salt", F.expr(_salt(salt_by)))
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def _salt(column: str) -> str:
    return f"int(xxhash64({column}) & 63)"
