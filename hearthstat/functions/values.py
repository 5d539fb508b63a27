"""Column expressions for prices and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check that the value is not null, NaN or infinite.

    Spark orders NaN above infinity, so two comparisons suffice, and both can be pushed down to a
    Parquet scan.
    """
    return F.expr(f"{column} > double('-inf') AND {column} < double('inf')")


def all_not_null(*columns: str) -> Column:
    """Check that none of the columns is null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def month_start(month_index: str) -> Column:
    """Return the first day of a month, given a SQL expression for months since January of year 0."""
    return F.expr(f"add_months(DATE '0000-01-01', {month_index})")


def percent_change(old: str, new: str) -> Column:
    """Return the percent change from ``old`` to ``new``; null if ``old`` is null or zero."""
    return F.expr(f"try_divide(100 * ({new} - {old}), {old})")


def deterministic_uniform(seed: int, *columns: str) -> Column:
    """Return a pseudorandom number in [0, 1) derived from a hash of the seed and the columns.

    Unlike ``rand``, it is stable across shuffles, task retries and changes in cluster size.
    """
    quoted_columns = ", ".join(f"`{column}`" for column in columns)
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}L, {quoted_columns}), 11) / pow(2, 53)"
    )
