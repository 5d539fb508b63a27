"""Query the price table with SQL through a temporary view."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

PRICES_VIEW = "prices"

INDICATOR_MEANS_SQL = f"""
SELECT indicator_id, avg(value) FILTER (WHERE abs(value) < double('inf')) AS mean_value
FROM {PRICES_VIEW}
WHERE indicator_id LIKE :pattern
GROUP BY indicator_id
ORDER BY indicator_id
LIMIT :n
"""


def query_view(
    df: DataFrame,
    view_name: str,
    query: str,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Create or replace the temporary view ``view_name`` from ``df`` and run a SQL query.

    The view lasts for the rest of the session. ``params`` binds named parameters (``:name``).
    """
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(query, args=dict(params or {}))
