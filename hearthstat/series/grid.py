"""Resample series to a monthly grid. ``month_no`` counts months from January of year 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthstat.functions.values import month_start
from hearthstat.operators.joins import hot_keys
from hearthstat.operators.staging import deal_by
from hearthstat.panel.prices import SERIES, filter_valid_prices
from hearthstat.session import tasks_for

SEASONAL_PERIOD = 12


def series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES)


def ordered_series_window() -> WindowSpec:
    return series_window().orderBy("month_no")


def compute_monthly_levels(observations: DataFrame) -> DataFrame:
    """Compute the mean ``level`` and ``n_values`` for each series and month with valid prices.

    The result is partitioned by series, with a partition count that scales with the input size.
    Inputs too large for one task are repartitioned before aggregation. Aggregating first would
    hold one row per series and year in memory for an entire file split, which is nearly one row
    per price unless the files happen to be sorted by series.
    """
    n_prices = observations.count()
    prices = filter_valid_prices(observations).selectExpr(
        *SERIES,
        f"year(date) * {SEASONAL_PERIOD} + month(date) - 1 AS month_no",
        "value AS total",
        "1L AS n",
    )
    if tasks_for(observations.sparkSession, n_prices) == 1:
        yearly = deal_by(_aggregate_by_series_year(prices), SERIES, n_prices)
    else:
        skewed_hashes = hot_keys(observations, ["region_id"]).hashes
        yearly = _aggregate_by_series_year(
            deal_by(
                _preaggregate_skewed_regions(prices, skewed_hashes), SERIES, n_prices
            )
        )
    return (
        yearly.selectExpr(*SERIES, "january", "posexplode(months) AS (position, month)")
        .where("month.n > 0")
        .selectExpr(
            *SERIES,
            "january + position AS month_no",
            "month.total / month.n AS level",
            "month.n AS n_values",
        )
    )


def _aggregate_by_series_year(prices: DataFrame) -> DataFrame:
    """Aggregate each series and year into a ``months`` array, which is smaller than twelve rows."""
    month_aggs = ", ".join(
        f"struct(sum(if(position = {position}, total, NULL)) AS total, "
        f"coalesce(sum(if(position = {position}, n, NULL)), 0) AS n)"
        for position in range(SEASONAL_PERIOD)
    )
    return (
        prices.withColumn("position", F.pmod("month_no", SEASONAL_PERIOD))
        .groupBy(*SERIES, F.expr("month_no - position AS january"))
        .agg(F.expr(f"array({month_aggs}) AS months"))
    )


def _preaggregate_skewed_regions(
    prices: DataFrame, region_hashes: list[int]
) -> DataFrame:
    """Pre-aggregate skewed regions by series and month so no single task gets all their rows."""
    if not region_hashes:
        return prices
    is_skewed = F.xxhash64("region_id").isin(region_hashes)
    sums = F.sum("total").alias("total"), F.sum("n").alias("n")
    by_series_month = prices.where(is_skewed).groupBy(*SERIES, "month_no").agg(*sums)
    return prices.where(~is_skewed).unionByName(by_series_month)


def find_gaps(levels: DataFrame) -> DataFrame:
    """Return one row per run of missing months between two observed months."""
    return (
        levels.withColumn(
            "next_month", F.lead("month_no").over(ordered_series_window())
        )
        .where("next_month > month_no + 1")
        .select(
            *SERIES,
            month_start("month_no + 1").alias("gap_start"),
            month_start("next_month - 1").alias("gap_end"),
            F.expr("next_month - month_no - 1 AS n_months"),
        )
    )


def fill_missing_months(levels: DataFrame, min_months: int = 1) -> DataFrame:
    """Return a complete monthly grid for each series that spans at least ``min_months``.

    Missing months are linearly interpolated and flagged as ``filled``. Each row also includes its
    series' ``first_month`` and ``last_month``, and the following month's level as ``next_level``.
    """
    window = ordered_series_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans = levels.withColumns(
        {
            "steps": F.lead("month_no").over(window) - F.col("month_no"),
            "next_level": F.lead("level").over(window),
            "first_month": F.min("month_no").over(unbounded_window),
            "last_month": F.max("month_no").over(unbounded_window),
        }
    )
    if min_months > 1:
        spans = spans.where(f"last_month - first_month + 1 >= {min_months}")
    return spans.selectExpr(
        "*", "explode(sequence(0, coalesce(steps, 1) - 1)) AS step"
    ).selectExpr(
        *SERIES,
        "month_no + step AS month_no",
        f"{_interpolation_sql('level', 'next_level', 'step', 'steps')} AS level",
        "if(step = 0, n_values, 0) AS n_values",
        "step > 0 AS filled",
        "first_month",
        "last_month",
        f"{_interpolation_sql('level', 'next_level', 'step + 1', 'steps')} AS next_level",
    )


def build_filled_histories(levels: DataFrame) -> DataFrame:
    """Return one row per series with its ``last_month`` and an interpolated ``history`` array.

    The levels match those of ``fill_missing_months``. Collecting them sorts all rows in a task,
    so gaps are filled after the aggregation, one series at a time.
    """
    steps = "get(known, i + 1).month_no - month.month_no"
    segment_sql = f"""if(
        {steps} > 1,
        transform(
            sequence(0, {steps} - 1),
            step -> {_interpolation_sql("month.level", "known[i + 1].level", "step", steps)}
        ),
        array(month.level)
    )"""
    return (
        levels.groupBy(*SERIES)
        .agg(F.expr("sort_array(collect_list(struct(month_no, level))) AS known"))
        .selectExpr(
            *SERIES,
            "element_at(known, -1).month_no AS last_month",
            f"flatten(transform(known, (month, i) -> {segment_sql})) AS history",
        )
    )


def _interpolation_sql(start: str, end: str, step: str, steps: str) -> str:
    """Build SQL that linearly interpolates from ``start`` to ``end`` at ``step`` of ``steps``."""
    return f"""CASE {step}
        WHEN 0 THEN {start}
        WHEN {steps} THEN {end}
        ELSE {start} + ({end} - {start}) * ({step}) / ({steps})
    END"""


def select_with_month(grid: DataFrame, *columns: str) -> DataFrame:
    """Select the series key, the first day of the month as ``month``, and the given columns."""
    return grid.select(*SERIES, month_start("month_no").alias("month"), *columns)
