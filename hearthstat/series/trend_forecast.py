"""Forecasting and backtesting with a linear trend plus one intercept per calendar month.

The least-squares fit has a closed form: the slope is the pooled slope within calendar months, and
each calendar month's line passes through its own means. Every series can therefore be fitted with
aggregates alone, reusing the monthly grid's partitioning. Because the grid is complete, the mean
date of each calendar month is known in advance, so each series needs only one row of sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.values import month_start
from hearthstat.panel.prices import SERIES
from hearthstat.series.grid import SEASONAL_PERIOD


def _forecast_from_origin(grid: DataFrame, origin: str, *extra_aggs: str) -> DataFrame:
    """Fit on the months up to ``origin`` and return a ``forecast`` for each ``horizon`` 1 to 12.

    ``extra_aggs`` are additional per-series SQL aggregates, which may use a ``{horizon}``
    placeholder.
    """
    fields = [
        "{horizon} AS horizon",
        f"(origin + {{horizon}} - first_month) DIV {SEASONAL_PERIOD} AS n_years",
        "sum(level) FILTER (WHERE known_for = {horizon}) AS total",
        "regr_sxy(level, month_no) FILTER (WHERE known_for = {horizon}) AS sxy",
        *extra_aggs,
    ]
    month_aggs = ", ".join(
        f"struct({', '.join(fields)})".format(horizon=n + 1)
        for n in range(SEASONAL_PERIOD)
    )
    train_horizon_sql = f"if(month_no <= origin, pmod(month_no - origin - 1, {SEASONAL_PERIOD}) + 1, NULL)"
    sxy = f"""aggregate(
        sequence(first_month, first_month + {SEASONAL_PERIOD - 1}),
        0D,
        (pooled, n) -> pooled + coalesce(months[pmod(n - origin - 1, {SEASONAL_PERIOD})].sxy, 0)
    )"""
    # The sum of squared deviations of n consecutive years from their mean is (n^3 - n) / 12.
    sxx = "aggregate(months, 0D, (pooled, m) -> pooled + (pow(m.n_years, 3) - m.n_years) / 12)"
    forecast_sql = (
        f"try_divide(total, n_years) + slope * ({SEASONAL_PERIOD} * (n_years + 1) / 2)"
    )
    return (
        grid.withColumn("origin", F.expr(origin))
        .withColumn("known_for", F.expr(train_horizon_sql))
        .groupBy(*SERIES, "first_month", "last_month", "origin")
        .agg(F.expr(f"array({month_aggs}) AS months"))
        .withColumn("slope", F.expr(f"try_divide({sxy}, {SEASONAL_PERIOD**2} * {sxx})"))
        .selectExpr("* EXCEPT (months)", "inline(months)")
        # Series shorter than a year are missing some calendar months.
        .where(f"last_month + horizon - {SEASONAL_PERIOD} >= first_month")
        .withColumn("forecast", F.expr(forecast_sql))
    )


def forecast_next_year(grid: DataFrame) -> DataFrame:
    """Forecast the twelve months after each series' last month."""
    return _forecast_from_origin(grid, "last_month").select(
        *SERIES, "horizon", month_start("origin + horizon").alias("month"), "forecast"
    )


def backtest(grid: DataFrame) -> DataFrame:
    """Hold out each series' last year and score the model and two naive baselines on it.

    Interpolated months are not scored. Series whose origin month is interpolated are excluded,
    because that level leaks data from the holdout year.
    """
    holdout_forecasts = _forecast_from_origin(
        grid,
        f"last_month - {SEASONAL_PERIOD}",
        "max(level) FILTER (WHERE month_no = origin + {horizon} AND NOT filled) AS actual",
        "max(level) FILTER (WHERE month_no = origin AND NOT filled) AS at_origin",
        f"max(level) FILTER (WHERE month_no = origin + {{horizon}} - {SEASONAL_PERIOD}) AS year_before",
    )
    errors_sql = """stack(3,
        'last_value', at_origin - actual,
        'last_year', year_before - actual,
        'trend_season', forecast - actual
    ) AS (method, error)"""
    return (
        holdout_forecasts.where("at_origin IS NOT NULL AND actual IS NOT NULL")
        .selectExpr("indicator_id", "horizon", errors_sql)
        .groupBy("indicator_id", "method", "horizon")
        .agg(
            F.expr("count(*) AS n_forecasts"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )
