"""Seasonality, autocorrelation and unit root diagnostics for series on a complete monthly grid.

The grid is already partitioned by series, so these functions need no additional shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.panel.prices import SERIES
from hearthstat.series.grid import SEASONAL_PERIOD, ordered_series_window, series_window

# The asymptotic 5% critical value of the Dickey-Fuller statistic with a constant.
DICKEY_FULLER_5_PERCENT = -2.86
# The two-sided 5% critical value of the normal distribution.
NORMAL_5_PERCENT = 1.96

_CONSTANT_TOLERANCE = 1e-9
_PRECISION = 1e-14


def decompose(grid: DataFrame) -> DataFrame:
    """Compute the classical additive decomposition of series that span at least two years.

    ``trend`` is the centred twelve-month moving average, null within six months of either end.
    ``seasonal`` repeats yearly and sums to zero over a year. ``adjusted`` is the seasonally
    adjusted level.
    """
    half_period = SEASONAL_PERIOD // 2
    window = ordered_series_window()
    endpoint_sum = F.lag("level", half_period).over(window) + F.lead(
        "level", half_period
    ).over(window)
    inner_sum = F.sum("level").over(
        window.rowsBetween(1 - half_period, half_period - 1)
    )
    calendar_month_window = Window.partitionBy(
        *SERIES, F.expr(f"pmod(month_no, {SEASONAL_PERIOD})")
    )
    # Average over the last twelve months so that each calendar month's effect has equal weight.
    mean_effect = F.expr(
        f"avg(if(month_no > last_month - {SEASONAL_PERIOD}, effect, NULL))"
    )
    return (
        grid.withColumn("trend", (inner_sum + endpoint_sum / 2) / SEASONAL_PERIOD)
        .withColumn("effect", F.expr("avg(level - trend)").over(calendar_month_window))
        .withColumn("seasonal", F.col("effect") - mean_effect.over(series_window()))
        .withColumn("adjusted", F.expr("level - seasonal"))
        .drop("effect")
    )


def compute_acf(grid: DataFrame, max_lag: int = SEASONAL_PERIOD) -> DataFrame:
    """Compute the sample autocorrelation at lags 1 to ``max_lag`` for each non-constant series."""
    return (
        _compute_correlograms(grid, max_lag)
        .selectExpr(*SERIES, "n_months", "posexplode(r) AS (position, autocorrelation)")
        .selectExpr(
            *SERIES,
            "position + 1 AS lag_months",
            "autocorrelation",
            "int(greatest(n_months - position - 1, 0)) AS n_pairs",
        )
    )


def compute_pacf(grid: DataFrame, max_lag: int = SEASONAL_PERIOD) -> DataFrame:
    """Compute the partial autocorrelation at each lag and its significance at the 5% level.

    The Durbin-Levinson recursion fits autoregressions of increasing order. The last coefficient
    of each fit is the partial autocorrelation at that lag.
    """

    def weighted_sum_sql(term: str) -> str:
        return f"aggregate(transform(fit.ar, (c, i) -> c * {term}), 0D, (total, x) -> total + x)"

    next_coef_sql = f"try_divide(r[k] - {weighted_sum_sql('r[k - i - 1]')}, 1 - {weighted_sum_sql('r[i]')})"
    updated_fit_sql = """struct(
        array_append(zip_with(fit.ar, reverse(fit.ar), (c, mirror) -> c - p * mirror), p) AS ar,
        array_append(fit.partials, p) AS partials
    )"""
    pacf_sql = f"""aggregate(
        sequence(0, {max_lag - 1}),
        CAST(struct(array(), array()) AS struct<ar: array<double>, partials: array<double>>),
        (fit, k) -> transform(array({next_coef_sql}), p -> {updated_fit_sql})[0]
    ).partials"""
    return (
        _compute_correlograms(grid, max_lag)
        .selectExpr(
            *SERIES, "n_months", f"posexplode({pacf_sql}) AS (position, partial)"
        )
        .selectExpr(
            *SERIES,
            "position + 1 AS lag_months",
            "partial AS partial_autocorrelation",
            f"abs(partial) > {NORMAL_5_PERCENT} / sqrt(n_months) AS significant",
        )
    )


def _compute_correlograms(grid: DataFrame, max_lag: int) -> DataFrame:
    """Return one row per non-constant series, with its autocorrelations from lag 1 in ``r``."""
    lags = range(1, max_lag + 1)
    window = ordered_series_window()
    centred = grid.withColumn(
        "d", F.col("level") - F.avg("level").over(series_window())
    )
    shifted = centred.withColumns(
        {f"d{lag}": F.lead("d", lag).over(window) for lag in lags}
    )
    acf_sql = ", ".join(
        f"try_divide(coalesce(sum(d * d{lag}), 0), sum(d * d))" for lag in lags
    )
    return (
        shifted.groupBy(*SERIES)
        .agg(
            F.expr(f"array({acf_sql}) AS r"),
            F.expr("count(*) AS n_months"),
            F.expr(
                f"max(level) - min(level) > {_CONSTANT_TOLERANCE} * max(abs(level)) AS varies"
            ),
        )
        .where("varies")
    )


def run_dickey_fuller_test(grid: DataFrame) -> DataFrame:
    """Test each series for a unit root by regressing first differences on the lagged level.

    The slope is null if the lagged levels are constant; the statistic is null for a perfect fit.
    The grid already provides ``next_level``, so the filled months are aggregated without a sort.
    """
    regression_sums = grid.groupBy(*SERIES).agg(
        F.expr("int(count(*)) AS n_months"),
        F.expr("nullif(regr_sxx(next_level - level, level), 0) AS sxx"),
        F.expr("regr_sxy(next_level - level, level) AS sxy"),
        F.expr("regr_syy(next_level - level, level) AS syy"),
        F.expr(f"sum(pow({_PRECISION} * level, 2)) AS float_noise"),
    )
    standard_error = "sqrt(unexplained / (n_months - 3) / sxx)"
    is_testable = f"n_months > 3 AND unexplained > {_PRECISION} * syy + float_noise"
    return (
        regression_sums.selectExpr(
            "*", "sxy / sxx AS slope", "syy - sxy / sxx * sxy AS unexplained"
        )
        .selectExpr(
            *SERIES,
            "n_months",
            "slope",
            f"if({is_testable}, try_divide(slope, {standard_error}), NULL) AS t_statistic",
        )
        .withColumn("stationary", F.col("t_statistic") < DICKEY_FULLER_5_PERCENT)
    )
