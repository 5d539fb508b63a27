"""Jobs that analyse and forecast each price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.panel.inputs import Inputs, Source
from hearthstat.panel.prices import HOME_VALUES, RENTALS
from hearthstat.series import (
    auto_forecast,
    diagnostics,
    grid,
    rent_index,
    shocks,
    trend_forecast,
)
from hearthstat.series.grid import SEASONAL_PERIOD


def _load_observations(
    spark: SparkSession, data_dir: Source, *categories: str
) -> DataFrame:
    return Inputs.of(data_dir).observations(spark, *categories)


def _load_monthly_levels(
    spark: SparkSession, data_dir: Source, *categories: str
) -> DataFrame:
    return grid.compute_monthly_levels(_load_observations(spark, data_dir, *categories))


def series_gap_report(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List every run of missing months within each series."""
    return grid.find_gaps(_load_monthly_levels(spark, data_dir))


def monthly_series_fill(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Resample every series to a complete monthly grid for forecasting, interpolating gaps."""
    return grid.select_with_month(
        grid.fill_missing_months(_load_monthly_levels(spark, data_dir)),
        "level",
        "n_values",
        "filled",
    )


def price_spike_anomalies(
    spark: SparkSession, data_dir: Source, factor: float = 2.0
) -> DataFrame:
    """Find the months in which a series deviates sharply from the median of nearby months."""
    spikes = shocks.flag_spikes(_load_monthly_levels(spark, data_dir), factor).where(
        "direction IS NOT NULL"
    )
    return grid.select_with_month(
        spikes, "level", "expected", "n_neighbours", "direction"
    )


def home_value_drawdown(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find the maximum drawdown and recovery year of each home-value series."""
    return shocks.compute_max_drawdowns(
        _load_observations(spark, data_dir, HOME_VALUES)
    )


def rent_seasonal_decomposition(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Decompose each rent series of two years or more into trend and seasonal components."""
    rents = grid.fill_missing_months(
        _load_monthly_levels(spark, data_dir, RENTALS), 2 * SEASONAL_PERIOD
    )
    return grid.select_with_month(
        diagnostics.decompose(rents), "level", "trend", "seasonal", "adjusted"
    )


def series_autocorrelation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each series' autocorrelation at lags 1 to 12, to guide model selection."""
    return diagnostics.compute_acf(
        grid.fill_missing_months(
            _load_monthly_levels(spark, data_dir), 2 * SEASONAL_PERIOD
        )
    )


def series_partial_autocorrelation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each series' partial autocorrelation, to help choose an autoregressive order."""
    filled = grid.fill_missing_months(
        _load_monthly_levels(spark, data_dir), 2 * SEASONAL_PERIOD
    )
    return diagnostics.compute_pacf(filled)


def series_stationarity(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Test each series for a unit root, to identify those that need differencing to forecast."""
    return diagnostics.run_dickey_fuller_test(
        grid.fill_missing_months(
            _load_monthly_levels(spark, data_dir), 2 * SEASONAL_PERIOD
        )
    )


def series_trend_forecast(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Forecast each rent and home-value series a year ahead from its trend and seasonality."""
    levels = _load_monthly_levels(spark, data_dir, RENTALS, HOME_VALUES)
    return trend_forecast.forecast_next_year(
        grid.fill_missing_months(levels, 2 * SEASONAL_PERIOD)
    )


def rent_forecast_backtest(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Backtest the rent forecast on each series' last year against two naive baselines."""
    return trend_forecast.backtest(
        grid.fill_missing_months(
            _load_monthly_levels(spark, data_dir, RENTALS), 3 * SEASONAL_PERIOD
        )
    )


def series_auto_forecast(
    spark: SparkSession, data_dir: Source, coverage: float = 0.8
) -> DataFrame:
    """Forecast every series a year ahead with prediction intervals, using its best model."""
    forecasts = auto_forecast.auto_forecast(
        _load_monthly_levels(spark, data_dir), coverage
    )
    categories = (
        Inputs.of(data_dir).indicators(spark).select("indicator_id", "category")
    )
    return forecasts.join(categories, "indicator_id", "left")


def same_series_rent_index(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Build a national monthly rent index that controls for changes in region coverage."""
    rents = _load_observations(spark, data_dir, RENTALS).where("value > 0")
    return rent_index.compute_same_series_index(grid.compute_monthly_levels(rents))
