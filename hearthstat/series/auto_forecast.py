"""Twelve-month forecasts with prediction intervals and per-series model selection.

Spark smooths spikes, collects each series into one row and interpolates missing months. Each task
then evaluates the candidate models on a holdout period and refits the best one for each series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.values import month_start
from hearthstat.panel.prices import SERIES
from hearthstat.series.grid import SEASONAL_PERIOD, build_filled_histories
from hearthstat.series.shocks import flag_spikes
from hearthstat.session import ship_with_tasks

ship_with_tasks(__name__)

# A model maps histories (one per row) to twelve point forecasts and their standard errors.
Model = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_FORECAST_SCHEMA = (
    "indicator_id string, region_id bigint, last_month int, model string, "
    "forecast array<double>, lower array<double>, upper array<double>"
)
_HORIZONS = np.arange(1, SEASONAL_PERIOD + 1)
_HARMONICS = np.arange(1, 3)
_CHANGEPOINT_PENALTY = 0.1


def auto_forecast(levels: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Forecast twelve months per series, with prediction intervals at the given ``coverage``."""
    if not 0 < coverage < 1:
        raise ValueError(
            f"The coverage must lie strictly between 0 and 1, not {coverage}."
        )
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    return (
        build_histories(levels)
        .mapInPandas(partial(_forecast_batches, z=z), _FORECAST_SCHEMA)
        .selectExpr("*", "posexplode(arrays_zip(forecast, lower, upper))")
        .select(
            *SERIES,
            "model",
            F.expr("pos + 1 AS horizon"),
            month_start("last_month + pos + 1").alias("month"),
            "col.*",
        )
    )


def build_histories(levels: DataFrame) -> DataFrame:
    """Return each series' ``history`` in month order, with gaps filled and spikes smoothed."""
    smoothed = flag_spikes(levels).withColumn(
        "level", F.expr("if(direction IS NULL, level, expected)")
    )
    return build_filled_histories(smoothed)


def _forecast_batches(
    batches: Iterator[pd.DataFrame], z: float
) -> Iterator[pd.DataFrame]:
    """Forecast each series independently, stacking equal-length series for a vectorised fit."""
    for batch in batches:
        history = batch.pop("history")
        models = np.empty(len(batch), object)
        bands = np.empty((len(batch), 3, SEASONAL_PERIOD))
        for rows in history.groupby(history.map(len)).indices.values():
            models[rows], bands[rows] = _forecast_with_best_model(
                np.stack(history.to_numpy()[rows]), z
            )
        forecast, lower, upper = map(list, bands.swapaxes(0, 1))
        yield batch.assign(model=models, forecast=forecast, lower=lower, upper=upper)


def _forecast_with_best_model(
    history: np.ndarray, z: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' best model name and its forecast with lower and upper bounds.

    Positive series are modelled in log space, so growth compounds and bounds stay positive. The
    interval is widened when the holdout error exceeds the model's own error estimate.
    """
    scale = np.abs(history).max(axis=1, keepdims=True, initial=1.0)
    levels = history / scale
    is_positive = levels.min(axis=1, keepdims=True) > 0
    np.log(levels, out=levels, where=is_positive)
    n_train = levels.shape[1] - min(SEASONAL_PERIOD, levels.shape[1] // 3)
    models = {
        name: model
        for name, (min_months, model) in _CANDIDATE_MODELS.items()
        if n_train >= min_months
    }
    scores = [
        _evaluate_on_holdout(model, *np.hsplit(levels, [n_train]))
        for model in models.values()
    ]
    best_idx = np.argmin([holdout_error for holdout_error, _ in scores], axis=0)

    bands = np.empty((len(levels), 3, SEASONAL_PERIOD))
    for model_idx, (model, (_, excess_variance)) in enumerate(
        zip(models.values(), scores, strict=True)
    ):
        is_best = best_idx == model_idx
        forecast, std_error = model(levels[is_best])
        margin = z * np.sqrt(
            np.square(std_error) + excess_variance[is_best, None] * _HORIZONS
        )
        bands[is_best] = np.stack(
            [forecast, forecast - margin, forecast + margin], axis=1
        )
    np.exp(bands, out=bands, where=is_positive[:, None])
    return np.array(list(models))[best_idx], bands * scale[:, None]


def _evaluate_on_holdout(
    model: Model, train: np.ndarray, holdout: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 holdout error and the variance in excess of the model's own estimate.

    The excess variance is assumed to grow linearly with the horizon and is returned per month. It
    is added to the model's variance, so it widens the interval even when that variance is zero.
    """
    forecast, std_error = (output[:, : holdout.shape[1]] for output in model(train))
    holdout_error = np.linalg.norm(forecast - holdout, axis=1)
    expected_error = np.linalg.norm(std_error, axis=1)
    excess_variance = np.maximum(
        np.square(holdout_error) - np.square(expected_error), 0
    )
    return holdout_error, excess_variance / max(_HORIZONS[: holdout.shape[1]].sum(), 1)


def _forecast_random_walk(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    variance = np.square(np.diff(levels)).sum(axis=1, keepdims=True) / max(
        levels.shape[1] - 1, 1
    )
    return levels[:, -1:].repeat(SEASONAL_PERIOD, axis=1), np.sqrt(variance * _HORIZONS)


def _forecast_autoregression(
    levels: np.ndarray, lags: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Forecast with an autoregression of the demeaned first differences on the given ``lags``."""
    drift = np.diff(levels).mean(axis=1, keepdims=True)
    diffs = np.diff(levels) - drift
    lag_offsets = np.array(lags, int)
    max_lag = max(lags, default=0)
    months = np.arange(max_lag, diffs.shape[1])
    design = diffs[:, months[:, None] - lag_offsets]
    targets = diffs[:, months, None]
    design_t = design.swapaxes(1, 2)
    weights = np.linalg.pinv(design_t @ design, rcond=1e-10, hermitian=True) @ (
        design_t @ targets
    )
    variance = np.square(targets - design @ weights).sum(axis=1) / (
        len(months) - len(lags) - 1
    )

    # Path 0 forecasts the differences. Path 1 is the impulse response, used for standard errors.
    paths = np.zeros((len(levels), 2, max_lag + SEASONAL_PERIOD))
    paths[:, 0, :max_lag] = diffs[:, len(months) :]
    paths[:, 1, max_lag] = 1.0
    for month in range(max_lag, max_lag + SEASONAL_PERIOD):
        paths[:, :, month] += (paths[:, :, month - lag_offsets] @ weights)[:, :, 0]
    cumulative_change, impulse_response = (
        paths[:, :, max_lag:].cumsum(axis=2).swapaxes(0, 1)
    )
    shock_factor = np.square(impulse_response).cumsum(axis=1)
    drift_factor = np.square(impulse_response.cumsum(axis=1)) / len(months)
    return levels[:, -1:] + drift * _HORIZONS + cumulative_change, np.sqrt(
        variance * (shock_factor + drift_factor)
    )


def get_changepoint_offsets(n_years: int) -> np.ndarray:
    """Return candidate changepoints in years before the series end.

    They are one year apart in the most recent decade and sparser in each earlier one.
    """
    offsets = [1]
    while offsets[-1] < n_years:
        offsets.append(offsets[-1] + 1 + offsets[-1] // 10)
    return np.array(offsets[:-1])


def _forecast_changepoint(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forecast with yearly Fourier terms and a linear trend with ridge-penalised changepoints."""
    n = levels.shape[1]
    years = (np.arange(n + SEASONAL_PERIOD) - (n - 1)) / SEASONAL_PERIOD
    angles = 2 * np.pi * years[:, None] * _HARMONICS
    base_terms = np.column_stack(
        [np.ones(len(years)), years, np.sin(angles), np.cos(angles)]
    )
    hinge_terms = np.maximum(
        years[:, None] + get_changepoint_offsets(n // SEASONAL_PERIOD), 0
    )
    design, future_design = np.split(np.hstack([base_terms, hinge_terms]), [n])
    penalty = np.diag(
        np.repeat(
            [0.0, _CHANGEPOINT_PENALTY], [base_terms.shape[1], hinge_terms.shape[1]]
        )
    )
    gram_inv = np.linalg.inv(design.T @ design + penalty)
    weights = levels @ design @ gram_inv

    residual_variance = np.square(levels - weights @ design.T).sum(
        axis=1, keepdims=True
    ) / (n - len(gram_inv))
    leverage = (future_design @ gram_inv * future_design).sum(axis=1)
    slope_variance = np.square(weights[:, base_terms.shape[1] :]).mean(
        axis=1, keepdims=True
    )
    return weights @ future_design.T, np.sqrt(
        residual_variance * (1 + leverage) + slope_variance * np.square(years[n:])
    )


# Model name -> (minimum months of history, model). Ties go to the earlier, simpler model.
_CANDIDATE_MODELS: dict[str, tuple[int, Model]] = {
    "random_walk": (1, _forecast_random_walk),
    "drift": (6, partial(_forecast_autoregression, lags=())),
    "autoregressive": (24, partial(_forecast_autoregression, lags=(1, 2))),
    "seasonal_autoregressive": (
        48,
        partial(_forecast_autoregression, lags=(1, 2, 12, 13)),
    ),
    "changepoint": (24, _forecast_changepoint),
}
