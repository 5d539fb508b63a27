"""Estimate rents for regions and years that only have published home values."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions.values import is_finite, deterministic_uniform
from hearthstat.models.encoding import Encoding
from hearthstat.models.regression import Recipe, fit_model
from hearthstat.models.tallies import SPLIT_WEIGHTS, TRAIN
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.medians import grouped_median
from hearthstat.operators.staging import checkpoint, stage
from hearthstat.panel.prices import HOME_VALUES, RENTALS, with_indicator_columns
from hearthstat.panel.star import Panel

_CATEGORICAL_FEATURES = ("year", "state", "metro")
_NUMERIC_FEATURES = ("log_home_value", "log_population", "log_density")
# Regularisation shrinks locations with few training regions towards the overall fit.
_RECIPE = Recipe("linear", {"solver": "auto", "regParam": 0.01}, log_target=True)
# Fallback when there is no training data: assume a price-to-rent ratio of 15 years.
_MONTHS_OF_RENT = 15 * 12


def estimate_rents(panel: Panel, seed: int) -> DataFrame:
    """Return each region's yearly median ``home_value`` and ``rent``, plus a rent ``estimate``.

    Only years in which at least one region has both values are included. Each region with rent
    data is assigned entirely to "train" or "test"; the rest are marked "uncovered". Using only
    the training regions, log rent is regressed on log home value, log population, log density,
    year, state and metro.
    """
    joined_df = _assign_splits(_compute_yearly_medians(panel), seed).join(
        _deduplicate_regions(panel), "region_id"
    )
    features_df = checkpoint(
        joined_df.withColumn("log_home_value", F.log("home_value"))
    )
    train_df = features_df.where(f"{TRAIN} AND rent IS NOT NULL").selectExpr(
        "*", "1L AS n", "rent AS total", "rent * rent AS squares"
    )
    model = fit_model(
        _RECIPE,
        train_df,
        Encoding.learn(train_df, _CATEGORICAL_FEATURES, _NUMERIC_FEATURES),
    )
    estimate = F.expr(
        f"home_value / {_MONTHS_OF_RENT}" if model.regressor is None else "prediction"
    )
    clamped = F.least(
        F.greatest(estimate, F.lit(sys.float_info.min)), F.lit(sys.float_info.max)
    )
    return model.predict(features_df).select(
        "region_id", "year", "home_value", "rent", "split", clamped.alias("estimate")
    )


def compute_errors_by_split(estimates_df: DataFrame) -> DataFrame:
    """Compute the RMSE of the rent estimates for the training and test regions."""
    return (
        estimates_df.where("rent IS NOT NULL")
        .groupBy("split")
        .agg(
            F.expr("count(DISTINCT region_id) AS n_regions"),
            F.expr("count(*) AS n_rows"),
            F.expr("sqrt(avg(pow(rent - estimate, 2))) AS rmse"),
        )
    )


def _compute_yearly_medians(panel: Panel) -> DataFrame:
    """Compute the median home value and rent per region and year.

    Multiple listings of a ZIP code duplicate all of a region's prices equally, so they do not
    affect its medians.
    """
    valid_panel = panel.of(HOME_VALUES, RENTALS).where(
        is_finite("value") & F.expr("value > 0")
    )
    region_ids = panel.regions.select("region_id")
    dated_df = valid_panel.observations.where("date IS NOT NULL").withColumn(
        "year", F.year("date")
    )
    matched_df = join_lookup(
        dated_df, region_ids, ["region_id"], "left_semi", panel.hot_regions
    )
    prices_df = with_indicator_columns(
        matched_df, valid_panel.indicators, f"category = '{RENTALS}' AS is_rent"
    )
    group_keys = ["region_id", "year", "is_rent"]
    all_small = not panel.hot_regions().hashes
    return checkpoint(
        grouped_median(prices_df, group_keys, "price", all_small=all_small)
        .groupBy("region_id", "year")
        .agg(
            F.expr("max(price) FILTER (WHERE NOT is_rent) AS home_value"),
            F.expr("max(price) FILTER (WHERE is_rent) AS rent"),
        )
        .where("home_value IS NOT NULL")
    )


def _assign_splits(medians_df: DataFrame, seed: int) -> DataFrame:
    rent_years = stage(medians_df.where("rent IS NOT NULL").select("year").distinct())
    is_covered = F.count("rent").over(Window.partitionBy("region_id")) > 0
    is_test = deterministic_uniform(seed, "region_id") < SPLIT_WEIGHTS["test"]
    split = F.when(~is_covered, "uncovered").when(is_test, "test").otherwise("train")
    return medians_df.join(rent_years.for_join(), "year", "left_semi").withColumn(
        "split", split
    )


def _deduplicate_regions(panel: Panel) -> DataFrame:
    """Return one row per region, taking the alphabetically first metro if it has several."""
    log_exprs = [
        f"max(log1p({column})) FILTER (WHERE {column} < double('inf')) AS log_{column}"
        for column in ("population", "density")
    ]
    agg_exprs = ["min(state) AS state", "min(metro) AS metro", *log_exprs]
    return panel.regions.rows.groupBy("region_id").agg(*map(F.expr, agg_exprs))
