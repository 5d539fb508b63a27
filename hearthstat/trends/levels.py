"""Price aggregates by geography and period. Only finite values are used; duplicate rows count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.values import all_not_null, is_finite
from hearthstat.operators.copies import (
    COPIES_COLUMN,
    collapse_and_checkpoint,
    collapse_and_partition_by,
    explode_copies,
    sum_copies,
)
from hearthstat.operators.joins import join_null_safe
from hearthstat.operators.medians import grouped_median
from hearthstat.operators.staging import checkpoint
from hearthstat.panel.prices import HOME_VALUES, RENTALS, SERIES
from hearthstat.panel.star import Panel
from hearthstat.regions.parsing import PLACE_COLUMNS

METRO_YEAR = ("metro", "year")
PERCENTILES = (10, 25, 50, 75, 90)

# County and city names are not unique across states, so their keys include the state.
PLACE_KEYS = {
    "state": ["state"],
    "metro": ["metro"],
    "county": ["state", "county"],
    "city": ["state", "city"],
    "zip_code": ["zip_code"],
}
_PERIODS = ["year", "quarter", "month"]
_YEAR_EXPR = "year(date) AS year"
_WEIGHTED_MEAN_EXPR = f"sum(value * {COPIES_COLUMN}) / sum({COPIES_COLUMN})"
_N_REGIONS_EXPR = "count(DISTINCT region_id) AS n_regions"
# The rollup medians sort each value at three levels, in rows three times as wide as a price row.
_ROLLUP_WEIGHT = 3 * 3


def select_metro_year_values(panel: Panel, *extra_columns: str) -> DataFrame:
    """Select values and their duplicate counts with non-null metro and year, plus ``extra_columns``."""
    filtered_panel = panel.where("date IS NOT NULL").where_region("metro IS NOT NULL")
    return filtered_panel.values_by("metro", _YEAR_EXPR, *extra_columns)


def compute_yearly_medians(rentals: Panel, geo_level: str = "metro") -> DataFrame:
    """Compute the exact median rent per year and place at the given geographic level."""
    if geo_level not in PLACE_KEYS:
        raise ValueError(f"Choose a place from {list(PLACE_KEYS)}.")
    filtered_panel = rentals.where("date IS NOT NULL").where_region(
        f"{geo_level} IS NOT NULL"
    )
    values_df = collapse_and_checkpoint(
        filtered_panel.values_by(*PLACE_KEYS[geo_level], _YEAR_EXPR)
    )
    group_keys = [*PLACE_KEYS[geo_level], "year"]
    return grouped_median(values_df, group_keys, "median_rent", sum_copies("n_values"))


def compute_metro_medians_from_stored(rentals_df: DataFrame) -> DataFrame:
    """Compute median rent and region count per metro and year from a stored panel's rental rows."""
    valid_df = rentals_df.where(is_finite("value") & all_not_null("metro", "date"))
    values_df = valid_df.selectExpr("metro", _YEAR_EXPR, "region_id", "value")
    counts_df = collapse_and_checkpoint(values_df.drop("region_id"))
    medians_df = grouped_median(
        counts_df, METRO_YEAR, "median_rent", sum_copies("n_values")
    )
    return medians_df.join(
        values_df.groupBy(*METRO_YEAR).agg(F.expr(_N_REGIONS_EXPR)), list(METRO_YEAR)
    )


def compute_place_period_medians(
    panel: Panel, geo_level: str, period: str
) -> DataFrame:
    """Compute the exact median per indicator, place and period, labelled by the period's start date."""
    if geo_level not in PLACE_KEYS or period not in _PERIODS:
        raise ValueError(
            f"Choose a place from {list(PLACE_KEYS)} and a period from {_PERIODS}."
        )
    group_keys = ["indicator_id", *PLACE_KEYS[geo_level]]
    filtered_panel = panel.where("date IS NOT NULL").where_region(
        f"{geo_level} IS NOT NULL"
    )
    values_df = collapse_and_checkpoint(
        filtered_panel.values_by(*group_keys, f"trunc(date, '{period}') AS period")
    )
    return grouped_median(
        values_df, [*group_keys, "period"], "median_price", sum_copies("n_values")
    )


def compare_fanout_medians(rentals: Panel) -> DataFrame:
    """Compare metro medians with join fan-out against those counting each region once per metro."""
    stacked_df = select_metro_year_values(rentals.with_distinct_regions()).selectExpr(
        *METRO_YEAR,
        "value",
        f"stack(2, false, {COPIES_COLUMN}, true, 1L) AS (once, {COPIES_COLUMN})",
    )
    medians_df = grouped_median(
        collapse_and_checkpoint(stacked_df),
        [*METRO_YEAR, "once"],
        "rent",
        sum_copies("n"),
    )
    return medians_df.groupBy(*METRO_YEAR).agg(
        F.expr("max(rent) FILTER (WHERE NOT once) AS median_rent"),
        F.expr("max(n) FILTER (WHERE NOT once) AS n_values"),
        F.expr("max(rent) FILTER (WHERE once) AS median_rent_once"),
        F.expr("max(n) FILTER (WHERE once) AS n_values_once"),
    )


def compute_state_month_medians(rentals: Panel) -> DataFrame:
    """Compute the exact median rent and distinct region count per indicator, state and month."""
    group_keys = ["indicator_id", "state", "month"]
    filtered_panel = rentals.where("date IS NOT NULL").where_region("state IS NOT NULL")
    values_df = checkpoint(
        filtered_panel.values_by(*SERIES, "state", "trunc(date, 'month') AS month")
    )
    medians_df = grouped_median(
        values_df, group_keys, "median_rent", sum_copies("n_values")
    )
    return medians_df.join(
        values_df.groupBy(*group_keys).agg(F.expr(_N_REGIONS_EXPR)), group_keys
    )


def summarize_places(rentals: Panel) -> DataFrame:
    """Compute counts, mean and median rent at five geographic levels, keying counties and cities by state."""
    group_keys = ["geo_level", "in_state", "place"]
    geo_levels_expr = """stack(5,
        'state', NULL, state,
        'metro', NULL, metro,
        'county', state, county,
        'city', state, city,
        'zip_code', NULL, zip_code
    ) AS (geo_level, in_state, place)"""
    values_df = (
        collapse_and_checkpoint(rentals.values_by("region_id", *PLACE_COLUMNS))
        .selectExpr(geo_levels_expr, "region_id", "value", COPIES_COLUMN)
        .where("place IS NOT NULL")
    )
    stats_df = values_df.groupBy(*group_keys).agg(
        sum_copies("n_values"),
        F.expr(_N_REGIONS_EXPR),
        F.expr(f"{_WEIGHTED_MEAN_EXPR} AS mean_rent"),
    )
    return join_null_safe(
        stats_df, grouped_median(values_df, group_keys, "median_rent"), group_keys
    )


def yearly_rollup(panel: Panel) -> DataFrame:
    """Roll up yearly statistics per indicator at the national, state and metro-within-state levels."""
    group_keys = ["indicator_id", "year", "geo_level", "state", "metro"]
    geo_levels_expr = """stack(3,
        'nation', NULL, NULL,
        'state', state, NULL,
        'metro', state, metro
    ) AS (geo_level, state, metro)"""
    metro_values_df = panel.where("date IS NOT NULL").values_by(
        "indicator_id", _YEAR_EXPR, "state", "metro"
    )
    values_df = collapse_and_partition_by(
        metro_values_df, ["indicator_id", "year", "state", "metro"], _ROLLUP_WEIGHT
    )
    return grouped_median(
        values_df.selectExpr(
            "indicator_id", "year", geo_levels_expr, "value", COPIES_COLUMN
        ),
        group_keys,
        "median_value",
        sum_copies("n_values"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr(f"{_WEIGHTED_MEAN_EXPR} AS mean_value"),
    ).selectExpr("* EXCEPT (median_value)", "median_value")


def price_to_rent(panel: Panel) -> DataFrame:
    """Compute median home value, median rent and the price-to-annual-rent ratio per metro and year."""
    values_df = select_metro_year_values(
        panel.of(HOME_VALUES, RENTALS), "category"
    ).selectExpr("* EXCEPT (category)", f"category = '{RENTALS}' AS is_rent")
    medians_df = grouped_median(
        collapse_and_checkpoint(values_df),
        [*METRO_YEAR, "is_rent"],
        "price",
        sum_copies("n"),
    )
    ratio_expr = "if(median_rent > 0, median_home_value / (12 * median_rent), NULL)"
    return (
        medians_df.groupBy(*METRO_YEAR)
        .agg(
            F.expr("max(price) FILTER (WHERE NOT is_rent) AS median_home_value"),
            F.expr("max(price) FILTER (WHERE is_rent) AS median_rent"),
            F.expr("max(n) FILTER (WHERE NOT is_rent) AS n_home_values"),
            F.expr("max(n) FILTER (WHERE is_rent) AS n_rents"),
        )
        .where("n_home_values > 0 AND n_rents > 0")
        .withColumn("price_to_rent", F.expr(ratio_expr))
    )


def estimate_percentiles(panel: Panel, accuracy: int = 1000) -> DataFrame:
    """Estimate five percentiles per category, metro and year, with rank error at most ``1 / accuracy``."""
    values_df = explode_copies(select_metro_year_values(panel, "category"))
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        values_df.groupBy("category", *METRO_YEAR)
        .agg(
            F.expr("count(*) AS n_values"),
            F.percentile_approx("value", quantiles, accuracy).alias("estimates"),
        )
        .selectExpr(
            "* EXCEPT (estimates)",
            *[f"estimates[{i}] AS p{p}" for i, p in enumerate(PERCENTILES)],
        )
    )
