"""Data profiles of the source tables and the panel: coverage, missing values and dropped rows.

Profiles that need regions or indicators aggregate the observations first and join only the
counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.values import all_not_null, is_finite
from hearthstat.operators.copies import COPIES_COLUMN, explode_copies, sum_copies
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import checkpoint
from hearthstat.panel.prices import (
    HOME_VALUES,
    PRICE_COLUMNS,
    PRICE_KEY,
    RENTALS,
    SERIES,
    with_indicator_columns,
)
from hearthstat.panel.star import (
    MODEL_COLUMNS,
    PANEL_COLUMNS,
    Panel,
    is_complete_region,
)
from hearthstat.regions.parsing import ZIP_LEVEL_FILTER

_FLOAT_TYPES = ("float", "double")


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows with a null or NaN value, and its rows with a null id."""
    profiles = []
    for name, table in tables.items():
        missing_checks = [f"`{column}` IS NULL" for column in table.columns]
        missing_checks += [
            f"isnan(`{c}`)" for c, dtype in table.dtypes if dtype in _FLOAT_TYPES
        ]
        null_id_checks = [
            f"{column} IS NULL" for column in SERIES if column in table.columns
        ]
        n_incomplete_sql = f"count_if({' OR '.join(missing_checks)})"
        profiles.append(
            table.select(
                F.lit(name).alias("table_name"),
                F.expr("count(*) AS n_rows"),
                F.expr(f"{n_incomplete_sql} AS n_incomplete"),
                F.expr(f"{n_incomplete_sql} > 0 AS has_missing"),
                F.expr(
                    f"count_if({' OR '.join(null_id_checks) or 'false'}) AS n_null_ids"
                ),
            )
        )
    return reduce(DataFrame.union, profiles)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type and the null, NaN and empty string counts of each table's columns."""
    profiles = [
        table.agg(
            F.inline(
                F.array(*[_column_stats(name, *column) for column in table.dtypes])
            )
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, profiles)


def _column_stats(table_name: str, column: str, data_type: str) -> Column:
    col, always_false = F.col(column), F.lit(False)
    return F.struct(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(data_type).alias("data_type"),
        F.count("*").alias("n_rows"),
        F.count_if(col.isNull()).alias("n_null"),
        F.count_if(col.isNaN() if data_type in _FLOAT_TYPES else always_false).alias(
            "n_nan"
        ),
        F.count_if(col == "" if data_type == "string" else always_false).alias(
            "n_empty"
        ),
    )


def summarize_indicator_volumes(
    observations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return the row count, region count and date range per observed indicator id, known or not."""
    volumes = observations.groupBy("indicator_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT region_id) AS n_regions"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
    )
    return indicators.join(volumes, "indicator_id", "right")


def estimate_region_coverage(prices: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate the distinct region count per indicator and year; a null year means all years.

    Theta sketches are exact up to ``2 ** log2_entries`` regions and within about 1% beyond that.
    The yearly sketches are merged for the overall estimate. Row order and duplicates do not affect
    the estimates.
    """
    yearly_sketches = prices.groupBy("indicator_id", F.expr("year(date) AS year")).agg(
        F.expr("count(*) AS n_rows"),
        F.theta_sketch_agg("region_id", log2_entries).alias("regions"),
    )
    merged_sketch = F.theta_union_agg("regions", log2_entries)
    grouping_sets = [["indicator_id", "year"], ["indicator_id"]]
    return yearly_sketches.groupingSets(grouping_sets, "indicator_id", "year").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.theta_sketch_estimate(merged_sketch).alias("approx_regions"),
    )


def summarize_region_types(regions: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the regions, regions with observations, and observations for each region type."""
    return (
        regions.join(observations.groupBy("region_id").count(), "region_id", "left")
        .groupBy("region_type")
        .agg(
            F.expr("count(*) AS n_regions"),
            F.expr("count(count) AS n_observed_regions"),
            F.expr("coalesce(sum(count), 0) AS n_observations"),
        )
    )


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Find duplicate non-null keys, and label each by whether its values match or conflict."""
    finite_value = F.when(is_finite("value"), F.col("value"))
    return (
        observations.where(all_not_null(*PRICE_KEY))
        .groupBy(*PRICE_COLUMNS)
        .count()
        .groupBy(*PRICE_KEY)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(*) AS n_distinct_values"),
            F.expr("if(count(*) = 1, 'repeat', 'conflict') AS kind"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
        .where("n_rows > 1")
    )


def count_drop_reasons(
    observations: DataFrame, regions: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Count the observations kept in the panel and those dropped for each reason, per year."""
    indicator_outcome_sql = """CASE
        WHEN indicator_id IS NULL THEN 'null_indicator'
        WHEN known_indicator IS NULL THEN 'unknown_indicator'
        ELSE 'kept'
    END AS by_indicator"""
    outcome_sql = """CASE
        WHEN region_id IS NULL THEN 'null_region'
        WHEN zip_level IS NULL THEN 'unknown_region'
        WHEN NOT zip_level THEN 'not_zip_level'
        ELSE by_indicator
    END AS outcome"""
    region_levels = regions.selectExpr(
        "region_id", f"({ZIP_LEVEL_FILTER}) IS TRUE AS zip_level"
    )
    return (
        with_indicator_columns(observations, indicators, "true AS known_indicator")
        .groupBy(
            "region_id", F.expr(indicator_outcome_sql), F.expr("year(date) AS year")
        )
        .count()
        .join(region_levels, "region_id", "left")
        .groupBy(F.expr(outcome_sql), "year")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(DISTINCT region_id) AS n_regions"),
        )
    )


def count_by_category(panel: Panel) -> DataFrame:
    """Count the panel's rows per indicator category."""
    series_counts = panel.describe(panel.observations.groupBy(*SERIES).count())
    return series_counts.groupBy("category").agg(
        F.expr(f"sum(count * {COPIES_COLUMN}) AS n_rows")
    )


def count_by_series(observations: DataFrame) -> DataFrame:
    """Count rows (``n``) and finite values (``n_finite``) per series, including null keys.

    The result is checkpointed.
    """
    return checkpoint(
        observations.groupBy(*SERIES).agg(
            F.expr("count(*) AS n"), F.count_if(is_finite("value")).alias("n_finite")
        )
    )


def row_counts(
    panel: Panel, raw_regions: DataFrame, series_counts: DataFrame | None = None
) -> DataFrame:
    """Count the rows at each pipeline stage, from the source tables to the model input.

    Pass ``series_counts`` to reuse an existing ``count_by_series`` result for the panel.
    """
    if series_counts is None:
        series_counts = count_by_series(panel.observations)
    joined_df = (
        join_lookup(series_counts, panel.regions, ["region_id"])
        .join(panel.indicators.withColumn("known", F.lit(True)), "indicator_id", "left")
        .withColumn("complete", is_complete_region())
    )
    joined_count_exprs = {
        "with_region": f"n * {COPIES_COLUMN}",
        "panel": f"if(known, n * {COPIES_COLUMN}, 0)",
        "home_values": f"if(category = '{HOME_VALUES}', n * {COPIES_COLUMN}, 0)",
        "rentals": f"if(category = '{RENTALS}', n * {COPIES_COLUMN}, 0)",
        "model_input": f"if(category = '{RENTALS}' AND complete, n_finite * {COPIES_COLUMN}, 0)",
    }
    return (
        _sum_by_stage(series_counts, {"observations": "n"})
        .union(
            _sum_by_stage(
                raw_regions, {"regions": "1", "zip_regions": f"int({ZIP_LEVEL_FILTER})"}
            )
        )
        .union(_sum_by_stage(panel.regions.rows, {"enriched_regions": COPIES_COLUMN}))
        .union(_sum_by_stage(joined_df, joined_count_exprs))
    )


def _sum_by_stage(df: DataFrame, count_exprs: Mapping[str, str]) -> DataFrame:
    totals_sql = ", ".join(
        f"'{name}', coalesce(sum({sql}), 0)" for name, sql in count_exprs.items()
    )
    return df.selectExpr(f"stack({len(count_exprs)}, {totals_sql}) AS (stage, n_rows)")


def profile_nulls(panel: Panel) -> DataFrame:
    """Count each column's nulls before and after incomplete rows are dropped, in one pass."""
    stages = {"before": ("true", PANEL_COLUMNS), "after": ("complete", MODEL_COLUMNS)}
    null_stats = [
        F.struct(
            F.expr(f"'{stage}' AS stage"),
            F.expr(f"'{column}' AS column_name"),
            sum_copies("n_rows", condition),
            sum_copies("n_null", f"{condition} AND {column} IS NULL"),
        )
        for stage, (condition, columns) in stages.items()
        for column in columns
    ]
    is_complete = is_complete_region() & is_finite("value")
    counted_df = panel.counted_rows(*PANEL_COLUMNS).withColumn("complete", is_complete)
    return counted_df.agg(F.inline(F.array(*null_stats)))


def get_earliest_rows(panel: Panel, n: int) -> DataFrame:
    """Return the first ``n`` rows by date, null dates first, numbered from 1 in ``row_no``."""
    sort_cols = ("date", *SERIES, "value")
    region_cols = ("zip_code", "state", "county", "city")
    candidates = explode_copies(
        panel.counted_rows(*sort_cols, *region_cols).orderBy(*sort_cols).limit(n)
    )
    earliest_df = candidates.orderBy(*sort_cols).limit(n)
    ranked_rows = F.posexplode(
        F.sort_array(F.collect_list(F.struct(*sort_cols, *region_cols)))
    )
    return earliest_df.agg(ranked_rows).selectExpr(
        "pos + 1 AS row_no", *[f"col.{name}" for name in (*PRICE_COLUMNS, *region_cols)]
    )
