"""Growth metrics and rankings for yearly median rents. Inputs have one row per place and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.functions.values import percent_change
from hearthstat.operators.medians import grouped_median
from hearthstat.operators.staging import checkpoint
from hearthstat.trends.levels import PLACE_KEYS


def compute_yearly_change(medians: DataFrame, place: str = "metro") -> DataFrame:
    """Compute the year-over-year change in median rent; null if the previous year is missing."""
    prev_year_window = (
        Window.partitionBy(*PLACE_KEYS[place]).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        medians.select(*PLACE_KEYS[place], "year", "median_rent")
        .withColumn("previous_rent", F.max("median_rent").over(prev_year_window))
        .withColumn("abs_change", F.expr("median_rent - previous_rent"))
        .withColumn("pct_change", percent_change("previous_rent", "median_rent"))
    )


def rank_most_expensive(medians: DataFrame, k: int, place: str = "metro") -> DataFrame:
    """Return each year's top ``k`` places by rent, with ties, and how many years each is listed.

    Spark also applies the rank limit before the shuffle, so only top-k candidates are shuffled.
    """
    rank_window = Window.partitionBy("year").orderBy(F.desc("median_rent"))
    return (
        medians.select("year", *PLACE_KEYS[place], "median_rent", "n_values")
        .withColumn("rent_rank", F.rank().over(rank_window))
        .where(F.col("rent_rank") <= k)
        .withColumn(
            "years_in_top", F.count("*").over(Window.partitionBy(*PLACE_KEYS[place]))
        )
    )


def compute_total_growth(medians: DataFrame, place: str = "metro") -> DataFrame:
    """Compute the change in each place's median rent from its first year to its last."""
    return (
        medians.groupBy(*PLACE_KEYS[place])
        .agg(
            F.expr("min(year) AS first_year"),
            F.expr("max(year) AS last_year"),
            F.expr("min_by(median_rent, year) AS first_rent"),
            F.expr("max_by(median_rent, year) AS last_rent"),
            F.expr("count(*) AS n_years"),
        )
        .select(
            F.expr("* EXCEPT (n_years)"),
            F.expr("last_rent - first_rent AS abs_growth"),
            percent_change("first_rent", "last_rent").alias("pct_growth"),
            "n_years",
        )
    )


def rank_states(medians: DataFrame) -> DataFrame:
    """Rank states by yearly median rent and by total growth, including year-over-year change.

    Ties share a rank. The unpartitioned window is safe because there are only a few dozen states.
    """
    medians = checkpoint(medians)
    growth_rank = F.rank().over(Window.orderBy(F.desc("pct_growth")))
    totals = compute_total_growth(medians, "state").select(
        "state",
        F.col("pct_growth").alias("total_pct_growth"),
        F.when(F.col("pct_growth").isNotNull(), growth_rank).alias("growth_rank"),
    )
    changes = compute_yearly_change(medians, "state").select(
        "state", "year", "pct_change"
    )
    rent_rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("median_rent")))
    columns = [
        "state",
        "year",
        "n_values",
        "median_rent",
        "pct_change",
        "total_pct_growth",
    ]
    joined_df = medians.join(changes, ["state", "year"]).join(totals, "state")
    return joined_df.select(*columns, rent_rank.alias("rent_rank"), "growth_rank")


def compute_national_acceleration(medians: DataFrame) -> DataFrame:
    """Compute yearly median rent growth across metros and its change from the previous year."""
    changes = checkpoint(compute_yearly_change(medians).where("pct_change IS NOT NULL"))
    counts = [
        F.expr("count(*) AS n_metros"),
        F.expr("count_if(abs_change > 0) AS n_rising"),
    ]
    yearly_df = grouped_median(
        changes, ["year"], "median_pct_change", *counts, value="pct_change"
    )
    prev_year_df = yearly_df.selectExpr(
        "year + 1 AS year", "median_pct_change AS change_before"
    )
    return yearly_df.join(prev_year_df, "year", "left").selectExpr(
        "year",
        "n_metros",
        "n_rising",
        "median_pct_change",
        "median_pct_change - change_before AS acceleration",
    )
