"""Per-state linear regression of price on population density."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.copies import COPIES_COLUMN
from hearthstat.operators.joins import with_group_aggregates
from hearthstat.operators.staging import checkpoint
from hearthstat.panel.star import Panel


def fit_density_regressions(panel: Panel) -> DataFrame:
    """Return each state's least-squares fit and RMSE. The slope is null if density is constant.

    Each region has a single density, so its values are aggregated to a mean and variance before
    the join. Sums are centred on the state means for numerical stability on near-perfect fits.
    """
    complete_panel = panel.complete().with_distinct_regions(ignoring=["metro"])
    moments_df = complete_panel.observations.groupBy("region_id").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(value) AS mean"),
        F.expr("var_pop(value) AS variance"),
    )
    region_stats_df = checkpoint(
        moments_df.join(complete_panel.regions.for_join(), "region_id").selectExpr(
            "state", "density", f"n * {COPIES_COLUMN} AS n", "mean", "variance"
        )
    )
    centred_df = with_group_aggregates(
        region_stats_df,
        ["state"],
        F.expr("sum(n * density) / sum(n) AS mean_density"),
        F.expr("sum(n * mean) / sum(n) AS mean_value"),
    ).selectExpr("*", "density - mean_density AS x", "mean - mean_value AS y")
    slope = "if(min(density) < max(density), try_divide(sum(n * x * y), sum(n * x * x)), NULL)"
    squared_error = "n * (variance + pow(y - coalesce(slope, 0) * x, 2))"
    return (
        with_group_aggregates(centred_df, ["state"], F.expr(f"{slope} AS slope"))
        .groupBy("state")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("count(*) AS n_regions"),
            F.expr("max(slope) AS slope"),
            F.expr("max(mean_value - coalesce(slope, 0) * mean_density) AS intercept"),
            F.expr(f"sqrt(sum({squared_error}) / sum(n)) AS rmse"),
        )
    )
