"""Sudden spikes and lasting falls within a series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.operators.joins import hot_keys
from hearthstat.operators.medians import grouped_median
from hearthstat.panel.prices import SERIES, filter_valid_prices
from hearthstat.series.grid import ordered_series_window, series_window

_WINDOW_RADIUS_MONTHS = 3
_MIN_NEIGHBOURS = 3


def flag_spikes(levels: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare each level with the median of the three calendar months on either side.

    Adds that median as ``expected``, ``n_neighbours``, and a ``direction`` of "high" or "low"
    where the level is off by more than ``factor``. A month with few neighbours is not judged.
    """
    ordered = ordered_series_window()
    offsets = [
        offset
        for offset in range(-_WINDOW_RADIUS_MONTHS, _WINDOW_RADIUS_MONTHS + 1)
        if offset
    ]
    shifted = {
        f"{column}_{i}": F.lead(column, offset).over(ordered)
        for i, offset in enumerate(offsets)
        for column in ("month_no", "level")
    }
    nearby = [
        f"if(abs(month_no_{i} - month_no) <= {_WINDOW_RADIUS_MONTHS}, level_{i}, NULL)"
        for i in range(len(offsets))
    ]
    # Coming out of a generator, these are computed once rather than copied into every use.
    neighbours = f"""inline(array(struct(
        sort_array(array({", ".join(nearby)}), false) AS ranked,
        {" + ".join(f"int({level} IS NOT NULL)" for level in nearby)} AS n_neighbours
    )))"""
    middle = "(get(ranked, int((n_neighbours - 1) / 2)) + get(ranked, int(n_neighbours / 2))) / 2"
    direction = f"""CASE
        WHEN n_neighbours < {_MIN_NEIGHBOURS} OR expected <= 0 THEN NULL
        WHEN level > expected * {factor!r}D THEN 'high'
        WHEN level < expected / {factor!r}D THEN 'low'
    END"""
    return (
        levels.withColumns(shifted)
        .selectExpr(*levels.columns, neighbours)
        .selectExpr("* EXCEPT (ranked)", f"{middle} AS expected")
        .withColumn("direction", F.expr(direction))
    )


def compute_max_drawdowns(observations: DataFrame) -> DataFrame:
    """Each series' deepest fall between two yearly medians, and the year it was made good.

    Only positive values count. Of equal falls the earliest wins; a series that never fell has
    no row.
    """
    values = (
        filter_valid_prices(observations)
        .where("value > 0")
        .withColumn("year", F.year("date"))
    )
    # A count by region needs one column and hardly any shuffle, and bounds every group in it.
    crowded = hot_keys(observations, ["region_id"]).hashes
    yearly = grouped_median(values, [*SERIES, "year"], "level", all_small=not crowded)
    earlier = series_window().orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.expr("max_by(struct(year, level), struct(level, -year))").over(earlier)
    fall = F.expr("""min_by(
            struct(
                peak.year AS peak_year, peak.level AS peak_value,
                year AS trough_year, level AS trough_value
            ),
            if(level < peak.level, struct(level / peak.level, year), NULL)
        )""").over(series_window())
    recovered = "year > fall.trough_year AND level >= fall.peak_value"
    return (
        yearly.withColumn("peak", peak)
        .withColumn("fall", fall)
        .where("fall IS NOT NULL")
        .groupBy(*SERIES, "fall")
        .agg(F.expr(f"min(year) FILTER (WHERE {recovered}) AS recovery_year"))
        .selectExpr(
            *SERIES,
            "fall.*",
            "100 * (fall.peak_value - fall.trough_value) / fall.peak_value AS fall_pct",
            "recovery_year",
        )
    )
