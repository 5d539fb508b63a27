"""Comparison of ZIP code median prices with the medians of their market segments."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.copies import (
    COPIES_COLUMN,
    collapse_and_checkpoint,
    sum_copies,
)
from hearthstat.operators.medians import grouped_median
from hearthstat.operators.staging import stage
from hearthstat.panel.inputs import Segment
from hearthstat.panel.prices import RENTALS
from hearthstat.panel.star import Panel

_GROUP_KEY = ["segment", "indicator_id", "year"]


def build_standard_segments(panel: Panel) -> dict[str, Segment]:
    """Build the dashboard's segments. Ties for the largest metro are broken by name."""
    grouped_by_metro = panel.regions.rows.where("metro IS NOT NULL").groupBy("metro")
    region_counts_df = grouped_by_metro.agg(
        F.count_distinct("region_id").alias("n_regions")
    )
    largest_metros = [
        row.metro
        for row in region_counts_df.orderBy(F.desc("n_regions"), "metro").head(1)
    ]
    return {
        "single_family": Segment(indicators=["HV_DET", "RN_DET"]),
        "growth_states": Segment(states=["CO", "FL", "TX", "WA"], categories=[RENTALS]),
        "largest_metro": Segment(metros=largest_metros),
    }


def compare_zip_codes(panel: Panel, segments: Mapping[str, Segment]) -> DataFrame:
    """Compare each ZIP code's exact median with its segment's median, per indicator and year.

    Segments may overlap and are evaluated independently, in a single scan of the prices. Prices
    with a null ZIP code form one group, and ``ratio`` is null unless the segment median is positive.
    """
    conditions = {
        name: segment.holds_place() & segment.holds_indicator()
        for name, segment in segments.items()
    }
    segment_col = F.explode(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    values_df = collapse_and_checkpoint(
        panel.where("date IS NOT NULL")
        .values_by(
            "indicator_id",
            "category",
            "state",
            "metro",
            "zip_code",
            "year(date) AS year",
        )
        .where(reduce(or_, conditions.values()))
        .select(
            segment_col.alias("segment"),
            "indicator_id",
            "year",
            "zip_code",
            "value",
            COPIES_COLUMN,
        )
        .where("segment IS NOT NULL")
    )
    staged_segment_medians = stage(
        grouped_median(values_df, _GROUP_KEY, "segment_median")
    )
    zip_medians_df = grouped_median(
        values_df, [*_GROUP_KEY, "zip_code"], "median_value", sum_copies("n_values")
    )
    ratio_expr = "if(segment_median > 0, median_value / segment_median, NULL) AS ratio"
    return zip_medians_df.join(
        staged_segment_medians.for_join(), _GROUP_KEY
    ).selectExpr(
        *_GROUP_KEY,
        "zip_code",
        "n_values",
        "median_value",
        "segment_median",
        ratio_expr,
    )
