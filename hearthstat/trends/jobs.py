"""Jobs that compute the dashboard metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hearthstat.panel.inputs import Inputs, Segment, Source
from hearthstat.panel.prices import HOME_VALUES, RENTALS
from hearthstat.panel.star import Panel
from hearthstat.storage.workspace import Workspace
from hearthstat.trends import growth, levels, markets, outliers, segments


def _load_rentals(spark: SparkSession, data_dir: Source) -> Panel:
    return Panel.load(spark, data_dir).of(RENTALS)


def _medians(spark: SparkSession, data_dir: Source, place: str = "metro") -> DataFrame:
    return levels.compute_yearly_medians(_load_rentals(spark, data_dir), place)


def median_rent_by_metro_year(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's primary metric: the exact median rent per metro and year."""
    return (
        Workspace(spark, out_dir)
        .table("median_rents")
        .replace(_medians(spark, data_dir))
    )


def fanout_free_rent_medians(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare yearly metro medians with and without join fan-out from duplicate ZIP listings."""
    return levels.compare_fanout_medians(_load_rentals(spark, data_dir))


def median_rent_by_state_month(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the monthly median rent per state and indicator, for use in a time slider."""
    return levels.compute_state_month_medians(_load_rentals(spark, data_dir))


def median_price_by_place(
    spark: SparkSession,
    data_dir: Source,
    category: str = HOME_VALUES,
    place: str = "state",
    period: str = "quarter",
) -> DataFrame:
    """Compute the median of each indicator in a category, by the given place and period grain."""
    return levels.compute_place_period_medians(
        Panel.load(spark, data_dir).of(category), place, period
    )


def place_rent_summary(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Summarize rental volume and price level for every state, metro, county, city and ZIP code."""
    return levels.summarize_places(_load_rentals(spark, data_dir))


def full_panel_rollup(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Write yearly national, state and metro aggregates so the dashboard can avoid sampling."""
    rollup = levels.yearly_rollup(Panel.load(spark, data_dir))
    return Workspace(spark, out_dir).table("yearly_rollup").replace(rollup)


def price_to_rent_by_metro(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute home values, rents and the price-to-rent ratio per metro and year."""
    return levels.price_to_rent(Panel.load(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate rent and home value percentiles per metro and year in a single pass."""
    return levels.estimate_percentiles(
        Panel.load(spark, data_dir).of(RENTALS, HOME_VALUES)
    )


def metro_rent_yearly_change(
    spark: SparkSession, data_dir: Source, place: str = "metro"
) -> DataFrame:
    """Compute the year-over-year change in median rent per place (metro by default)."""
    return growth.compute_yearly_change(_medians(spark, data_dir, place), place)


def most_expensive_metros(
    spark: SparkSession, data_dir: Source, k: int = 10, place: str = "metro"
) -> DataFrame:
    """Rank each year's ``k`` most expensive places and count their years in the top ``k``."""
    return growth.rank_most_expensive(_medians(spark, data_dir, place), k, place)


def metro_rent_total_growth(
    spark: SparkSession, data_dir: Source, place: str = "metro"
) -> DataFrame:
    """Compute median rent growth from the first year to the last per place (metro by default)."""
    return growth.compute_total_growth(_medians(spark, data_dir, place), place)


def state_rent_growth_ranking(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank states by median rent in each year and by total rent growth across all years."""
    return growth.rank_states(_medians(spark, data_dir, "state"))


def market_segment_study(
    spark: SparkSession, data_dir: Source, named: Mapping[str, Segment] | None = None
) -> DataFrame:
    """Compare each ZIP code's yearly median prices with those of its market segments.

    ``named`` maps segment names to their definitions. The default segments are single-family
    homes, rentals in four fast-growing states, and the metro with the most regions.
    """
    panel = Panel.load(spark, data_dir)
    return segments.compare_zip_codes(
        panel, named or segments.build_standard_segments(panel)
    )


def national_rent_acceleration(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute yearly median rent growth across metros and its change from the previous year."""
    return growth.compute_national_acceleration(_medians(spark, data_dir))


def peer_price_outliers(
    spark: SparkSession, data_dir: Source, min_peers: int = 10, threshold: float = 6.0
) -> DataFrame:
    """Find rents and home values that are outliers within their metro and year."""
    panel = Panel.load(spark, data_dir).of(RENTALS, HOME_VALUES)
    return outliers.find_peer_outliers(panel, min_peers, threshold)


def latest_rent_map(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each ZIP-level region's latest rent, year-over-year change and coordinates."""
    inputs = Inputs.of(data_dir)
    tables = inputs.tables(spark)
    rents = inputs.observations(spark, RENTALS)
    return markets.get_latest_rents(rents, tables["regions"], tables["zip_geo"])


def zip_market_clusters(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    k: int = 5,
    seed: int = 17,
) -> DataFrame:
    """Cluster regions by rent and density, and write the centroids and silhouette score."""
    clustered = markets.cluster_markets(_load_rentals(spark, data_dir), k, seed)
    Workspace(spark, out_dir).table("market_clusters").replace(
        markets.describe_clusters(clustered)
    )
    return clustered.drop("features")


def rent_hotspots(
    spark: SparkSession, data_dir: Source, radius_km: float = 50.0, min_points: int = 4
) -> DataFrame:
    """Find spatial clusters of expensive ZIP codes across metro borders, plus unclustered ones."""
    zip_geo = Inputs.of(data_dir).tables(spark)["zip_geo"]
    return markets.find_hotspots(
        _load_rentals(spark, data_dir), zip_geo, radius_km, min_points
    )
