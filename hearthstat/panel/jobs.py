"""Jobs that build, profile, export and update the price panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.panel import exports, profiles, views
from hearthstat.panel.inputs import Inputs, Source
from hearthstat.panel.prices import HOME_VALUES, RENTALS, filter_valid_prices
from hearthstat.panel.star import Panel, read_panel, write_panel
from hearthstat.panel.updates import PriceStore
from hearthstat.sources.tables import Tables
from hearthstat.storage.workspace import Workspace

SOURCE_TABLES = ("observations", "indicators", "regions")


def price_panel(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the observations joined to cleaned regions and indicators, partitioned by category."""
    table = Workspace(spark, out_dir).table("panel")
    write_panel(Panel.load(spark, data_dir), table)
    return read_panel(table)


def rental_export(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the panel's rentals as date-sorted CSV for the dashboard, and read them back."""
    rentals = Panel.load(spark, data_dir).of(RENTALS)
    return exports.export_panel(
        rentals, Workspace(spark, out_dir), "rentals", single_file
    )


def home_value_export(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export all home values, not just a sample, as date-sorted CSV, and read them back.

    Every row repeats its region's names, so the files are compressed unless ``compression``
    is "none".
    """
    home_values = Panel.load(spark, data_dir).of(HOME_VALUES)
    workspace = Workspace(spark, out_dir)
    return exports.export_panel(
        home_values, workspace, "home_values", compression=compression
    )


def dashboard_sample_export(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    fraction: float = 0.01,
    seed: int = 17,
) -> DataFrame:
    """Export reproducible samples of the panel and its home values, both too large to chart in full."""
    panel = Panel.load(spark, data_dir)
    return exports.export_samples(panel, Workspace(spark, out_dir), fraction, seed)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage, to show where rows are dropped or joins fan out."""
    return profiles.row_counts(
        Panel.load(spark, data_dir), Tables(spark, data_dir)["regions"]
    )


def rental_null_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count each rental column's nulls, before and after incomplete rows are dropped."""
    return profiles.profile_nulls(Panel.load(spark, data_dir).of(RENTALS))


def source_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the observations, indicators and regions for missing values and null ids."""
    tables = Tables(spark, data_dir)
    return profiles.count_missing_values({name: tables[name] for name in SOURCE_TABLES})


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source column with its data type and its null, NaN and empty string counts."""
    tables = Tables(spark, data_dir)
    return profiles.profile_columns({name: tables[name] for name in SOURCE_TABLES})


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each indicator in the price table with its row count, region count and date range."""
    tables = Tables(spark, data_dir)
    return profiles.summarize_indicator_volumes(
        tables["observations"], tables["indicators"]
    )


def approx_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many regions each indicator covers, per year and over all years."""
    return profiles.estimate_region_coverage(
        filter_valid_prices(Tables(spark, data_dir)["observations"])
    )


def region_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions and observations for each region type."""
    tables = Tables(spark, data_dir)
    return profiles.summarize_region_types(tables["regions"], tables["observations"])


def rent_indicator_means(
    spark: SparkSession, data_dir: str, pattern: str = "R%", n: int = 5
) -> DataFrame:
    """Query the ``prices`` view for the means of the first ``n`` indicators matching ``pattern``."""
    prices = Tables(spark, data_dir)["observations"]
    query_params = {"pattern": pattern, "n": n}
    return views.query_view(
        prices, views.PRICES_VIEW, views.INDICATOR_MEANS_SQL, query_params
    )


def panel_category_counts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the panel's rows per indicator category."""
    return profiles.count_by_category(Panel.load(spark, data_dir))


def earliest_rentals_preview(
    spark: SparkSession, data_dir: Source, n: int = 5
) -> DataFrame:
    """Preview the first rows of the cleaned rentals in date order."""
    return profiles.get_earliest_rows(
        Panel.load(spark, data_dir).of(RENTALS).complete(), n
    )


def panel_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations kept in the panel and those dropped on a join key, by reason."""
    tables = Tables(spark, data_dir)
    return profiles.count_drop_reasons(
        tables["observations"], tables["regions"], tables["indicators"]
    )


def observation_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicates of the price table's assumed primary key: indicator, region and date."""
    return profiles.find_duplicate_keys(Tables(spark, data_dir)["observations"])


def observation_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prices_from: str | None = None,
) -> DataFrame:
    """Upsert update batches into the stored price table: insert new months, update existing ones.

    The initial load comes from ``observations``, or from the prices that another job stored in
    ``prices_from``. Once the table exists, only ``observation_updates`` is needed.
    """
    store = PriceStore(Workspace(spark, out_dir))
    sizes = None
    if not store.exists():
        sizes = store.load_once(Inputs(data_dir, prices_from).observations(spark))
    store.merge(Tables(spark, data_dir)["observation_updates"], sizes)
    return store.read()
