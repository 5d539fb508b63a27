"""Star schema for the panel: one fact table and two dimensions, joined as late as possible."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.functions.values import is_finite
from hearthstat.operators.copies import (
    COPIES_COLUMN,
    collapse_duplicates,
    explode_copies,
)
from hearthstat.operators.joins import HotKeys, hot_keys, join_lookup
from hearthstat.operators.sampling import ROW_KEY, with_row_keys
from hearthstat.operators.staging import Staged, gather_by, stage
from hearthstat.panel.inputs import Inputs, Source
from hearthstat.panel.prices import (
    PRICE_COLUMNS,
    filter_by_indicators,
    with_indicator_columns,
)
from hearthstat.regions.parsing import PLACE_COLUMNS
from hearthstat.storage.table import StoredTable

PANEL_COLUMNS = (
    *PRICE_COLUMNS,
    *PLACE_COLUMNS,
    "population",
    "density",
    "indicator",
    "category",
)
# Exclude metro as a feature because too many regions do not belong to one.
MODEL_COLUMNS = tuple(column for column in PANEL_COLUMNS if column != "metro")


def is_complete_region() -> Column:
    """Return a predicate for regions with the state and finite density required for modelling."""
    return F.expr("state IS NOT NULL") & is_finite("density")


@dataclass(frozen=True)
class Panel:
    """The observations fact table with its region and indicator dimensions.

    Keeping the tables separate lets jobs filter and aggregate the observations before the join.
    The join drops observations with an unknown indicator, or an unknown or non-ZIP-level region.
    ``regions`` holds the clean regions, with duplicates represented by a ``copies`` count.
    ``origin`` is an optional expression on the observations that distinguishes duplicate rows.
    """

    observations: DataFrame
    regions: Staged
    indicators: DataFrame
    origin: Column | None = None
    hot_regions: Callable[[], HotKeys] | None = None

    def __post_init__(self) -> None:
        # Detect hot keys lazily, and share the cached result with all filtered copies of the panel.
        if self.hot_regions is None:
            find_hot_regions = cache(
                partial(hot_keys, self.observations, ["region_id"])
            )
            object.__setattr__(self, "hot_regions", find_hot_regions)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: Source) -> Panel:
        """Load the panel from ``data_dir``. Eagerly builds and sizes the clean region table."""
        inputs = Inputs.of(data_dir)
        prices_df, origin = inputs.all_prices(spark)
        return replace(cls.around(prices_df, inputs), origin=origin)

    @classmethod
    def around(cls, observations_df: DataFrame, data_dir: Source) -> Panel:
        """Build a panel from the given observations and the dimension tables in ``data_dir``."""
        spark = observations_df.sparkSession
        inputs = Inputs.of(data_dir)
        return cls(
            observations_df,
            stage(inputs.clean_regions(spark)),
            inputs.indicators(spark),
        )

    def over(self, observations_df: DataFrame) -> Panel:
        """Return a panel with the given observations and the same dimension tables."""
        return Panel(observations_df, self.regions, self.indicators)

    def where(self, condition: Column | str) -> Panel:
        """Filter the observations. The condition may only reference observation columns."""
        return replace(self, observations=self.observations.where(condition))

    def where_region(self, condition: Column | str) -> Panel:
        """Filter the region dimension by a condition."""
        return replace(
            self, regions=self.regions.narrowed(lambda df: df.where(condition))
        )

    def with_distinct_regions(self, ignoring: Sequence[str] = ()) -> Panel:
        """Drop the ``ignoring`` columns and collapse duplicate region rows into ``copies``."""
        deduplicated = self.regions.narrowed(
            lambda df: collapse_duplicates(df.drop(*ignoring))
        )
        return replace(self, regions=deduplicated)

    def of(self, *categories: str) -> Panel:
        """Filter the indicators and their observations to the given categories."""
        indicators_df = self.indicators.where(F.col("category").isin(*categories))
        observations_df = filter_by_indicators(self.observations, indicators_df)
        return replace(self, observations=observations_df, indicators=indicators_df)

    def complete(self) -> Panel:
        """Filter to rows usable for training: non-null state, finite density and finite value."""
        return self.where(is_finite("value")).where_region(is_complete_region())

    def counted_rows(self, *expressions: str) -> DataFrame:
        """Select SQL expressions from the joined panel, plus the ZIP fan-out count ``copies``.

        Region and indicator columns are joined only if they are passed as bare column names.
        """
        required = {"region_id", COPIES_COLUMN, *expressions}
        regions = self.regions.select(
            *[c for c in self.regions.rows.columns if c in required]
        )
        matched_df = filter_by_indicators(self.observations, self.indicators)
        joined_df = join_lookup(
            matched_df, regions, ["region_id"], find_hot=self.hot_regions
        )
        if indicator_cols := [
            column for column in ("indicator", "category") if column in required
        ]:
            joined_df = with_indicator_columns(
                joined_df, self.indicators, *indicator_cols
            )
        return joined_df.selectExpr(*expressions, COPIES_COLUMN)

    def rows(self, columns: Sequence[str] = PANEL_COLUMNS) -> DataFrame:
        """Return the joined panel with ``copies`` exploded into individual rows."""
        return explode_copies(self.counted_rows(*columns))

    def keyed_observations(self) -> DataFrame:
        """Return the prices with a ``row_key``. Requires a shuffle only if ``origin`` is unset."""
        if self.origin is None:
            return with_row_keys(self.observations.select(*PRICE_COLUMNS))
        row_key = F.xxhash64(*PRICE_COLUMNS, self.origin).alias(ROW_KEY)
        return self.observations.select(*PRICE_COLUMNS, row_key)

    def keyed_rows(self, columns: Sequence[str] = PANEL_COLUMNS) -> DataFrame:
        """Return ``rows`` with a ``row_key`` for sampling, distinct for each region listing."""
        keyed_panel = replace(
            self.with_distinct_regions(), observations=self.keyed_observations()
        )
        counted_df = keyed_panel.counted_rows(
            *dict.fromkeys([*columns, "metro", ROW_KEY])
        )
        exploded_df = counted_df.selectExpr(
            "*", f"explode(sequence(1L, {COPIES_COLUMN})) AS listing"
        )
        return exploded_df.select(
            *columns, F.xxhash64(ROW_KEY, "metro", "listing").alias(ROW_KEY)
        )

    def values_by(self, *expressions: str) -> DataFrame:
        """Return ``counted_rows`` for the expressions and ``value``, keeping only finite values."""
        return self.where(is_finite("value")).counted_rows(*expressions, "value")

    def describe(self, aggregates_df: DataFrame) -> DataFrame:
        """Join all indicator and region columns to aggregates that have a few rows per series."""
        enriched_df = aggregates_df.join(self.indicators, "indicator_id")
        return enriched_df.join(self.regions.for_join(), "region_id")


def write_panel(
    panel: Panel, table: StoredTable, region_counts_df: DataFrame | None = None
) -> None:
    """Overwrite the table with the panel, partitioned by category.

    Passing ``region_counts_df`` (observation ``count`` per non-null ``region_id``) can save a scan.
    """
    if not panel.regions.fits_broadcast:
        non_null_df = panel.observations.where("region_id IS NOT NULL")
        panel = replace(
            panel, observations=gather_by(non_null_df, ["region_id"], region_counts_df)
        )
    # Partition paths cannot distinguish empty strings from null, so keep category in the files too.
    table.replace(
        panel.rows().withColumn("section", F.col("category")), partition_by="section"
    )


def read_panel(table: StoredTable, category: str | None = None) -> DataFrame:
    """Read a stored panel, optionally pruning to the partition for one category."""
    df = table.read()
    if category is not None:
        df = df.where(F.col("section").eqNullSafe(category or None))
        df = df.where(F.col("category") == category)
    return df.select(*PANEL_COLUMNS)
