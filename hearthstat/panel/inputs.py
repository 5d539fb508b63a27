"""Analysis inputs: raw tables or upstream job outputs, optionally filtered to a segment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.operators.copies import collapse_duplicates
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import stage
from hearthstat.panel.prices import (
    PRICE_COLUMNS,
    filter_by_categories,
    filter_by_indicators,
)
from hearthstat.panel.updates import PriceStore
from hearthstat.regions.enrichment import (
    CLEAN_REGIONS_TABLE,
    backfill,
    load_regions_with_lookups,
)
from hearthstat.sources import price_download
from hearthstat.sources.tables import Tables
from hearthstat.storage.workspace import Workspace


@dataclass(frozen=True)
class Segment:
    """A market segment filter. A row must exactly match a value in every list that is set."""

    states: Sequence[str] | None = None
    metros: Sequence[str] | None = None
    indicators: Sequence[str] | None = None
    categories: Sequence[str] | None = None

    def holds_place(self) -> Column:
        return _optional_isin("state", self.states) & _optional_isin(
            "metro", self.metros
        )

    def holds_indicator(self) -> Column:
        return _optional_isin("indicator_id", self.indicators) & _optional_isin(
            "category", self.categories
        )


@dataclass(frozen=True)
class Inputs:
    """Input configuration that export, trend, series and model jobs accept in place of a directory.

    ``prices_from`` is the output directory of ``observation_upsert`` or ``price_csv_ingest``, whose
    prices replace the ``observations`` table. If it holds both outputs, the upserted prices take
    precedence. ``regions_from`` is the output directory of ``region_enrich``, which replaces the
    regions and their lookup tables.
    """

    data_dir: str
    prices_from: str | None = None
    regions_from: str | None = None
    segment: Segment = Segment()

    @classmethod
    def of(cls, source: Source) -> Inputs:
        return source if isinstance(source, cls) else cls(source)

    def tables(self, spark: SparkSession) -> Tables:
        return Tables(spark, self.data_dir)

    def indicators(self, spark: SparkSession) -> DataFrame:
        """Return the segment's indicators."""
        return self.tables(spark)["indicators"].where(self.segment.holds_indicator())

    def clean_regions(self, spark: SparkSession) -> DataFrame:
        """Return the segment's cleaned regions, with duplicates collapsed into a count column."""
        if self.regions_from is None:
            regions = backfill(load_regions_with_lookups(self.tables(spark)))
        else:
            regions_table = Workspace(spark, self.regions_from).table(
                CLEAN_REGIONS_TABLE
            )
            regions = collapse_duplicates(regions_table.read())
        return regions.where(self.segment.holds_place())

    def all_prices(self, spark: SparkSession) -> tuple[DataFrame, Column | None]:
        """Return the unfiltered prices and, if available, an expression to distinguish duplicates."""
        if self.prices_from is None:
            tables = self.tables(spark)
            return tables["observations"], tables.origin("observations")
        workspace = Workspace(spark, self.prices_from)
        if (store := PriceStore(workspace)).exists():
            return store.read().select(*PRICE_COLUMNS), F.lit("no key repeats")
        prices = price_download.get_loaded_prices(
            workspace.table(price_download.LINES_TABLE).read()
        )
        return prices, F.struct(*price_download.LINEAGE_COLUMNS)

    def observations(self, spark: SparkSession, *categories: str) -> DataFrame:
        """Return the segment's prices without region attributes, optionally filtered by category."""
        prices = self.all_prices(spark)[0]
        segment = self.segment
        if categories:
            prices = filter_by_categories(prices, self.indicators(spark), *categories)
        elif (segment.indicators, segment.categories) != (None, None):
            prices = filter_by_indicators(prices, self.indicators(spark))
        if (segment.states, segment.metros) != (None, None):
            regions = stage(self.clean_regions(spark).select("region_id"))
            prices = join_lookup(prices, regions, ["region_id"], "left_semi")
        return prices.select(*PRICE_COLUMNS)


Source = str | Inputs


def _optional_isin(column: str, values: Sequence[str] | None) -> Column:
    if isinstance(values, str):
        raise TypeError(
            f"A segment takes a list of values for {column}, not the text {values!r}."
        )
    return F.lit(True) if values is None else F.col(column).isin(list(values))
