"""Jobs that parse, enrich, audit and refresh the regions."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hearthstat.functions import descriptors
from hearthstat.operators.copies import explode_copies
from hearthstat.operators.staging import checkpoint
from hearthstat.panel.prices import filter_by_indicators
from hearthstat.regions import audits, enrichment, history, parsing
from hearthstat.sources.region_extracts import (
    SNAPSHOT_DATE,
    load_snapshot,
    read_extracts,
)
from hearthstat.sources.tables import Tables
from hearthstat.storage.workspace import Workspace

DEFAULT_RULES = {
    "zip_plus4": descriptors.zip_plus4,
    "county_like": descriptors.county_like,
}


def _load_place_names(tables: Tables) -> DataFrame:
    return parsing.build_place_names(tables["cities"], tables["metro_names"])


def place_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities, city aliases, metros and state codes that the parser recognises."""
    tables = Tables(spark, data_dir)
    return parsing.build_vocabulary(tables["cities"], tables["metro_names"])


def region_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split descriptors of all region types into ordered tokens and flag their candidate types."""
    tables = Tables(spark, data_dir)
    tokens_df = parsing.classify_tokens(tables["regions"], _load_place_names(tables))
    return tokens_df.where("token IS NOT NULL")


def region_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ZIP-level descriptor into ZIP code, state, county, city and metro."""
    return enrichment.load_parsed_regions(Tables(spark, data_dir))


def region_custom_extractors(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, parsing.Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Apply named extraction rules to each ZIP-level descriptor, adding one column per rule."""
    return parsing.apply_rules(Tables(spark, data_dir)["regions"], rules)


def region_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_from: str | None = None,
    snapshot_date: str = SNAPSHOT_DATE,
) -> DataFrame:
    """Write the clean region table, with missing values backfilled from the ZIP lookups.

    Also writes the row counts before and after each lookup join. Set ``snapshot_from`` to the
    output directory of ``region_snapshot_reload`` to read its snapshot instead of ``regions``.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    extract_date = datetime.date.fromisoformat(snapshot_date)
    regions_df = (
        load_snapshot(Workspace(spark, snapshot_from), extract_date)
        if snapshot_from
        else None
    )
    parsed_df = checkpoint(enrichment.load_parsed_regions(tables, regions_df))
    zip_geo_df = tables["zip_geo"]
    joined_df = enrichment.join_zip_lookups(parsed_df, zip_geo_df, tables["zip_metro"])
    workspace.table("lookup_row_counts").replace(
        audits.lookup_row_counts(
            parsed_df, enrichment.join_zip_directory(parsed_df, zip_geo_df), joined_df
        )
    )
    clean_df = explode_copies(enrichment.backfill(joined_df))
    return workspace.table(enrichment.CLEAN_REGIONS_TABLE).replace(clean_df)


def lookup_agreement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the parsed fields match the ZIP lookups, before the backfill."""
    return audits.lookup_agreement(
        enrichment.load_regions_with_lookups(Tables(spark, data_dir))
    )


def backfill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values backfilled from the ZIP lookups and the remaining conflicts."""
    return audits.backfill_effect(
        enrichment.load_regions_with_lookups(Tables(spark, data_dir))
    )


def unmatched_zip_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ZIP-level regions that get no state from the ZIP directory."""
    tables = Tables(spark, data_dir)
    return audits.find_unmatched_regions(tables["regions"], tables["zip_geo"])


def zip_metro_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions that fan out in the ZIP-to-metro join, with the extra panel row count."""
    tables = Tables(spark, data_dir)
    observations_df = filter_by_indicators(tables["observations"], tables["indicators"])
    return audits.find_metro_fanout(
        tables["regions"], tables["zip_metro"], observations_df
    )


def city_metro_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions whose parsed city may be wrong because the token is also a metro name."""
    tables = Tables(spark, data_dir)
    return audits.find_ambiguous_cities(
        tables["regions"], _load_place_names(tables), tables["zip_geo"]
    )


def unrecognised_region_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tokens that match no rule, to find entries missing from the city and metro lists."""
    tables = Tables(spark, data_dir)
    return audits.count_unrecognised_tokens(
        tables["regions"], _load_place_names(tables)
    )


def county_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants left after the backfill to one canonical spelling per county."""
    joined_df = enrichment.load_regions_with_lookups(Tables(spark, data_dir))
    return audits.build_county_spelling_map(enrichment.backfill(joined_df))


def region_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions added, removed or changed in each dated extract."""
    return history.diff_extracts(read_extracts(Tables(spark, data_dir)["region_pages"]))


def region_dimension_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new extracts into the region dimension, marking removed regions as inactive."""
    tables = Tables(spark, data_dir)
    dimension_table = Workspace(spark, out_dir).table("region_dimension")
    history.merge_extracts(
        read_extracts(tables["region_pages"]),
        _load_place_names(tables),
        dimension_table,
    )
    return history.get_current_zip_regions(dimension_table)
