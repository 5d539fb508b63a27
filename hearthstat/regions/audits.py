"""Data quality audits for region descriptor parsing and ZIP lookup enrichment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions import descriptors
from hearthstat.operators.copies import sum_copies
from hearthstat.operators.joins import with_group_aggregates
from hearthstat.operators.staging import checkpoint
from hearthstat.regions.enrichment import (
    BACKFILL_FIELDS,
    join_by_zip,
    count_metro_listings,
)
from hearthstat.regions.parsing import (
    ZIP_LEVEL_FILTER,
    classify_tokens,
    first_token_where,
    parse_zip_regions,
    parse_zip_codes,
)

# Map each metric name to a SQL predicate template over a field's parsed and lookup values.
_AGREEMENT_COUNTS = {
    "n_rows": "true",
    "n_equal": "{parsed} = {lookup}",
    "n_different": "{parsed} <> {lookup}",
    "n_parsed_null": "{parsed} IS NULL",
    "n_lookup_null": "{lookup} IS NULL",
}
_BACKFILL_COUNTS = {
    "null_before": "{parsed} IS NULL",
    "null_after": "coalesce({parsed}, {lookup}) IS NULL",
    "n_filled": "{parsed} IS NULL AND {lookup} IS NOT NULL",
    "equal_after": "coalesce({parsed}, {lookup}) = {lookup}",
    "different_after": "coalesce({parsed}, {lookup}) <> {lookup}",
    "lookup_present": "{lookup} IS NOT NULL",
}


def _count_per_field(joined_df: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each predicate in a single pass, returning one row per field."""
    field_structs = []
    for field in BACKFILL_FIELDS:
        columns = {"parsed": field, "lookup": f"lookup_{field}"}
        counts = [
            sum_copies(name, template.format(**columns))
            for name, template in predicates.items()
        ]
        field_structs.append(F.struct(F.lit(field).alias("field"), *counts))
    return joined_df.agg(F.inline(F.array(*field_structs)))


def lookup_agreement(joined_df: DataFrame) -> DataFrame:
    """Count how often each parsed field matches its lookup value, before the backfill."""
    return _count_per_field(joined_df, _AGREEMENT_COUNTS)


def backfill_effect(joined_df: DataFrame) -> DataFrame:
    """Count the nulls filled by the backfill and the remaining conflicts for each field."""
    return _count_per_field(joined_df, _BACKFILL_COUNTS)


def lookup_row_counts(
    parsed_df: DataFrame, with_directory_df: DataFrame, joined_df: DataFrame
) -> DataFrame:
    """Count the region rows before and after each lookup join."""
    return (
        parsed_df.selectExpr("'parsed' AS step", "count(*) AS n_rows")
        .union(with_directory_df.selectExpr("'after_zip_geo'", "count(*)"))
        .union(joined_df.select(F.lit("after_zip_metro"), sum_copies("n_rows")))
    )


def find_unmatched_regions(regions_df: DataFrame, zip_geo_df: DataFrame) -> DataFrame:
    """Return the ZIP-level regions that get no state from the ZIP directory, with a reason code."""
    reason_sql = """CASE
        WHEN zip_code IS NULL THEN 'no_zip'
        WHEN zip IS NULL THEN 'not_listed'
        ELSE 'no_state'
    END AS reason"""
    state = descriptors.state("region").alias("state")
    return (
        join_by_zip(parse_zip_codes(regions_df), zip_geo_df.select("zip", "state_id"))
        .where("state_id IS NULL")
        .select("region_id", "zip_code", "zip", state, F.expr(reason_sql))
    )


def find_metro_fanout(
    regions_df: DataFrame, zip_metro_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Return the regions whose ZIP has multiple metro listings, with the extra panel row count."""
    duplicate_zips_df = (
        count_metro_listings(zip_metro_df)
        .groupBy("zip")
        .agg(
            F.expr("sum(n_listings) AS n_lookup_rows"),
            F.expr("count(lookup_metro) AS n_metros"),
        )
        .where("n_lookup_rows > 1")
    )
    return (
        join_by_zip(parse_zip_codes(regions_df), duplicate_zips_df, "inner")
        .join(observations_df.groupBy("region_id").count(), "region_id", "left")
        .selectExpr(
            "region_id",
            "zip_code",
            "n_lookup_rows",
            "n_metros",
            "coalesce(count, 0) AS n_observations",
            "coalesce(count, 0) * (n_lookup_rows - 1) AS n_extra_rows",
        )
    )


def find_ambiguous_cities(
    regions_df: DataFrame, place_names_df: DataFrame, zip_geo_df: DataFrame
) -> DataFrame:
    """Return regions whose parsed city is also a metro name, with alternative and lookup cities."""
    metros_df = place_names_df.where("is_metro").selectExpr("token AS city")
    ambiguous_df = parse_zip_regions(regions_df, place_names_df).join(
        metros_df, "city", "left_semi"
    )
    city_tokens_df = classify_tokens(
        regions_df.where(ZIP_LEVEL_FILTER), place_names_df
    ).where("is_city")
    with_other_city_df = (
        ambiguous_df.join(city_tokens_df, "region_id")
        .groupBy("region_id", "zip_code", "city")
        .agg(first_token_where("token <> city").alias("other_city"))
    )
    return (
        join_by_zip(
            with_other_city_df, zip_geo_df.selectExpr("zip", "city AS lookup_city")
        )
        .drop("zip")
        .withColumn("confirmed", F.expr("city = lookup_city"))
    )


def count_unrecognised_tokens(
    regions_df: DataFrame, place_names_df: DataFrame
) -> DataFrame:
    """Count the occurrences of each ZIP-level descriptor token that matches no parsing rule."""
    return (
        classify_tokens(regions_df.where(ZIP_LEVEL_FILTER), place_names_df)
        .where(
            "token <> '' AND NOT (has_zip OR is_state OR is_county OR is_city OR is_metro)"
        )
        .groupBy("token")
        .agg(
            F.expr("count(DISTINCT region_id) AS n_regions"),
            F.expr("count(*) AS n_occurrences"),
            F.expr("min(region_id) AS least_region_id"),
        )
    )


def build_county_spelling_map(enriched_df: DataFrame) -> DataFrame:
    """Map each county spelling to the canonical one, used by the most regions in that county."""
    county_key = F.regexp_replace(
        F.lower("county"), r" (?:county|parish|borough|municipio)\z", ""
    )
    spellings_df = checkpoint(
        enriched_df.where("state IS NOT NULL AND county IS NOT NULL")
        .groupBy("state", "county")
        .agg(F.expr("count(DISTINCT region_id) AS n_regions"))
        .withColumn("county_key", county_key)
    )
    preferred_county = F.expr(
        "min_by(county, struct(-n_regions, county)) AS preferred_county"
    )
    return with_group_aggregates(
        spellings_df, ["state", "county_key"], preferred_county
    ).select(*spellings_df.columns, "preferred_county")
