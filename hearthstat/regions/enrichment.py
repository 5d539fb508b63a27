"""Backfill missing parsed region fields from the ZIP directory and the ZIP-to-metro lookup.

Neither lookup grows with the number of regions; Spark broadcasts them after checking their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.copies import COPIES_COLUMN
from hearthstat.regions.parsing import parse_zip_regions, build_place_names
from hearthstat.sources.tables import Tables

# Sentinel value in the ZIP-to-metro lookup for a ZIP that belongs to no metro.
NO_METRO = "[not in a CBSA]"
BACKFILL_FIELDS = ("state", "county", "city", "metro")
CLEAN_REGIONS_TABLE = "clean_regions"


def join_by_zip(
    regions_df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the string ``zip_code`` to a lookup's numeric ``zip``, which has no leading zeros."""
    return regions_df.join(lookup_df, F.expr("try_cast(zip_code AS bigint) = zip"), how)


def count_metro_listings(zip_metro_df: DataFrame) -> DataFrame:
    """Count the lookup rows for each distinct ``zip`` and ``lookup_metro``."""
    return (
        zip_metro_df.where("zip IS NOT NULL")
        .groupBy("zip", F.expr(f"nullif(metro, '{NO_METRO}') AS lookup_metro"))
        .agg(F.expr("count(*) AS n_listings"))
    )


def join_zip_directory(parsed_df: DataFrame, zip_geo_df: DataFrame) -> DataFrame:
    """Add the ZIP directory's place fields (as ``lookup_<field>``), population and density."""
    directory_df = zip_geo_df.selectExpr(
        "zip",
        "state_id AS lookup_state",
        "county_name AS lookup_county",
        "city AS lookup_city",
        "population",
        "density",
    )
    return join_by_zip(parsed_df, directory_df).drop("zip")


def join_zip_lookups(
    parsed_df: DataFrame, zip_geo_df: DataFrame, zip_metro_df: DataFrame
) -> DataFrame:
    """Left join the parsed regions to both ZIP lookups and add a ``copies`` count.

    A ZIP listed n times in the metro lookup fans out its regions by a factor of n. Duplicate
    listings are collapsed into ``copies``, so each distinct listing produces only one row.
    """
    joined_df = join_by_zip(
        join_zip_directory(parsed_df, zip_geo_df), count_metro_listings(zip_metro_df)
    )
    return joined_df.selectExpr(
        "* EXCEPT (zip, n_listings)", f"coalesce(n_listings, 1) AS {COPIES_COLUMN}"
    )


def backfill(joined_df: DataFrame) -> DataFrame:
    """Return the clean regions with ``copies``, using lookup values where parsed ones are null."""
    coalesce_exprs = [
        f"coalesce({field}, lookup_{field}) AS {field}" for field in BACKFILL_FIELDS
    ]
    return joined_df.selectExpr(
        "region_id", "zip_code", *coalesce_exprs, "population", "density", COPIES_COLUMN
    )


def load_parsed_regions(
    tables: Tables, regions_df: DataFrame | None = None
) -> DataFrame:
    """Parse ZIP-level regions using the place names in ``tables`` and, by default, its regions."""
    place_names_df = build_place_names(tables["cities"], tables["metro_names"])
    return parse_zip_regions(
        tables["regions"] if regions_df is None else regions_df, place_names_df
    )


def load_regions_with_lookups(
    tables: Tables, regions_df: DataFrame | None = None
) -> DataFrame:
    """Join the result of ``load_parsed_regions`` to the ZIP lookups in ``tables``."""
    return join_zip_lookups(
        load_parsed_regions(tables, regions_df), tables["zip_geo"], tables["zip_metro"]
    )
