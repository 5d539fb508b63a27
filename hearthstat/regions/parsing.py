"""Parse unlabelled region descriptors into ZIP code, state, county, city and metro."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearthstat.functions import descriptors

ZIP_LEVEL_FILTER = "region_type = 'zip'"
PLACE_COLUMNS = ("zip_code", "state", "county", "city", "metro")

Rule = Callable[[Column], Column]


def _collect_terms(cities_df: DataFrame, metro_names_df: DataFrame) -> DataFrame:
    city_terms_df = cities_df.selectExpr(
        "'city' AS kind", "explode(array(city, city_alias)) AS term"
    )
    metro_terms_df = metro_names_df.selectExpr("'metro' AS kind", "metros AS term")
    return city_terms_df.union(metro_terms_df).where("term <> ''")


def build_vocabulary(cities_df: DataFrame, metro_names_df: DataFrame) -> DataFrame:
    """Return the parser's vocabulary, with the number of source entries per kind and term."""
    states_df = cities_df.sparkSession.sql(
        "SELECT 'state' AS kind, explode(split(:codes, ' ')) AS term",
        args={"codes": " ".join(descriptors.STATE_CODES)},
    )
    terms_df = _collect_terms(cities_df, metro_names_df).union(states_df)
    return terms_df.groupBy("kind", "term").agg(F.expr("count(*) AS n_entries"))


def build_place_names(cities_df: DataFrame, metro_names_df: DataFrame) -> DataFrame:
    """Build a lookup with one row per city, city alias or metro ``token``, flagged by type.

    The lookup does not grow with the number of regions. Spark broadcasts it after a size check.
    """
    return (
        _collect_terms(cities_df, metro_names_df)
        .groupBy(F.expr("term AS token"))
        .agg(
            F.expr("any(kind = 'city') AS is_city"),
            F.expr("any(kind = 'metro') AS is_metro"),
        )
    )


def classify_tokens(
    regions_df: DataFrame,
    place_names_df: DataFrame,
    keys: Sequence[str] = ("region_id",),
) -> DataFrame:
    """Explode descriptors into one row per token, with a 1-based position and five type flags.

    Matching is exact, and the flags are independent. A null descriptor produces one row with a
    null token, so no region is dropped.
    """
    exploded_tokens = F.posexplode_outer(descriptors.tokens("region")).alias(
        "position", "token"
    )
    token = F.col("token")
    return (
        regions_df.select(*keys, exploded_tokens)
        .join(place_names_df, "token", "left")
        .select(
            *keys,
            F.expr("position + 1 AS token_no"),
            token,
            descriptors.zip_code(token).isNotNull().alias("has_zip"),
            descriptors.is_state(token).alias("is_state"),
            descriptors.is_county(token).alias("is_county"),
            F.expr("coalesce(is_city, false) AS is_city"),
            F.expr("coalesce(is_metro, false) AS is_metro"),
        )
    )


def first_token_where(condition: str) -> Column:
    """Return an aggregate that selects the first classified token matching a SQL condition."""
    return F.expr(f"min_by(token, if({condition}, token_no, NULL))")


def parse_descriptors(
    regions_df: DataFrame,
    place_names_df: DataFrame,
    keys: Sequence[str] = ("region_id",),
) -> DataFrame:
    """Parse each descriptor into five place columns, using the first token of each type or null.

    ``keys`` must uniquely identify a row of ``regions_df``. One token can be both city and metro.
    """
    # Repartition before exploding to shuffle descriptors, not tokens, and parse on all cores.
    return (
        classify_tokens(regions_df.repartition(*keys), place_names_df, keys)
        .groupBy(*keys)
        .agg(
            descriptors.zip_code(first_token_where("has_zip")).alias("zip_code"),
            *[
                first_token_where(f"is_{kind}").alias(kind)
                for kind in PLACE_COLUMNS[1:]
            ],
        )
    )


def parse_zip_regions(regions_df: DataFrame, place_names_df: DataFrame) -> DataFrame:
    """Parse the descriptors of ZIP-level regions, the only region type the panel uses."""
    return parse_descriptors(regions_df.where(ZIP_LEVEL_FILTER), place_names_df)


def parse_zip_codes(regions_df: DataFrame) -> DataFrame:
    """Return the ZIP-level regions with ``zip_code``, extracted without the place name lookup."""
    return regions_df.where(ZIP_LEVEL_FILTER).withColumn(
        "zip_code", descriptors.zip_code("region")
    )


def apply_rules(regions_df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Apply named extraction rules to the ZIP-level descriptors, adding one column per rule."""
    conflicting_names = sorted(
        name for name in rules if name.lower() in ("region_id", "region")
    )
    if conflicting_names:
        raise ValueError(
            f"A rule cannot be named like an input column: {', '.join(conflicting_names)}"
        )
    rule_cols = [rule(F.col("region")).alias(name) for name, rule in rules.items()]
    return regions_df.where(ZIP_LEVEL_FILTER).select("region_id", "region", *rule_cols)


def make_python_rule(func: Callable[[str], str | None]) -> Rule:
    """Wrap a Python function as a pandas UDF rule. Nulls are never passed to ``func``."""

    def apply(batch: pd.Series) -> pd.Series:
        return batch.map(func, na_action="ignore")

    return F.pandas_udf(apply, StringType())
