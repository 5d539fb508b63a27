"""Key columns and common filters for the price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.functions.values import all_not_null, is_finite
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import stage

RENTALS = "Rentals"
HOME_VALUES = "Home values"

SERIES = ("indicator_id", "region_id")
PRICE_KEY = (*SERIES, "date")
PRICE_COLUMNS = (*PRICE_KEY, "value")

_MAX_ISIN_IDS = 1000


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return the rows with non-null key columns and a finite value."""
    return prices.where(all_not_null(*PRICE_KEY) & is_finite("value"))


def filter_by_indicators(prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the rows whose indicator is in ``indicators``.

    A short list of ids becomes a filter that is pushed down to the scan; a long one is semi-joined.
    """
    ids = indicators.select("indicator_id")
    id_rows = ids.head(_MAX_ISIN_IDS + 1)
    if len(id_rows) > _MAX_ISIN_IDS:
        matched_df = prices.join(stage(ids).for_join(), "indicator_id", "left_semi")
        return matched_df.select(*prices.columns)
    return prices.where(
        F.col("indicator_id").isin([row.indicator_id for row in id_rows])
    )


def filter_by_categories(
    prices: DataFrame, indicators: DataFrame, *categories: str
) -> DataFrame:
    """Return the rows whose indicator belongs to one of ``categories``."""
    return filter_by_indicators(
        prices, indicators.where(F.col("category").isin(*categories))
    )


def with_indicator_columns(
    df: DataFrame, indicators: DataFrame, *exprs: str
) -> DataFrame:
    """Left join SQL expressions over ``indicators``; they are null for unmatched rows."""
    lookup = stage(indicators.selectExpr("indicator_id", *exprs))
    return join_lookup(df, lookup, ["indicator_id"], "left")
