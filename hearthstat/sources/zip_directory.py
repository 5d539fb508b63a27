"""Reader for the ZIP directory, a fully quoted CSV download with one JSON column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthstat.sources.tables import SCHEMAS
from hearthstat.storage.csv_files import read_csv, require_key


def load_zip_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read the ZIP directory, parsing ``zip`` as an integer and keeping NA as a literal string.

    Raises ``ValueError`` if a ZIP is null or duplicated, since duplicates would fan out joins.
    """
    return require_key(read_csv(spark, path, SCHEMAS["zip_geo"]), "zip", path)
