"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthstat.functions.csv_text import NULL_TOKEN
from hearthstat.sources import landed
from hearthstat.storage.csv_files import read_csv_columns, require_key
from hearthstat.storage.files import Folder

_PRICE_SCHEMA = "indicator_id string, region_id bigint, date date, value double"

SCHEMAS = {
    "observations": _PRICE_SCHEMA,
    "observation_updates": f"{_PRICE_SCHEMA}, delivered_at timestamp_ntz",
    "price_lines": "file_name string, line_no bigint, line string",
    "indicators": "indicator_id string, indicator string, category string",
    "regions": "region_id bigint, region_type string, region string",
    "region_pages": "page_id bigint, extract_date date, page_no bigint, body string",
    "zip_geo": (
        "zip bigint, lat double, lng double, city string, state_id string, state_name string, "
        "zcta boolean, parent_zcta string, population int, density double, county_fips int, "
        "county_name string, county_weights string, county_names_all string, "
        "county_fips_all string, imprecise boolean, military boolean, timezone string"
    ),
    "zip_metro": "zip bigint, metro string",
    "cities": "city string, city_alias string",
    "metro_names": "metros string",
    "metro_pages": "page_id bigint, fetched_at timestamp_ntz, html string",
}

# The price vendor encodes nulls as NA. In the lookup tables, NA is a literal string.
_PRICE_TABLES = ("observations", "observation_updates")
_VENDOR_TABLES = (*_PRICE_TABLES, "indicators", "regions")
# These join keys must be unique, or the panel's joins would fan out.
_TABLE_KEYS = {"indicators": "indicator_id", "regions": "region_id", "zip_geo": "zip"}

_LANDED_READERS = {
    "price_lines": landed.read_lines,
    "region_pages": landed.read_region_pages,
    "metro_pages": landed.read_web_pages,
}


class Tables:
    """Reader for the input tables in a directory.

    A table is a file or directory named ``<table>.parquet`` or ``<table>.csv``. The three raw text
    tables may instead be a ``<table>`` directory containing the downloaded files.

    CSV tables are validated, and invalid data fails the job. Load price downloads with malformed
    lines through ``price_lines``, where those lines are quarantined.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        path = self._folder.path_of(name)
        if self._folder.has(f"{name}.parquet"):
            return self.spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet")
        if self._folder.has(f"{name}.csv"):
            return self._read_csv(name, f"{path}.csv")
        if name in _LANDED_READERS and self._folder.has(name):
            return _LANDED_READERS[name](self.spark, path)
        raise FileNotFoundError(f"{self._folder.path} holds no table {name}.")

    def origin(self, name: str) -> Column | None:
        """Return a struct of source file name and row index, or ``None`` for non-Parquet tables."""
        if self._folder.has(f"{name}.parquet"):
            return F.struct("_metadata.file_name", "_metadata.row_index")
        return None

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's Parquet files as a stream, including files that arrive later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single file path, but accepts a glob that matches it.
        return reader.parquet(self._folder.path_of(f"{{{name}.parquet}}"))

    def _read_csv(self, name: str, path: str) -> DataFrame:
        df = read_csv_columns(
            self.spark,
            path,
            StructType.fromDDL(SCHEMAS[name]),
            null_token=NULL_TOKEN if name in _VENDOR_TABLES else "",
            multiline=name not in _PRICE_TABLES,
        )
        return require_key(df, _TABLE_KEYS[name], path) if name in _TABLE_KEYS else df
