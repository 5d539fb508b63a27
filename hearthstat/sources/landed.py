"""Read raw downloaded files into the input tables for the ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import stage

_SPLIT_KEY = ("file_name", "split_start")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as one row per line with ``file_name`` and 1-based ``line_no``.

    Large files are split across tasks, so a first pass counts the lines in each split. Each line
    is then numbered within its split and offset by the line count of the preceding splits, which
    avoids sorting or copying the text.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    n_lines = F.expr("last - first + 1")
    cumulative_lines = F.sum(n_lines).over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.expr("min(position) AS first"), F.expr("max(position) AS last"))
        .withColumn("shift", cumulative_lines - F.col("last"))
    )
    split_mismatch_error = (
        "raise_error('The files were split differently when their lines were counted.')"
    )
    line_no_sql = f"if(position BETWEEN first AND last, position + shift, {split_mismatch_error}) AS line_no"
    lines_with_offsets = join_lookup(lines, stage(split_offsets), _SPLIT_KEY, "left")
    return lines_with_offsets.selectExpr("file_name", line_no_sql, "line")


def read_region_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages stored as ``<extract date>/<page number>.csv``.

    A retried page may have any suffix after its number. ``page_id`` numbers the versions of each
    page in ascending order of modification time, with ties broken by file name length and then
    by file name.
    """
    pages = _read_whole_files(spark, f"{path}/*/[0-9]*.csv").selectExpr(
        "struct(_metadata.file_modification_time, length(_metadata.file_name), _metadata.file_name)"
        " AS landing",
        "date(element_at(split(_metadata.file_path, '/'), -2)) AS extract_date",
        "bigint(regexp_substr(_metadata.file_name, '[0-9]+')) AS page_no",
        "value AS body",
    )
    version = F.row_number().over(
        Window.partitionBy("extract_date", "page_no").orderBy("landing")
    )
    return pages.select(
        version.cast("bigint").alias("page_id"), "extract_date", "page_no", "body"
    )


def read_web_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one page per file, using the file modification time as ``fetched_at``."""
    return _read_whole_files(spark, path).selectExpr(
        "xxhash64(_metadata.file_name) AS page_id",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS fetched_at",
        "value AS html",
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True)
