"""Track changes to the region list across dated extracts."""

from __future__ import annotations

import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.staging import checkpoint
from hearthstat.regions.parsing import (
    PLACE_COLUMNS,
    ZIP_LEVEL_FILTER,
    parse_descriptors,
)
from hearthstat.sources.region_extracts import list_extract_dates
from hearthstat.storage.table import StoredTable


def diff_extracts(extracts_df: DataFrame) -> DataFrame:
    """Return the regions added, removed or changed in each extract relative to the previous one."""
    extracts_df = checkpoint(extracts_df)
    dates = list_extract_dates(extracts_df)
    next_date_map = F.create_map(
        *[F.lit(day) for pair in pairwise(dates) for day in pair]
    )
    next_date = F.try_element_at(next_date_map.cast("map<date, date>"), "extract_date")
    previous_df = (
        extracts_df.withColumn("extract_date", next_date)
        .where("extract_date IS NOT NULL")
        .selectExpr("extract_date", "region_id", "struct(region_type, region) AS old")
    )
    current_df = extracts_df.where(F.col("extract_date").isin(dates[1:])).selectExpr(
        "extract_date", "region_id", "struct(region_type, region) AS new"
    )
    return (
        previous_df.join(current_df, ["extract_date", "region_id"], "full")
        .where("NOT old <=> new")
        .selectExpr(
            "extract_date",
            "region_id",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change",
            "old.region_type AS old_type",
            "old.region AS old_region",
            "new.region_type AS new_type",
            "new.region AS new_region",
        )
    )


def merge_extracts(
    extracts_df: DataFrame, place_names_df: DataFrame, table: StoredTable
) -> None:
    """Merge each unprocessed extract into ``table``, with one commit per extract.

    The table retains the latest parsed record for every region ever seen, of any type. Each extract
    is a full snapshot that updates nearly every row, so each merge overwrites the table.
    """
    merged_dates = {datetime.date.fromisoformat(label) for label in table.labels()}
    unprocessed_df = extracts_df.where(
        ~F.col("extract_date").isin(sorted(merged_dates))
    )
    parsed_df = checkpoint(
        parse_descriptors(
            unprocessed_df, place_names_df, ["extract_date", "region_id", "region_type"]
        )
    )
    records_df = parsed_df.selectExpr(
        "* EXCEPT (extract_date)",
        "extract_date AS first_seen",
        "extract_date AS last_seen",
    )
    for extract_date in list_extract_dates(parsed_df):
        merged_dates.add(extract_date)
        df = records_df.where(F.col("last_seen") == extract_date)
        if table.exists():
            df = _get_latest_records(table.read().drop("active").unionByName(df))
        table.replace(
            df.withColumn("active", F.col("last_seen") == max(merged_dates)),
            extract_date.isoformat(),
        )
    if not table.exists():
        table.replace(records_df.withColumn("active", F.lit(False)))


def _get_latest_records(records_df: DataFrame) -> DataFrame:
    record = F.struct("region_type", *PLACE_COLUMNS)
    return (
        records_df.groupBy("region_id")
        .agg(
            F.max_by(record, "last_seen").alias("record"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
        .select("region_id", "record.*", "first_seen", "last_seen")
    )


def get_current_zip_regions(table: StoredTable) -> DataFrame:
    """Return the merged regions whose latest record is ZIP-level, including inactive ones."""
    return table.read().where(ZIP_LEVEL_FILTER).drop("region_type")
