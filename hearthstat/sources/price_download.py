"""Parse and validate raw price CSV data, given as ``file_name``, ``line_no`` and ``line`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.functions import csv_text
from hearthstat.operators.staging import spread
from hearthstat.storage.table import StoredTable

FIELDS = ("indicator_id", "region_id", "date", "value")
LINEAGE_COLUMNS = ("file_name", "line_no")
LINES_TABLE = "price_lines"

SKIPPED = "skipped"
LOADED = "loaded"
REJECTED = "rejected"

# Bit flags for the types a field can be parsed as, from most to least specific.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def _split_lines(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array, a ``<field>_text`` column per field, and ``is_skipped``."""
    record = F.regexp_replace("line", r"\r\z", "")
    header = ", ".join(f"'{name}'" for name in FIELDS)
    return lines.withColumn("fields", csv_text.split_fields(record)).withColumns(
        {
            "is_skipped": F.expr(f"line IN ('', '\\r') OR fields <=> array({header})"),
            **{
                f"{name}_text": csv_text.get_field("fields", i)
                for i, name in enumerate(FIELDS)
            },
        }
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Assign each line an ``outcome``. Supports batch and streaming input, without a shuffle.

    Empty lines and headers are skipped anywhere in a file. Loaded lines have four typed fields.
    Rejected lines retain their raw text, with the first failed check as their ``reason``.
    """
    typed_df = _split_lines(lines).withColumns(
        {
            "indicator_id": F.col("indicator_id_text"),
            "region_id": csv_text.to_integer(F.col("region_id_text")),
            "date": csv_text.to_iso_date(F.col("date_text")),
            "value": csv_text.to_decimal(F.col("value_text")),
        }
    )
    reason = F.expr(f"""CASE
            WHEN is_skipped THEN NULL
            WHEN fields IS NULL THEN 'bad_quotes'
            WHEN size(fields) <> {len(FIELDS)} THEN 'field_count'
            WHEN region_id IS NULL AND region_id_text IS NOT NULL THEN 'bad_region_id'
            WHEN date IS NULL AND date_text IS NOT NULL THEN 'bad_date'
            WHEN value IS NULL AND value_text IS NOT NULL THEN 'bad_value'
        END""")
    return typed_df.withColumn("reason", reason).selectExpr(
        *LINEAGE_COLUMNS,
        *FIELDS,
        "if(reason IS NULL, NULL, line) AS line",
        "reason",
        f"if(is_skipped, '{SKIPPED}', if(reason IS NULL, '{LOADED}', '{REJECTED}')) AS outcome",
    )


def ingest_lines(lines: DataFrame, table: StoredTable) -> DataFrame:
    """Validate the lines in one pass and write them partitioned by outcome.

    Loaded and quarantined rows are partitions of the same write, so they are always consistent.
    """
    return table.replace(validate_lines(spread(lines)), partition_by="outcome")


def get_loaded_prices(validated_df: DataFrame) -> DataFrame:
    """Return one typed price row per valid line, with its lineage columns."""
    return validated_df.where(f"outcome = '{LOADED}'").select(*LINEAGE_COLUMNS, *FIELDS)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw quarantined lines with their lineage columns and rejection reason."""
    return validated_df.where(f"outcome = '{REJECTED}'").select(
        *LINEAGE_COLUMNS, "line", "reason"
    )


def count_outcomes_by_file(validated_df: DataFrame) -> DataFrame:
    """Count the total, skipped, loaded, null-valued and rejected lines in each file."""
    return validated_df.groupBy("file_name").agg(
        F.expr("count(*) AS n_lines"),
        F.expr(f"count_if(outcome = '{SKIPPED}') AS n_skipped"),
        F.expr(f"count_if(outcome = '{LOADED}') AS n_loaded"),
        F.expr(f"count_if(outcome = '{LOADED}' AND value IS NULL) AS n_null_values"),
        F.expr(f"count_if(outcome = '{REJECTED}') AS n_rejected"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the most specific type compatible with all non-null values, per file and column."""
    # Flag rather than filter: predicate pushdown would cause every line to be split again.
    is_record = F.expr(f"NOT is_skipped AND size(fields) = {len(FIELDS)}")
    split_df = _split_lines(spread(lines)).withColumn("is_record", is_record)
    masks = {
        f"{name}_fits": _compatible_type_mask(F.col(f"{name}_text")) for name in FIELDS
    }
    agg_sql = ", ".join(
        f"'{name}', bit_and({name}_fits) FILTER (WHERE is_record), "
        f"count_if(is_record), count_if(is_record AND {name}_text IS NULL)"
        for name in FIELDS
    )
    when_sql = " ".join(
        f"WHEN fits & {bit} > 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
    return (
        split_df.withColumns(masks)
        .groupBy("file_name")
        .agg(
            F.expr(
                f"stack({len(FIELDS)}, {agg_sql}) AS (column_name, fits, n_records, n_null)"
            )
        )
        .where("n_records > 0")
        .withColumn("inferred_type", F.expr(f"CASE {when_sql} ELSE 'string' END"))
        .select("file_name", "column_name", "inferred_type", "n_records", "n_null")
    )


def _compatible_type_mask(field: Column) -> Column:
    bits = _TYPE_BITS
    bigint_mask = bits["bigint"] | bits["double"]
    numeric_mask = (
        F.when(csv_text.to_integer(field, "int").isNotNull(), bits["int"] | bigint_mask)
        .when(csv_text.to_integer(field).isNotNull(), bigint_mask)
        .otherwise(bits["double"])
    )
    return (
        F.when(csv_text.to_decimal(field).isNotNull(), numeric_mask)
        .when(csv_text.to_iso_date(field).isNotNull(), bits["date"])
        .when(field.isNotNull(), 0)
    )
