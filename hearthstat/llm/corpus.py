"""Corpus table definitions and the tokenizer settings used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` and validate that it has the table's required columns."""
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"The table {name} lacks the columns {missing}.")
    return df
