"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the document
schema, so stages can be persisted, inspected and rerun independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm.corpus import EOS_TOKEN_ID, WORD_TOKENIZER_FILE, read_table
from hearthstat.llm.jaccard import drop_near_duplicates
from hearthstat.llm.language import fit_language_model, filter_identified_documents
from hearthstat.llm.packing import pack_documents, explode_pieces
from hearthstat.llm.secret_scan import redact_documents
from hearthstat.llm.tokenizing import resolve_tokenizer_path
from hearthstat.storage.workspace import Workspace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop the documents it rejects.

    A document is rejected if it contains no letters (including null and empty texts) or cannot be
    confidently assigned to one known language. If no document is labelled, only the first rule
    applies.
    """
    return filter_identified_documents(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Documents with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in each text with a placeholder and recompute ``n_chars``.

    No rows are dropped. A null text stays null and gets a null ``n_chars``.
    """
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the pieces with their token ids.

    Every row is packed; a null or empty text yields only the EOS token.
    """
    pieces = explode_pieces(
        pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage to Parquet under its name.

    An empty table yields an empty result. Extra columns are passed through until the packing stage.
    """
    workspace = Workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.table(name).replace(stage(spark, docs, sf_dir))
    return docs
