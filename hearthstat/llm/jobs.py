"""Jobs that run on a directory of corpus Parquet tables (see ``corpus.REQUIRED_COLUMNS``).

When an operator's output is too large to inspect, the job returns a digest instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import bit_codes, byte_bpe, language, packing, reply_trees
from hearthstat.llm.cap_filters import cluster_by_cosine
from hearthstat.llm.corpus import (
    BYTE_RANKS_FILE,
    EOS_TOKEN_ID,
    WORD_TOKENIZER_FILE,
    read_table,
)
from hearthstat.llm.jaccard import cluster_by_jaccard
from hearthstat.llm.main_text import extract_main_text
from hearthstat.llm.secret_scan import PATTERN_KINDS, scan_documents
from hearthstat.llm.token_files import read_token_files, write_token_files
from hearthstat.llm.tokenizing import resolve_tokenizer_path
from hearthstat.storage.workspace import Workspace


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a template inferred for its host."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and flag one per cluster to keep."""
    return cluster_by_cosine(read_table(spark, data_dir, "embeddings"), threshold)


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as range-coded token ids, read it back, and checksum each document."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    folder = Workspace(spark, out_dir).folder("token_ids")
    committed = folder.commit(
        lambda path: write_token_files(docs, path, tokenizer_path, EOS_TOKEN_ID)
    )
    return read_token_files(spark, committed.path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of all."""
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    model = language.fit_language_model(docs.where("NOT held_out"))
    prediction = language.predict_language(spark, "text", model).alias("found")
    return docs.select("doc_id", "held_out", prediction).select(
        "doc_id", "held_out", "found.*"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % query_every == 0)
    return bit_codes.find_nearest_neighbours(
        bit_codes.build_index(embeddings), queries, k
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, hashing the ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    ranks_path = resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    return byte_bpe.encode_documents(docs, ranks_path, decode_again=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(
    spark: SparkSession, data_dir: str, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word n-grams."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"), n, threshold)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, with a loss mask over the assistant's messages."""
    formatted = reply_trees.format_conversations(
        read_table(spark, data_dir, "conversations")
    )
    return formatted.selectExpr(
        "tree_id AS conv_id", "n_turns", "formatted", "loss_mask"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the corpus into training sequences and report the position of each document piece."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    pieces = packing.explode_pieces(
        packing.pack_documents(docs, tokenizer_path, EOS_TOKEN_ID, capacity)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
