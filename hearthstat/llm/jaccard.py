"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.batches import (
    sizes_to_offsets,
    select_ids_and_texts,
    build_list_array,
    concat_ranges,
    iter_text_slices,
)
from hearthstat.llm.linking import (
    deduplicate_by_fingerprint,
    cluster_members,
    count_intersections,
)
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.staging import checkpoint, stage

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAMS_PER_CHUNK = 1 << 15


class Banding(NamedTuple):
    """LSH parameters: a pair is a candidate if all ``rows`` MinHashes match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding that reaches ``recall`` for pairs at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    for rows_per_band in range(max_hashes, 0, -1):
        if (
            Banding(max_hashes // rows_per_band, rows_per_band).recall(threshold)
            >= recall
        ):
            band_miss_rate = 1 - threshold**rows_per_band
            return Banding(
                (
                    math.ceil(math.log(1 - recall, band_miss_rate))
                    if band_miss_rate
                    else 1
                ),
                rows_per_band,
            )
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
    )


def cluster_by_jaccard(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    max_hashes: int = 160,
    seed: int = 17,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_links`` (the number of directly linked documents),
    ``class_id`` (the minimum id in its connected component) and ``kept`` (whether it has that
    minimum id). A pair exactly at the threshold is found with probability ``recall``, and a more
    similar pair almost certainly. Every link is verified on the full n-gram sets of both texts,
    with n-grams compared by 64-bit hash. Exact duplicates are collapsed first and counted without
    generating pairs. If ``count_links`` is false, ``n_links`` is null and the clusters are the
    same, but large clusters of near-duplicates are much cheaper to process.

    Text is lowercased and split on whitespace. A text with fewer than ``n`` words forms a single
    n-gram. A null, empty or blank text is never linked. Rows are deduplicated by ``doc_id``,
    keeping the text with the smallest MD5; rows with a null id are dropped. Empty input gives empty
    output, and other columns are ignored.
    """
    banding = choose_banding(threshold, recall, max_hashes)

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                buckets = compute_band_hashes(
                    *compute_ngram_hashes(batch["text"][row_slice], n), banding, seed
                )
                yield batch[row_slice].drop_columns("text").append_column(
                    "buckets", buckets
                )

    def verify_candidates(texts: pa.Array, left: slice, right: slice) -> np.ndarray:
        ngram_hashes, offsets = compute_ngram_hashes(texts, n)
        ngram_sets = [
            _sorted_unique(ngram_hashes[start:end]) for start, end in pairwise(offsets)
        ]
        sizes = np.array([len(ngram_set) for ngram_set in ngram_sets])
        intersections = count_intersections(
            np.concatenate(ngram_sets), sizes_to_offsets(sizes), left, right
        )
        return (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= threshold
        )

    texts = select_ids_and_texts(docs).where("doc_id IS NOT NULL")
    texts = texts.selectExpr("doc_id AS id", "unhex(md5(text)) AS fingerprint", "text")
    signatures = texts.withColumn("n_bytes", F.octet_length("text")).mapInArrow(
        assign_buckets, "id long, fingerprint binary, n_bytes int, buckets array<long>"
    )
    deduplicated = signatures.groupBy("id").agg(
        F.expr("min(struct(fingerprint, n_bytes, buckets)) AS own")
    )
    fingerprint_col = F.when(F.size("own.buckets") > 0, F.col("own.fingerprint")).alias(
        "fingerprint"
    )
    members = checkpoint(
        deduplicated.select("id", fingerprint_col, "own.n_bytes", "own.buckets")
    )

    items = deduplicate_by_fingerprint(members, "buckets")
    item_buckets = items.selectExpr("item", "explode(buckets) AS bucket")
    contents = texts.withColumnRenamed("text", "content")
    return cluster_members(
        members, items, item_buckets, contents, verify_candidates, count_links
    ).selectExpr("id AS doc_id", "class_id", "n_links", "id = class_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, for the minimum ``doc_id`` in each cluster.

    Rows with a null ``doc_id`` cannot be compared and are all kept. See ``cluster_by_jaccard`` for
    details.
    """
    clusters = cluster_by_jaccard(docs, n, threshold, count_links=False)
    near_duplicate_ids = stage(clusters.where("NOT kept").select("doc_id"))
    keyed_rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = join_lookup(keyed_rows, near_duplicate_ids, ["doc_id"], "left_anti")
    id_counts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    non_unique_ids = stage(id_counts.where("count > 1").select("doc_id"))
    if non_unique_ids.n_rows:
        dedup_window = Window.partitionBy("doc_id").orderBy(
            F.expr("md5(coalesce(row.text, ''))")
        )
        non_unique_rows = join_lookup(
            deduplicated, non_unique_ids, ["doc_id"], "left_semi"
        )
        first_per_id = non_unique_rows.withColumn(
            "version", F.row_number().over(dedup_window)
        ).where("version = 1")
        deduplicated = join_lookup(
            deduplicated, non_unique_ids, ["doc_id"], "left_anti"
        ).union(first_per_id.drop("version"))
    return deduplicated.select("row.*")


def compute_ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word n-gram hashes, including duplicates, and per-text offsets."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes.take(words.indices.to_numpy())
    empty_idx = np.flatnonzero(word_hashes == xxhash.xxh3_64_intdigest(b""))
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    word_hashes = np.delete(word_hashes, empty_idx)
    offsets = offsets - np.searchsorted(empty_idx, offsets)

    # Zero-pad each text so that one with fewer than n words still yields a single n-gram.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n - 1), 0)
    ngram_hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for i in range(n):
        ngram_hashes += padded[i : i + len(ngram_hashes)]
        ngram_hashes *= _ODD_MULTIPLIER
    n_words = np.diff(offsets)
    ngram_counts = np.maximum(n_words - n + 1, n_words > 0)
    return ngram_hashes[
        concat_ranges(offsets[:-1] + (n - 1) * np.arange(len(texts)), ngram_counts)
    ], sizes_to_offsets(ngram_counts)


def compute_band_hashes(
    ngram_hashes: np.ndarray, offsets: np.ndarray, banding: Banding, seed: int
) -> pa.Array:
    """Return the list of LSH band hashes for each text, empty if the text has no n-grams."""
    has_ngrams = np.diff(offsets) > 0
    minhashes = _compute_minhashes(
        ngram_hashes, offsets[:-1][has_ngrams], banding.bands * banding.rows, seed
    )
    buckets = np.tile(
        np.arange(banding.bands, dtype=np.uint64) << 32, (has_ngrams.sum(), 1)
    )
    for row in minhashes.reshape(banding.rows, banding.bands, len(buckets)):
        buckets = (buckets ^ (buckets >> 29) ^ row.T) * _ODD_MULTIPLIER
    return build_list_array(
        buckets.view(np.int64).ravel(), sizes_to_offsets(has_ngrams * banding.bands)
    )


def _compute_minhashes(
    ngram_hashes: np.ndarray, starts: np.ndarray, n_hashes: int, seed: int
) -> np.ndarray:
    """Compute the MinHash for each permutation and text, in chunks that fit in the CPU cache."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=n_hashes, dtype=np.uint32)
        | 1
    )
    minhashes = np.full((n_hashes, len(starts)), np.iinfo(np.uint32).max, np.uint32)
    for chunk_start in range(0, len(ngram_hashes), _NGRAMS_PER_CHUNK):
        chunk = (
            ngram_hashes[chunk_start : chunk_start + _NGRAMS_PER_CHUNK] >> 32
        ).astype(np.uint32)
        first_text, end_text = np.searchsorted(
            starts, [chunk_start + 1, chunk_start + len(chunk)]
        ) - [1, 0]
        local_starts = np.maximum(starts[first_text:end_text] - chunk_start, 0)
        chunk_minhashes = [
            np.minimum.reduceat(chunk * multiplier, local_starts)
            for multiplier in multipliers
        ]
        minhashes[:, first_text:end_text] = np.minimum(
            minhashes[:, first_text:end_text], chunk_minhashes
        )
    return minhashes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ]
