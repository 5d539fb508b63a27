"""Near-duplicate embeddings by spherical-cap filters (Becker, Ducas, Gama, Laarhoven, SODA 2016).

A *filter* is a direction; a vector passes it if their inner product is at least the cap height.
Similar vectors are likely to share a filter and dissimilar ones are not. The directions are the
codewords of a random product code, so list decoding finds the few filters that a vector passes
without scanning billions of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.batches import WorkerSingleton, concat_ranges
from hearthstat.llm.linking import deduplicate_by_fingerprint, cluster_members
from hearthstat.llm.vectors import (
    batch_by_vector_length,
    select_ids_and_vectors,
    vectors_to_matrix,
    random_rotation,
    unit_rows,
)
from hearthstat.operators.staging import checkpoint

_NUM_SUBSPACES = 3
_MIN_SUBSPACE_DIMENSIONS = 16
# Scale the filter count with the table size so that unrelated vectors rarely collide.
_FILTERS_PER_VECTOR = 1 << 10
_MIN_LIST_SIZE = 8
_MAX_ROTATIONS = 64
_CALIBRATION_PAIRS = 2000
_SCORES_PER_BATCH = 1 << 19


class ProductCode:
    """A random product code whose filters concatenate one of ``n_words`` codewords per subspace.

    Vectors are randomly rotated first, so the code behaves the same on any data distribution. The
    cap height is set so that the caps cover half of the sphere. A vector's filters share codewords
    and their misses are correlated, so the code is applied under several independent rotations.
    The number of rotations needed to reach ``recall`` is calibrated on random pairs with cosine
    similarity ``threshold``. If it would exceed ``_MAX_ROTATIONS``, the codebook is shrunk.
    """

    def __init__(
        self, dimensions: int, n_words: int, threshold: float, recall: float, seed: int
    ):
        rng = np.random.default_rng([seed, dimensions])
        subspace_dim = max(
            math.ceil(dimensions / _NUM_SUBSPACES), _MIN_SUBSPACE_DIMENSIONS
        )
        codewords = unit_rows(
            rng.standard_normal((_NUM_SUBSPACES * n_words, subspace_dim))
        ) / math.sqrt(_NUM_SUBSPACES)
        self.words = codewords.reshape(_NUM_SUBSPACES, n_words, subspace_dim)
        calibration_pairs = _sample_pairs_with_cosine(
            threshold, _NUM_SUBSPACES * subspace_dim, rng
        )
        while (
            miss_rate := self._tune(*calibration_pairs)
        ) ** _MAX_ROTATIONS > 1 - recall:
            self.words = self.words[:, : self.words.shape[1] // 2]
        n_rotations = next(n for n in count(1) if miss_rate**n <= 1 - recall)
        self.rotations = [
            random_rotation(dimensions, _NUM_SUBSPACES * subspace_dim, rng)
            for _ in range(n_rotations)
        ]

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the ids of the filters those rows pass."""
        unit_vectors = unit_rows(vectors)
        rows, filter_ids = zip(
            *(self._decode(unit_vectors @ rotation) for rotation in self.rotations)
        )
        global_ids = [ids * len(filter_ids) + i for i, ids in enumerate(filter_ids)]
        return np.concatenate(rows), np.concatenate(global_ids)

    def _tune(self, left: np.ndarray, right: np.ndarray) -> float:
        """Calibrate the cap height and return the fraction of pairs that share no filter."""
        n_batches = len(left) * self.words.shape[1] // _SCORES_PER_BATCH + 1
        left_batches = np.array_split(left, n_batches)
        right_batches = np.array_split(right, n_batches)
        max_scores = [
            _nth_largest_sum(self._scores(batch), 1) for batch in left_batches
        ]
        self.height, n_found = np.median(np.concatenate(max_scores)), 0
        for batch_pair in zip(left_batches, right_batches):
            left_hits, right_hits = (
                set(zip(*self._decode(batch))) for batch in batch_pair
            )
            n_found += len({row for row, _ in left_hits & right_hits})
        return 1 - n_found / len(left)

    def _scores(self, rotated: np.ndarray) -> np.ndarray:
        """Return the inner products, indexed by subspace, vector and codeword."""
        subvectors = rotated.reshape(
            len(rotated), _NUM_SUBSPACES, self.words.shape[2]
        ).swapaxes(0, 1)
        return subvectors @ self.words.swapaxes(1, 2)

    def _decode(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one subspace at a time, pruning prefixes that cannot reach the cap height.

        If a vector passes too few filters, its height is lowered until it passes a minimum number.
        Otherwise even its near-duplicates would be missed.
        """
        scores = self._scores(rotated)
        rows = np.arange(len(rotated))
        height = np.minimum(self.height, _nth_largest_sum(scores, _MIN_LIST_SIZE))
        max_scores = scores.max(axis=2, keepdims=True)
        max_gap = max_scores.sum(axis=0) - height[:, None] + 1e-9
        filter_ids, slack = np.zeros(len(rows), np.int64), max_gap[:, 0]
        for gaps in max_scores - scores:
            candidate_rows, candidate_words = np.nonzero(gaps <= max_gap)
            offsets = np.searchsorted(candidate_rows, np.arange(len(rotated) + 1))
            n_candidates = np.diff(offsets)[rows]
            prefix_idx = np.repeat(np.arange(len(rows)), n_candidates)
            word_idx = candidate_words[concat_ranges(offsets[rows], n_candidates)]
            slack = slack[prefix_idx] - gaps[rows[prefix_idx], word_idx]
            prefix_idx, word_idx, slack = (
                values[slack >= 0] for values in (prefix_idx, word_idx, slack)
            )
            rows = rows[prefix_idx]
            filter_ids = filter_ids[prefix_idx] * gaps.shape[1] + word_idx
        return rows, filter_ids


def cluster_by_cosine(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 17,
    count_links: bool = True,
) -> DataFrame:
    """Cluster rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has that
    minimum id). A pair exactly at the threshold is found with probability about ``recall``, and a
    more similar pair almost certainly. Every link is verified in double precision. Exact duplicates
    are collapsed first and counted without generating pairs. If ``count_links`` is false,
    ``n_links`` is null and large clusters of near-duplicates are much cheaper to process.

    A vector that is null, empty or zero, or has a null or non-finite component, is never linked,
    and neither are vectors of different lengths. Rows are deduplicated by ``vec_id``, keeping the
    minimum valid vector; rows with a null id are dropped. Empty input gives empty output, and other
    columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    deduplicated = (
        select_ids_and_vectors(embeddings)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    fingerprint_expr = "nvl2(vector, struct(xxhash64(vector), xxhash64(1, vector)), NULL) AS fingerprint"
    members = checkpoint(
        deduplicated.selectExpr("*", fingerprint_expr, "8 * size(vector) AS n_bytes")
    )
    items = deduplicate_by_fingerprint(members, "vector")

    n_items, max_dimensions = items.selectExpr("count(*)", "max(size(vector))").first()
    n_words = math.ceil((_FILTERS_PER_VECTOR * max(n_items, 1)) ** (1 / _NUM_SUBSPACES))
    code_cache = WorkerSingleton(
        embeddings.sparkSession,
        lambda settings: cache(lambda dimensions: ProductCode(dimensions, *settings)),
        (n_words, threshold, recall, seed),
    )

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimensions, batch in batch_by_vector_length(
            batches, _SCORES_PER_BATCH // n_words + 1
        ):
            rows, filter_ids = code_cache.get()(dimensions).filters(
                vectors_to_matrix(batch["vector"])
            )
            buckets = filter_ids << max_dimensions.bit_length() | dimensions
            yield pa.record_batch({"item": batch["item"].take(rows), "bucket": buckets})

    def verify_candidates(vectors: pa.Array, left: slice, right: slice) -> np.ndarray:
        unit_vectors = unit_rows(vectors_to_matrix(vectors))
        return unit_vectors[left] @ unit_vectors[right].T >= threshold

    item_buckets = checkpoint(
        items.select("item", "vector").mapInArrow(
            assign_buckets, "item long, bucket long"
        )
    )
    contents = members.selectExpr("id", "fingerprint", "vector AS content")
    return cluster_members(
        members, items, item_buckets, contents, verify_candidates, count_links
    ).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )


def _nth_largest_sum(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each vector's n-th largest sum of one score per subspace.

    Falls back to the smallest sum if there are fewer than ``n``.
    """
    top_scores = np.partition(scores, -min(n, scores.shape[2]))[..., -n:]
    top_sums, *remaining = -np.sort(-top_scores)
    for subspace_scores in remaining:
        # At least i * j sums are >= the sum of the i-th and j-th largest, so prune where i * j > n.
        ranks = np.outer(
            np.arange(1, top_sums.shape[1] + 1),
            np.arange(1, subspace_scores.shape[1] + 1),
        )
        i, j = np.nonzero(ranks <= n)
        top_sums = -np.sort(-top_sums[:, i] - subspace_scores[:, j])[:, :n]
    return top_sums[:, -1]


def _sample_pairs_with_cosine(
    cosine: float, dimensions: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    left, noise = map(
        unit_rows, rng.standard_normal((2, _CALIBRATION_PAIRS, dimensions))
    )
    orthogonal = unit_rows(noise - left * (left * noise).sum(axis=1, keepdims=True))
    return left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal
