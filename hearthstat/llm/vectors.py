"""Shared helpers for the embedding operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def select_ids_and_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``id`` and ``vector`` for rows with a non-null ``vec_id``.

    The vector is null if the ``embedding`` is null, empty or all zeros, or has a null or
    non-finite component.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    is_valid = f"{is_finite} AND exists(embedding, x -> x <> 0)"
    return embeddings.where("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS id", f"if({is_valid}, embedding, NULL) AS vector"
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without intermediate overflow or underflow. Rows must be non-zero."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def random_rotation(
    input_dim: int, output_dim: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a uniformly random angle-preserving matrix; requires ``output_dim >= input_dim``."""
    q, r = np.linalg.qr(rng.standard_normal((output_dim, input_dim)))
    return (q * np.sign(np.diag(r))).T


def batch_by_vector_length(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(length, batch)`` pairs of up to ``max_rows`` rows with the same ``vector`` length."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths).tolist():
            group = batch.filter(lengths == length)
            for start in range(0, len(group), max_rows):
                yield length, group[start : start + max_rows]
