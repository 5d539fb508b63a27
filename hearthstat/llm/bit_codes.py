"""Approximate nearest neighbour search with RaBitQ quantization (Gao and Long, SIGMOD 2024).

Each vector's residual from the centroid is randomly rotated and quantized to one sign bit per
dimension, plus two scalars: the residual's norm and its cosine similarity to the sign vector.
These give an unbiased estimate of the inner product with any query, along with an error bound.
Exact distances are computed only for vectors whose bound could place them in a query's top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.llm.batches import (
    WorkerSingleton,
    build_binary_array,
    flatten_binary_array,
)
from hearthstat.llm.vectors import (
    batch_by_vector_length,
    select_ids_and_vectors,
    vectors_to_matrix,
    random_rotation,
)
from hearthstat.operators.staging import Staged, checkpoint, stage
from hearthstat.session import group_limit
from hearthstat.storage.files import Folder

BLOCK_COMPONENTS = 1 << 20

_MIN_BITS = 64
_ROWS_PER_BATCH = 4096
_MAX_MATRIX_CELLS = 1 << 20
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class BitIndex(NamedTuple):
    """``codes`` has one row per vector; ``spaces`` has the centroid and count per dimensionality."""

    codes: DataFrame
    spaces: Staged
    seed: int

    def save(self, path: str) -> None:
        """Write the index to a new directory. Rotations are derived from the seed, not stored."""
        self.codes.write.parquet(f"{path}/codes")
        self.spaces.rows.write.parquet(f"{path}/spaces")
        Folder(self.codes.sparkSession, path).write_text("seed", str(self.seed))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BitIndex:
        codes, spaces = (
            spark.read.parquet(f"{path}/{subdir}") for subdir in ("codes", "spaces")
        )
        return cls(codes, stage(spaces), int(Folder(spark, path).read_text("seed")))


def build_index(embeddings: DataFrame, seed: int = 17) -> BitIndex:
    """Quantize each valid ``embedding`` relative to the centroid of vectors of its dimensionality.

    Rows are dropped if ``vec_id`` is null or the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest valid
    vector. Other columns are ignored.
    """
    vectors = checkpoint(_select_valid_vectors(embeddings))
    grouped_components = vectors.selectExpr("length", "posexplode(vector)").groupBy(
        "length", "pos"
    )
    spaces = stage(
        grouped_components.agg(
            F.avg("col").alias("mean"), F.count("*").alias("n_vectors")
        )
        .groupBy("length", "n_vectors")
        .agg(F.expr("sort_array(collect_list(struct(pos, mean))).mean AS centre"))
    )
    rotations = _shared_rotations(embeddings.sparkSession, seed)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, batch in batch_by_vector_length(batches, _ROWS_PER_BATCH):
            directions, radii = _to_polar(batch, rotations.get()(dim))
            bits = np.packbits(directions > 0, axis=1)
            code = build_binary_array(
                bits, bits.shape[1] * np.arange(len(bits) + 1)
            ).cast(pa.binary())
            alignment = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
            code_columns = {
                "code": code,
                "radius": radii,
                "alignment": np.where(radii > 0, alignment, 1),
            }
            yield pa.record_batch(
                {"id": batch["id"], "vector": batch["vector"], **code_columns}
            )

    vector_type = dict(vectors.dtypes)["vector"]
    schema = (
        f"id long, vector {vector_type}, code binary, radius double, alignment double"
    )
    codes = vectors.join(spaces.for_join(), "length").mapInArrow(encode, schema)
    return BitIndex(codes, spaces, seed)


def find_nearest_neighbours(
    index: BitIndex, queries: DataFrame, k: int = 10, error_sigmas: float = 3.0
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact Euclidean distance in double precision; ties go to the smaller id. A
    vector is pruned only if its estimate would have to be off by more than ``error_sigmas``
    standard errors for it to qualify, so infinity gives an exact search. Each pair of query block
    and code block is processed in a single task and emits at most ``k`` rows per query.

    ``queries`` is cleaned like the input of ``build_index``. Each query is compared with all
    vectors of the same dimensionality except the one with its own id, and returns fewer than ``k``
    rows if there are not enough candidates. The result is empty if the queries or index are empty.
    """
    if k < 1:
        raise ValueError(f"At least one neighbour must be asked for, not {k}.")
    spark = queries.sparkSession
    rotations = _shared_rotations(spark, index.seed)

    def search(code_block: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [_SEARCH_RESULT_SCHEMA.empty_table()]
        if len(code_block) and len(query_block):
            rotation = rotations.get()(query_block["length"][0].as_py())
            results += _search_block(code_block, query_block, rotation, k, error_sigmas)
        return pa.concat_tables(results)

    valid_queries = checkpoint(_select_valid_vectors(queries))
    rows_per_block = f"least({BLOCK_COMPONENTS} / length, {group_limit(spark)})"
    counts = index.spaces.rows.join(valid_queries.groupBy("length").count(), "length")
    grid = stage(
        counts.selectExpr(
            "length",
            "centre",
            f"ceil(n_vectors / {rows_per_block}) AS code_blocks",
            f"ceil(count / {rows_per_block}) AS query_blocks",
        )
    )
    codes = index.codes.withColumn("length", F.size("vector"))
    tile_keys = ["length", "code_block", "query_block"]
    code_tiles = (
        _replicate_to_grid(codes, grid, "code", "query")
        .drop("centre")
        .groupBy(*tile_keys)
    )
    query_tiles = _replicate_to_grid(valid_queries, grid, "query", "code").groupBy(
        *tile_keys
    )
    candidates = code_tiles.cogroup(query_tiles).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def measure_recall(index: BitIndex, queries: DataFrame, k: int = 10) -> float:
    """Return recall@k against an exact search, or 1 if the queries have no true neighbours."""
    join_keys = ["query_id", "vec_id"]
    ground_truth = find_nearest_neighbours(index, queries, k, math.inf).select(
        *join_keys
    )
    joined = ground_truth.join(
        find_nearest_neighbours(index, queries, k), join_keys, "left"
    )
    return joined.selectExpr("coalesce(avg(int(rank IS NOT NULL)), 1)").first()[0]


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors_by_id = select_ids_and_vectors(embeddings).dropna().groupBy("id")
    return vectors_by_id.agg(F.min("vector").alias("vector")).withColumn(
        "length", F.size("vector")
    )


def _replicate_to_grid(
    df: DataFrame, grid: Staged, side: str, other_side: str
) -> DataFrame:
    """Hash each row into one ``side`` block and replicate it across all ``other_side`` blocks."""
    return df.join(grid.for_join(), "length").selectExpr(
        "* EXCEPT (code_blocks, query_blocks)",
        f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
        f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
    )


def _shared_rotations(spark: SparkSession, seed: int) -> WorkerSingleton:
    def build_rotation(dim: int) -> np.ndarray:
        n_bits = _MIN_BITS * math.ceil(dim / _MIN_BITS)
        return random_rotation(dim, n_bits, np.random.default_rng([seed, dim]))

    return WorkerSingleton(spark, lambda _: cache(build_rotation), None)


def _to_polar(
    batch: pa.Table | pa.RecordBatch, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rotated unit direction and the norm of each vector's residual from the centroid."""
    residuals = vectors_to_matrix(batch["vector"]) - vectors_to_matrix(
        batch["centre"][:1]
    )
    radii = np.linalg.norm(residuals, axis=1)
    return residuals @ rotation / np.where(radii > 0, radii, 1)[:, None], radii


def _search_block(
    codes: pa.Table,
    queries: pa.Table,
    rotation: np.ndarray,
    k: int,
    error_sigmas: float,
) -> Iterator[pa.Table]:
    codes = codes.sort_by("id")
    ids, radii, alignment = (
        codes[name].to_numpy() for name in ("id", "radius", "alignment")
    )
    vectors = vectors_to_matrix(codes["vector"])
    n_bits = rotation.shape[1]
    bits = np.unpackbits(
        flatten_binary_array(codes["code"].combine_chunks())[0]
    ).reshape(-1, n_bits)
    scaled_signs = ((2.0 * bits - 1) / (math.sqrt(n_bits) * alignment[:, None])).astype(
        np.float32
    )
    sigma = np.sqrt(np.maximum(1 / alignment**2 - 1, 0) / (n_bits - 1)) + 1e-6

    batch_size = max(_MAX_MATRIX_CELLS // len(ids), 1)
    k = min(k, len(ids))
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size]
        directions, query_radii = _to_polar(query_batch, rotation)
        cosines = directions.astype(np.float32) @ scaled_signs.T
        squared_norms = query_radii[:, None] ** 2 + radii**2
        cross_term = 2 * np.outer(query_radii, radii)
        estimates = squared_norms - cross_term * cosines
        lower_bounds = squared_norms * (1 - 1e-12) - cross_term * np.minimum(
            cosines + error_sigmas * sigma, 1
        )

        # Compute exact distances for the best estimates first to set the pruning threshold.
        query_ids = query_batch["id"].to_numpy()
        query_vectors = vectors_to_matrix(query_batch["vector"])
        not_self = query_ids[:, None] != ids
        shortlist = np.zeros_like(not_self)
        n_shortlist = min(4 * k, len(ids))
        np.put_along_axis(
            shortlist,
            np.argpartition(estimates, n_shortlist - 1)[:, :n_shortlist],
            True,
            1,
        )
        distances = np.full(not_self.shape, np.inf)
        _fill_exact_distances(distances, query_vectors, vectors, shortlist & not_self)
        within_bound = ~(lower_bounds > _kth_smallest(distances, k) ** 2)
        _fill_exact_distances(
            distances, query_vectors, vectors, within_bound & ~shortlist & not_self
        )

        rows, columns = np.nonzero(_smallest_k_mask(distances, not_self, k))
        scores = distances[rows, columns]
        yield pa.table(
            {"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores}
        )


def _fill_exact_distances(
    distances: np.ndarray,
    query_vectors: np.ndarray,
    vectors: np.ndarray,
    mask: np.ndarray,
) -> None:
    pairs = np.argwhere(mask)
    batch_size = _MAX_MATRIX_CELLS // (16 * query_vectors.shape[1]) + 1
    for start in range(0, len(pairs), batch_size):
        rows, columns = pairs[start : start + batch_size].T
        distances[rows, columns] = np.linalg.norm(
            query_vectors[rows] - vectors[columns], axis=1
        )


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    return np.partition(distances, k - 1)[:, k - 1 : k]


def _smallest_k_mask(distances: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` smallest eligible entries per row; ties go to the lowest index."""
    threshold = _kth_smallest(distances, k)
    closer = distances < threshold
    tied = (distances == threshold) & eligible
    return closer | tied & (
        np.cumsum(tied, axis=1) <= k - closer.sum(axis=1, keepdims=True)
    )
