"""Helpers for the NumPy and Arrow code that runs inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")

SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast data, once per Python worker, and cached across tasks.

    Intended for vocabularies and models, whose size is independent of the corpus.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Built], data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            # Free memory that earlier jobs on this worker left in reference cycles and Arrow's pool.
            gc.collect()
            pa.default_memory_pool().release_unused()
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a size is already configured.

    Spark's default suits short rows. With documents, the JVM and the Python worker would each hold
    several 64 MB buffers.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for Python workers, replacing null text with an empty string."""
    configure_arrow_batch_size(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text plus one row, to bound memory usage."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return iter_equal_runs(sizes_to_offsets(sizes)[:-1] // max_bytes)


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    change_indices = np.flatnonzero(values[1:] != values[:-1]) + 1
    boundaries = [0, *change_indices.tolist(), len(values)] if len(values) else []
    return (slice(start, end) for start, end in pairwise(boundaries))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray | bytearray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_binary_array``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and the offsets of its lists."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets; the inverse of ``flatten_list_array``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
