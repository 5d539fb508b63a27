"""Pack documents into training sequences using sum-of-squares online bin packing.

The algorithm is from Csirik, Johnson, Kenyon, Orlin, Shor and Weber (JACM 2006). With ``N[h]`` open
bins at fill level ``h``, each item is placed so as to minimize the sum of ``N[h] ** 2``. This keeps
a few bins open at many levels, so later items are likely to fill one exactly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.batches import select_ids_and_texts
from hearthstat.llm.tokenizing import ID_BYTES, ID_TYPE, broadcast_tokenizer
from hearthstat.session import shuffle_partitions

SHARD_BYTES = 32 << 20

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)
_SEQUENCES_PER_BATCH = 128
_ROW_BYTES = 64


class Piece(NamedTuple):
    """A contiguous span of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> Piece:
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


class SumOfSquaresPacker:
    """Online bin packer for one shard. ``counts`` holds the number of open bins per fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens, or 0 for a new bin. Ties go to the highest."""
        source_counts = self.counts[: self.capacity - size + 1]
        source_delta = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max
        )
        target_delta = 2 * self.counts[size:] + 1
        source_delta[0] = target_delta[-1] = 0
        return (
            len(source_counts) - 1 - int((source_delta + target_delta)[::-1].argmin())
        )

    def add(self, piece: Piece) -> list[Piece] | None:
        """Add a piece of at most ``capacity`` tokens, and return its bin if the bin is now full."""
        level = self.best_level(len(piece.ids))
        current_bin = self._windows[level].pop() if level else []
        self.counts[level] -= level > 0
        current_bin.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return current_bin
        self._windows[level].append(current_bin)
        self.counts[level] += 1
        return None

    def finish(self, cut_to_fill: bool) -> Iterator[list[Piece]]:
        """Yield the open bins, fullest first. If ``cut_to_fill``, fill them by splitting the emptiest."""
        open_bins = deque(
            open_bin for level_bins in self._windows for open_bin in level_bins
        )
        while open_bins:
            current_bin = open_bins.pop()
            remaining = self.capacity - sum(len(piece.ids) for piece in current_bin)
            while cut_to_fill and remaining and open_bins:
                piece = open_bins[0].pop()
                if len(piece.ids) > remaining:
                    open_bins[0].append(piece.part(remaining))
                elif not open_bins[0]:
                    open_bins.popleft()
                current_bin.append(piece.part(0, remaining))
                remaining -= len(current_bin[-1].ids)
            yield current_bin


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    cut_to_fill: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and pack into sequences of ``capacity`` tokens.

    Returns one row per sequence with ``sequence_id``, ``n_tokens`` (excluding padding), the padded
    binary ``ids`` and ``pieces``. Each piece is a span of one document, with its ``doc_id``,
    ``start`` in the document, ``length``, the document's ``doc_tokens`` and the span's ``offset``
    in the sequence.

    Documents are hash-partitioned into shards of about ``shard_bytes`` of text, and each shard is
    packed online. This mixes the sources and makes the result independent of file layout, cluster
    size and retries. A long document fills whole sequences first, and its remainder is packed like
    a short document. With ``cut_to_fill``, bins still open at the end are merged, so only a shard's
    last sequence is padded. Without it, a document that fits in one sequence is never split.

    Every row is treated as a document, including duplicates and rows with a null id. Null text is
    treated as empty and yields only ``eos_id``. Empty input yields no sequences. Other columns are
    ignored.
    """
    if capacity < 1:
        raise ValueError(f"The capacity must be positive, not {capacity}.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        for batch in batches:
            shards = batch["shard"].to_pylist()
            doc_ids = batch["doc_id"].to_pylist()
            tokens = tokenizer.get().documents(batch["text"], eos_id)
            for shard, doc_id, ids in zip(shards, doc_ids, tokens, strict=True):
                yield shard, Piece(doc_id, 0, len(ids), ids)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(tokenize_documents(batches), itemgetter(0)):
            bins = _windows(map(itemgetter(1), rows), capacity, cut_to_fill)
            bins_with_ids = enumerate(bins, shard << 32)
            while chunk := dict(islice(bins_with_ids, _SEQUENCES_PER_BATCH)):
                yield _build_sequence_batch(chunk, capacity, pad_id)

    return _shard_documents(select_ids_and_texts(docs), shard_bytes).mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and binary ``ids``."""
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    piece_ids_expr = (
        f"substring(ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES})) AS ids"
    )
    return pieces.selectExpr("sequence_id", *_PIECE_FIELDS, piece_ids_expr)


def _shard_documents(docs: DataFrame, shard_bytes: int) -> DataFrame:
    [n_bytes] = docs.agg(
        F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)
    ).first()
    n_shards = (n_bytes or 0) // shard_bytes + 1
    hashed_docs = docs.withColumn("draw", F.xxhash64("doc_id", "text"))
    return (
        hashed_docs.withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
        .repartitionById(min(n_shards, shuffle_partitions(docs.sparkSession)), "shard")
        .sortWithinPartitions("shard", "draw", "doc_id")
    )


def _windows(
    documents: Iterable[Piece], capacity: int, cut_to_fill: bool
) -> Iterator[list[Piece]]:
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        for start in range(0, document.doc_tokens, capacity):
            if full_bin := packer.add(document.part(start, start + capacity)):
                yield full_bin
    yield from packer.finish(cut_to_fill)


def _build_sequence_batch(
    bins: dict[int, list[Piece]], capacity: int, pad_id: int
) -> pa.RecordBatch:
    padded = np.full((len(bins), capacity), pad_id, ID_TYPE)
    layouts, n_tokens = [], []
    for sequence, pieces in zip(padded, bins.values()):
        layout, offset = [], 0
        for doc_id, start, doc_tokens, ids in pieces:
            sequence[offset : offset + len(ids)] = ids
            layout.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        layouts.append(layout)
        n_tokens.append(offset)
    return pa.record_batch(
        {
            "sequence_id": list(bins),
            "n_tokens": n_tokens,
            "ids": [sequence.tobytes() for sequence in padded],
            "pieces": pa.array(layouts, _PIECES_TYPE),
        }
    )
