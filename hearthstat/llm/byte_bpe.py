"""Byte-level BPE tokenization for vocabularies in the ``.tiktoken`` ranks format.

Instead of repeatedly scanning each word for its best pair, all distinct words in a batch are
concatenated into one buffer. An inverted index maps each mergeable pair to its positions, merges
are applied once in rank order, and each merge updates only its two neighbours. Every task
tokenizes its own partition, so no text is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, chain, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm.batches import (
    WorkerSingleton,
    build_binary_array,
    flatten_binary_array,
    select_ids_and_texts,
    iter_text_slices,
)
from hearthstat.llm.tokenizing import ID_BYTES, ID_TYPE, ids_to_binary_array
from hearthstat.llm.words import WordwiseEncoder

# Pre-tokenization pattern the vocabularies were trained with. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_documents(
    docs: DataFrame, ranks_path: str, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id``, binary ``ids`` and ``n_tokens``.

    ``decode_again`` adds a ``decoded`` column with the ids decoded back to bytes. This uses one
    Python worker per task, whereas a separate call to ``decoded`` would need a second.

    There are no special tokens. A null or empty text yields no token ids. Duplicate rows and null
    document ids are kept, empty input yields empty output, and other columns are ignored. Identical
    pairs are merged leftmost first. Runtime is roughly linear in text length, even for a single
    very long word.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids = vocabulary.get().encode(batch["text"][row_slice])
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": ids.cast(pa.binary()),
                }
                if decode_again:
                    columns["decoded"] = vocabulary.get().decode(ids).cast(pa.binary())
                yield pa.record_batch(columns)

    schema = "doc_id long, ids binary" + (", decoded binary" if decode_again else "")
    encoded = select_ids_and_texts(docs).mapInArrow(encode, schema)
    return encoded.withColumn("n_tokens", F.expr(f"octet_length(ids) DIV {ID_BYTES}"))


def decoded(spark: SparkSession, ids: Column | str, ranks_path: str) -> Column:
    """Decode binary token ids to bytes, preserving nulls. An unknown id fails the job."""
    vocabulary = _broadcast_vocabulary(spark, ranks_path)

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        filled = column.fill_null(b"")
        chunks = [
            vocabulary.get().decode(filled[row_slice])
            for row_slice in iter_text_slices(filled)
        ]
        data = (
            pa.chunked_array(chunks, pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )
        return pc.if_else(column.is_valid(), data, None) if column.null_count else data

    return decode(ids)


def _broadcast_vocabulary(
    spark: SparkSession, path: str
) -> WorkerSingleton[Vocabulary]:
    return WorkerSingleton(spark, Vocabulary, Path(path).read_bytes())


class Vocabulary:
    """A BPE vocabulary parsed from a ranks file, with one base64 token and its rank per line."""

    def __init__(self, content: bytes):
        entries = (line.split() for line in content.splitlines())
        self._ranks = {
            base64.b64decode(entry[0]): int(entry[1]) for entry in entries if entry
        }
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self.encode = WordwiseEncoder(self._encode_words)

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(ids)
        tokens = self._tokens.take(data.view(ID_TYPE))
        if tokens.null_count or (offsets % ID_BYTES).any():
            raise ValueError("The ids are not those of this vocabulary.")
        token_bytes, token_offsets = flatten_binary_array(tokens)
        return build_binary_array(token_bytes, token_offsets[offsets // ID_BYTES])

    def _encode_words(self, words: list[str]) -> pa.Array:
        pieces_per_word = [
            [piece.encode() for piece in self._split(word)] for word in words
        ]
        distinct_pieces = dict.fromkeys(chain.from_iterable(pieces_per_word))
        piece_ids = {
            piece: [self._ranks[piece]]
            for piece in distinct_pieces
            if piece in self._ranks
        }
        multi_token_pieces = [
            piece for piece in distinct_pieces if piece not in piece_ids
        ]
        piece_ids.update(
            zip(
                multi_token_pieces,
                apply_merges(multi_token_pieces, self._ranks),
                strict=True,
            )
        )
        flat_ids = [
            token_id
            for pieces in pieces_per_word
            for piece in pieces
            for token_id in piece_ids[piece]
        ]
        return ids_to_binary_array(
            flat_ids,
            [
                sum(len(piece_ids[piece]) for piece in pieces)
                for pieces in pieces_per_word
            ],
        )


def apply_merges(
    words: Sequence[bytes], ranks: Mapping[bytes, int]
) -> Iterator[list[int]]:
    """Yield each word's token ids after applying all merges, lowest rank first and left to right."""
    data = b"".join(words)
    word_offsets = list(accumulate(map(len, words), initial=0))
    # Doubly linked list of tokens: the token at byte i ends at token_end[i] (0 once merged into its
    # predecessor), and the previous token starts at prev_start[i].
    token_end = array("i", range(1, len(data) + 2))
    prev_start = array("i", range(-1, len(data)))
    for offset in word_offsets:
        prev_start[offset] = -1
    pair_positions: dict[bytes, list[int]] = {}
    merge_heap: list[tuple[int, bytes]] = []

    def index_pair(middle: int) -> None:
        start = prev_start[middle]
        if start < 0:
            return
        pair = data[start : token_end[middle]]
        if pair in pair_positions:
            heapq.heappush(pair_positions[pair], start)
        elif pair in ranks:
            pair_positions[pair] = [start]
            heapq.heappush(merge_heap, (ranks[pair], pair))

    for middle in range(1, len(data)):
        index_pair(middle)
    while merge_heap:
        _, pair = merge_heap[0]
        start = heapq.heappop(pair_positions[pair])
        if not pair_positions[pair]:
            del pair_positions[pair]
            heapq.heappop(merge_heap)
        middle, end = token_end[start], start + len(pair)
        if middle and token_end[middle] == end:
            token_end[start], token_end[middle] = end, 0
            index_pair(start)
            if prev_start[end] >= 0:
                prev_start[end] = start
                index_pair(end)

    for start, word_end in pairwise(word_offsets):
        ids = []
        while start < word_end:
            ids.append(ranks[data[start : token_end[start]]])
            start = token_end[start]
        yield ids
