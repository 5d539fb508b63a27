"""Pre-tokenize texts into words so that expensive encoding runs once per distinct word."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hearthstat.llm.batches import build_binary_array, flatten_binary_array

_MEMO_WORDS = 1 << 21
_SLOT_BITS = 21
# Slot layout (32 bytes): the zero-padded word, its length, and the ID of its encoded value.
_KEY_BYTES = 24
_KEY_MASKS = (
    np.where(np.tri(_KEY_BYTES + 1, 32, -1), 255, 0).astype(np.uint8).view(np.uint64)
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0], np.uint64
)
_WORDS_PER_CHUNK = 1 << 13


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    Text ``i`` is the concatenation of ``distinct[indexes[bounds[i]:bounds[i + 1]]]``.
    """

    distinct: list[str]
    indexes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words and dictionary-encode them."""
    words, offsets = _pretokenize(texts)
    return Words(*dictionary_encode_words(words), offsets)


class WordwiseEncoder:
    """Encode texts word by word, using a function that maps each word in a list to a byte string.

    The function is only called with distinct words that miss the cache. The cache is a fixed-size
    hash table that compares full keys. Each word has two candidate slots, and overwrites the
    second if the first is occupied.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._code_bounds) > _MEMO_WORDS or len(self._codes) > 24 * _MEMO_WORDS:
            self._forget()
        words, text_offsets = _pretokenize(texts)
        code_ids = np.empty(len(words), np.int32)
        for chunk, keys, slots in _iter_memo_keys(words):
            cached_ids = self._recall(keys, slots)
            misses = np.flatnonzero(cached_ids < 0)
            cached_ids[misses] = self._recall(
                keys.take(misses, axis=0), slots[misses] ^ 1
            )
            code_ids[chunk] = cached_ids
        uncached = np.flatnonzero(code_ids < 0)
        code_ids[uncached] = self._learn(words.take(uncached))
        codes = build_binary_array(
            self._codes, np.frombuffer(self._code_bounds, np.int64)
        )
        data, word_offsets = flatten_binary_array(codes.take(code_ids))
        return build_binary_array(data, word_offsets[text_offsets])

    def _recall(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Look up each word's code ID in the given slot, returning -1 on a cache miss."""
        entries = self._slots.take(slots, axis=0)
        keys[:, -1] = entries[:, -1]
        any_field_differs = (keys != entries).view(np.uint64)[:, 0]
        return np.where(any_field_differs, -1, entries[:, -1])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode the words, cache those that fit in a slot, and return every word's code ID."""
        distinct_words, indices = dictionary_encode_words(words)
        code_ids = len(self._code_bounds) - 1 + indices
        data, offsets = flatten_binary_array(self._encode_words(distinct_words))
        self._code_bounds.frombytes((len(self._codes) + offsets[1:]).tobytes())
        self._codes += data.tobytes()
        for chunk, keys, slots in _iter_memo_keys(words):
            keys[:, -1], is_cacheable = code_ids[chunk], keys[:, -2] <= _KEY_BYTES
            slots ^= self._slots[slots, -2] > 0
            self._slots[slots[is_cacheable]] = keys[is_cacheable]
        return code_ids

    def _forget(self) -> None:
        self._slots = np.zeros((1 << _SLOT_BITS, 8), np.int32)
        self._codes, self._code_bounds = bytearray(), array("q", [0])


def _iter_memo_keys(words: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, hash table keys and slot indices for each CPU-cache-sized chunk of words."""
    data, offsets = flatten_binary_array(words)
    windows = np.ndarray(len(data), "V32", np.pad(data, (0, 32)), strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    for chunk_start in range(0, len(words), _WORDS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _WORDS_PER_CHUNK)
        keys = windows[starts[chunk]].view(np.uint64).reshape(-1, 4)
        keys &= _KEY_MASKS.take(lengths[chunk], axis=0, mode="clip")
        slots = (keys @ _HASH_MULTIPLIERS >> (64 - _SLOT_BITS)).view(np.int64)
        keys = keys.view(np.int32)
        keys[:, -2] = lengths[chunk]
        yield chunk, keys, slots


def dictionary_encode_words(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return a binary array's distinct values as strings, and each element's dictionary index."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.view(pa.large_string()).to_numpy(
        zero_copy_only=False
    )
    return distinct_words.tolist(), encoded.indices.to_numpy()


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token in common vocabularies can span.

    A boundary falls before a space or line feed that is guaranteed to end a run of whitespace,
    and before a punctuation character from ! to / that follows an ASCII letter.
    """
    data, text_offsets = flatten_binary_array(texts)
    left, right = data[:-1], data[1:]
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    is_non_whitespace = (
        (right > ord(" ")) & (right != 0xC2) & ((right < 0xE1) | (right > 0xE3))
    )
    follows_letter = (left | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = ((left == ord(" ")) | (left == ord("\n"))) & is_non_whitespace
    is_boundary[1:-1] |= (right >= ord("!")) & (right <= ord("/")) & follows_letter
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return build_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )
