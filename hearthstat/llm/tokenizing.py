"""Tokenize text with a ``tokenizers`` file. Ids are serialized as little-endian uint32."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hearthstat.llm.batches import (
    WorkerSingleton,
    build_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    iter_text_slices,
)
from hearthstat.llm.words import WordwiseEncoder, dictionary_encode_words

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Tokenizing a slice of texts needs tens of times its size in working memory.
_BYTES_PER_SLICE = 512 << 10
_WORDS_PER_CALL = 256
_PLAIN_WORD = re.compile("[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PROBE_TEXT = "One  of the\n\n12 345 words, isn't it?\nYes. NASA iPod ÿß\n \tÉté (b) "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def ids_to_binary_array(ids: Sequence[int], sizes: Sequence[int]) -> pa.Array:
    """Split ``ids`` into consecutive segments of the given sizes, one binary value per segment."""
    return build_binary_array(
        np.array(ids, ID_TYPE), ID_BYTES * sizes_to_offsets(sizes)
    )


def broadcast_tokenizer(
    spark: SparkSession, path: str
) -> WorkerSingleton[DocumentTokenizer]:
    """Broadcast a tokenizer file so that the workers do not need access to ``path``."""
    return WorkerSingleton(
        spark, DocumentTokenizer, Path(path).read_text(encoding="utf-8")
    )


class DocumentTokenizer:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    Most tokenizers encode each word independently, so they only need to run on distinct words. If
    normalization is also per character, words of Latin-1 letters go directly to the model. A fast
    path is used only if it matches the full tokenizer's output on a probe text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = pa.array(
            [self._spell(chr(code_point)) for code_point in range(256)]
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_PROBE_TEXT, *(f"a {token} b{token}c" for token in added_tokens)]
        )
        expected = self._encode_whole(probe)
        fast_paths = map(
            WordwiseEncoder, (self._encode_plain_words, self._encode_words)
        )
        self._encode = next(
            (fn for fn in fast_paths if fn(probe).equals(expected)), self._encode_whole
        )

    def documents(self, texts: pa.Array, eos_id: int) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, with ``eos_id`` appended."""
        for row_slice in iter_text_slices(texts, _BYTES_PER_SLICE):
            data, offsets = flatten_binary_array(self._encode(texts[row_slice]))
            offsets = offsets // ID_BYTES
            ids = np.insert(data.view(ID_TYPE), offsets[1:], eos_id)
            for start, end in pairwise((offsets + np.arange(len(offsets))).tolist()):
                yield ids[start:end]

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings],
            pa.large_binary(),
        )

    def _encode_plain_words(self, words: list[str]) -> pa.Array:
        is_plain = np.fromiter(
            map(bool, map(_PLAIN_WORD.fullmatch, words)), bool, len(words)
        )
        plain_words = list(compress(words, is_plain))
        chars = np.frombuffer("".join(plain_words).encode("latin-1"), np.uint8)
        data, char_offsets = flatten_binary_array(self._spelling.take(chars))
        normalized = build_binary_array(
            data, char_offsets[sizes_to_offsets(list(map(len, plain_words)))]
        )
        distinct_words, word_indices = dictionary_encode_words(normalized)

        ids, sizes = [], []
        for tokens in map(self._tokenizer.model.tokenize, distinct_words):
            ids += [token.id for token in tokens]
            sizes.append(len(tokens))
        fallback_ids = self._encode_words(list(compress(words, ~is_plain)))
        encoded = pa.concat_arrays(
            [ids_to_binary_array(ids, sizes).take(word_indices), fallback_ids]
        )
        return encoded.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _spell(self, character: str) -> str:
        """Normalize and pre-tokenize a single character into the form the model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            character if normalizer is None else normalizer.normalize_str(character)
        )
        if pre_tokenizer is None:
            return normalized
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids, sizes = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(chunk)
            ).tolist()
        return ids_to_binary_array(ids, sizes)
