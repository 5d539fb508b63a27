"""Tests for byte-level BPE, checked against ``tiktoken`` and a naive greedy merge."""

from __future__ import annotations

import base64
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthstat.llm import byte_bpe, words
from hearthstat.llm.corpus import BYTE_RANKS_FILE
from hearthstat.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import unpacked

TRICKY_CHARACTERS = "aelZé中.,'s1½ \n\r\t\x1c\x85\u00a0\u0301\u2003\u3000😀"


def read_ranks_file() -> bytes:
    return Path(resolve_tokenizer_path(BYTE_RANKS_FILE)).read_bytes()


@cache
def library() -> tiktoken.Encoding:
    pairs = map(bytes.split, read_ranks_file().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_encode_matches_tiktoken_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(words, "_MEMO_WORDS", 200)
    monkeypatch.setattr(words, "_SLOT_BITS", 5)
    vocabulary = byte_bpe.Vocabulary(read_ranks_file())

    @settings(max_examples=300)
    @given(st.lists(st.text(TRICKY_CHARACTERS, max_size=40)))
    def check_encode_and_decode(texts):
        ids = vocabulary.encode(pa.array(texts, pa.string()))
        assert list(map(unpacked, ids.to_pylist())) == list(
            map(library().encode_ordinary, texts)
        )
        assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]

    check_encode_and_decode()


@settings(max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", max_size=14), max_size=6),
)
def test_apply_merges_matches_greedy_bpe_for_any_rank_order(merges, texts):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *merges])}

    def encode_greedy(text):
        tokens = [char.encode() for char in text]
        while True:
            pairs = [left + right for left, right in zip(tokens, tokens[1:])]
            candidates = [
                (ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks
            ]
            if not candidates:
                return [ranks[token] for token in tokens]
            _, i = min(candidates)
            tokens[i : i + 2] = [pairs[i]]

    actual = byte_bpe.apply_merges([text.encode() for text in texts], ranks)
    assert list(actual) == list(map(encode_greedy, texts))
