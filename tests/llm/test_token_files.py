"""Tests for tokenization, the range coder, and the token files that store encoded blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthstat.llm.corpus import EOS_TOKEN_ID, WORD_TOKENIZER_FILE
from hearthstat.llm.range_coder import MAX_ID, decode_block, encode_block
from hearthstat.llm.tokenizing import DocumentTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_reference_token_ids,
    library_tokenizer,
)

TRICKY_TEXT = (
    st.text("aAzéÉÿßİ.,'s1 \n\t\u00a0\u0301\u2003😀<|>", max_size=40) | st.text()
)


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(name):
    tokenizer = DocumentTokenizer(library_tokenizer(name).to_str())

    @settings(max_examples=150)
    @given(st.lists(TRICKY_TEXT | st.sampled_from(EDGE_CASE_TEXTS[1:])))
    def assert_matches_reference(texts):
        actual = tokenizer.documents(pa.array(texts, pa.string()), EOS_TOKEN_ID)
        assert [ids.tolist() for ids in actual] == [
            get_reference_token_ids(text, name) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("n_ids", [1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("n_symbols", [1, 2, 300, MAX_ID + 1])
def test_block_encode_decode_round_trip(n_ids, n_symbols):
    ids = np.random.default_rng(n_ids).integers(n_symbols, size=n_ids, dtype=np.uint32)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_range_coder_compresses_markov_source_of_each_order(order):
    rng = np.random.default_rng(order)
    transitions = rng.integers(64, size=(64, 64))
    ids = [0, 1]
    for noise_id, is_noise in zip(
        rng.integers(64, size=200_000), rng.random(200_000) < 0.1
    ):
        ids.append(
            noise_id
            if is_noise
            else transitions[ids[-2] * (order > 1), ids[-1] * (order > 0)]
        )
    block = encode_block(np.array(ids, np.uint32))
    # The source entropy is about 1.05 bits per ID; a model without the context needs up to 6.
    assert 8 * len(block) / len(ids) < 1.8
    assert decode_block(block).tolist() == ids


def test_decode_block_detects_corruption():
    block = encode_block(np.arange(40, dtype=np.uint32))
    # Corrupt the block at every byte offset, once by flipping a bit and once by truncating.
    for offset in range(len(block)):
        for corrupted in (
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(ValueError, match="damaged"):
                decode_block(corrupted)


@pytest.mark.parametrize("ids", [[], [-1], [MAX_ID + 1]])
def test_encode_block_rejects_empty_or_out_of_range_ids(ids):
    with pytest.raises(ValueError):
        encode_block(np.array(ids, np.int64))
