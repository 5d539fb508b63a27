"""Tests for sum-of-squares bin packing."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthstat.llm.corpus import EOS_TOKEN_ID, WORD_TOKENIZER_FILE
from hearthstat.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    explode_pieces,
)
from hearthstat.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

CAPACITY = 128
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(20_000, 0),
    *(generate_text(1 + seed % 70, seed) for seed in range(300)),
]


def pack_test_documents(docs_df, **options):
    return pack_documents(
        docs_df,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
        CAPACITY,
        **options,
    )


@settings(max_examples=200)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer, bin_counts = SumOfSquaresPacker(12), Counter()

    def simulate_add(level, size):
        updated_counts = bin_counts + Counter([level + size]) - Counter([level])
        return Counter(
            {
                fill_level: n
                for fill_level, n in updated_counts.items()
                if fill_level < 12
            }
        )

    for size in sizes:
        feasible_levels = [
            level
            for level in sorted({0, *bin_counts}, reverse=True)
            if level + size <= 12
        ]
        expected_level = min(
            feasible_levels,
            key=lambda level: sum(n * n for n in simulate_add(level, size).values()),
        )
        assert packer.best_level(size) == expected_level
        assert bool(packer.add(Piece(0, 0, size, np.zeros(size)))) == (
            expected_level + size == 12
        )
        bin_counts = simulate_add(expected_level, size)
        assert {level: n for level, n in enumerate(packer.counts) if n} == bin_counts
