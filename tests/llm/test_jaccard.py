"""Tests for the n-gram Jaccard join and its underlying linking step, checked against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from hearthstat.llm import jaccard, linking
from tests.llm.support import compute_connected_components, generate_text


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def cluster_by_brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    tokenized = [(text or "").lower().split() for text in texts.values()]
    ngram_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    adjacency = [
        [bool(a) and 5 * len(a & b) >= 4 * len(a | b) for b in ngram_sets]
        for a in ngram_sets
    ]
    return compute_connected_components(list(texts), np.array(adjacency))


def corpus() -> dict[int, str | None]:
    base_text = generate_text(200, 0)
    long_text = generate_text(30_000, 1)
    shared_prefix = generate_text(70, 2)
    unique_words = [f"w{n}" for n in range(400)]
    texts = [
        *[base_text] * 30,
        *(apply_random_edits(base_text, 1 + seed % 6, seed) for seed in range(50)),
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 200, 8)),
        *(" ".join(unique_words[300 : 300 + n]) for n in (54, 44, 35)),
        *(f"{shared_prefix} {generate_text(25, seed)}" for seed in range(100, 130)),
        *(
            long_text,
            apply_random_edits(long_text, 50, 0),
            f"{long_text[:50_000]} {generate_text(20_000, 3)}",
        ),
        *(None, None, "", " \n", "Two words", " two\u00a0 WORDS\n", "two words more"),
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = jaccard.choose_banding(0.8, 0.999, 160)
    assert banding == (23, 6) and banding.recall(0.8) >= 0.999 > jaccard.Banding(
        22, 6
    ).recall(0.8)
    with pytest.raises(ValueError):
        jaccard.choose_banding(0.1, 0.999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    banding = jaccard.choose_banding(0.8, 0.999, 160)
    words = [f"w{n}" for n in range(104_000)]
    texts = [
        " ".join(words[start : start + n])
        for start in range(0, len(words), 104)
        for n in (104, 84)
    ]
    hashes = jaccard.compute_band_hashes(
        *jaccard.compute_ngram_hashes(pa.array(texts), 5), banding, 17
    )
    full_hashes, prefix_hashes = (
        np.array(hashes.to_pylist()).reshape(-1, 2, banding.bands).swapaxes(0, 1)
    )
    assert (full_hashes == prefix_hashes).mean() == pytest.approx(
        0.8**banding.rows, abs=0.015
    )
    assert (full_hashes == prefix_hashes).any(axis=1).mean() >= 0.995
