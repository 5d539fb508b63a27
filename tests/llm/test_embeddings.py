"""Tests for spherical cap filters and one-bit codes, checked against brute-force comparison."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest
from hearthstat.llm.cap_filters import _MIN_LIST_SIZE, ProductCode
from hearthstat.llm.vectors import unit_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 64,
    *([1.0] * 63 + [invalid] for invalid in (None, math.nan, -math.inf)),
]


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    vectors, noise = unit_rows(vectors), rng.standard_normal(vectors.shape)
    orthogonal = unit_rows(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_exactly_the_directions_meeting_threshold():
    code = ProductCode(20, 24, 0.9, 0.99, 1)
    vectors = unit_rows(np.random.default_rng(0).standard_normal((50, 20)))
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*code.words)]
    )
    projections = np.stack(
        [vectors @ rotation @ directions.T for rotation in code.rotations], axis=2
    )
    thresholds = np.minimum(
        code.height, np.sort(projections, axis=1)[:, [-_MIN_LIST_SIZE]]
    )
    expected = np.argwhere((projections >= thresholds - 1e-10).reshape(50, -1)).tolist()
    assert sorted(np.column_stack(code.filters(vectors)).tolist()) == expected


def test_collision_rate_is_high_for_similar_pairs_and_low_for_random_pairs():
    rng = np.random.default_rng(5)
    code = ProductCode(64, 400, 0.9, 0.99, 17)
    left = rng.standard_normal((1000, 64))

    def compute_collision_rate(right):
        left_filters, right_filters = (
            set(zip(*code.filters(side))) for side in (left, right)
        )
        return len({row for row, _ in left_filters & right_filters}) / len(left)

    assert compute_collision_rate(rotate_vectors(left, 0.9, rng)) >= 0.975
    assert compute_collision_rate(rotate_vectors(left, 0.95, rng)) >= 0.999
    assert compute_collision_rate(rng.standard_normal(left.shape)) <= 0.005
