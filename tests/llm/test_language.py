"""Tests for language identification, using three synthetic languages built from syllables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hearthstat.llm.subword_model import train
from tests.llm.support import generate_text

SYLLABLES = {
    "aa": "ba do ki lu me no ra si tu ve",
    "bb": "ba de ko lu mi nö ru sch ta we",
    "cc": "eau ou ié qu lle on ai tre ba lu",
}


@pytest.mark.parametrize("n_words", [1, 4])
def test_scores_are_calibrated_for_overlapping_languages(n_words):
    dialects = {
        "x": "ba ba ba do do ki lu me no ra",
        "y": "ba do ki lu me no no ra ra ra",
    }
    train_texts = [
        generate_text(300, seed, syllables)
        for syllables in dialects.values()
        for seed in range(80)
    ]
    model = train(train_texts, ["x"] * 80 + ["y"] * 80, {"x": 1, "y": 1}, 0.01, 17)
    test_texts = [
        generate_text(n_words, seed, syllables)
        for syllables in dialects.values()
        for seed in range(100, 3100)
    ]
    predictions, scores = model.predict(pa.array(test_texts))
    is_correct = predictions == np.repeat([0, 1], 3000)
    for bin_mask in (scores < 0.7, scores >= 0.7):
        assert (
            bin_mask.sum() > 500
            and abs(is_correct[bin_mask].mean() - scores[bin_mask].mean()) < 0.05
        )
