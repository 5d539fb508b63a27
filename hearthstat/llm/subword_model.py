"""A text classifier: averaged embeddings of hashed character n-grams with a linear softmax layer.

The design follows fastText (Joulin, Grave, Bojanowski and Mikolov, EACL 2017).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa

from hearthstat.llm.batches import sizes_to_offsets, concat_ranges
from hearthstat.llm.words import split_words

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 4
_DIMENSIONS = 16

_PASSAGE_WORDS = 24
_PASSAGES_PER_STEP = 48
_STEPS_PER_LABEL = 250
_LEARNING_RATE = 6.0
_HOLDOUT_INTERVAL = 8
_CALIBRATION_PASSAGES = 4000


class Subwords:
    """Hashed character n-grams for a batch of texts, computed once per distinct word.

    Only lowercased letters and combining marks are used; any other character is a word boundary.
    """

    def __init__(self, texts: pa.Array):
        vocabulary, self.words, self.text_bounds = split_words(texts)
        lowercased = [word.lower() for word in vocabulary]
        word_offsets = sizes_to_offsets(
            np.fromiter(map(len, lowercased), np.int64, len(lowercased)) + 1
        )
        padded = " ".join(["", *lowercased]) + " " * _MAX_NGRAM_LENGTH
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        categories = _unicode_major_categories(code_points)
        is_letter = categories == ord("L")
        in_word = is_letter | (categories == ord("M"))
        code_points = np.where(in_word, code_points, np.uint32(ord(" ")))

        n = word_offsets[-1]
        hashes = np.empty((n, _MAX_NGRAM_LENGTH), np.uint32)
        is_valid = np.empty(hashes.shape, bool)
        state = np.zeros(n, np.uint32)
        within_word = in_word[:n] | in_word[1 : n + 1]
        for i in range(_MAX_NGRAM_LENGTH):
            state = (state ^ (state >> 15) ^ code_points[i : i + n]) * np.uint32(
                0x9E3779B1
            )
            if i > 1:
                within_word &= in_word[i - 1 : i - 1 + n]
            hashes[:, i], is_valid[:, i] = state, within_word if i else in_word[:n]
        self.buckets = hashes[is_valid] >> (32 - _BUCKET_BITS)
        self.gram_counts = _segment_sums(
            is_valid.ravel(), _MAX_NGRAM_LENGTH * word_offsets, np.int64
        )
        self.gram_bounds = sizes_to_offsets(self.gram_counts)
        self.has_letter = _segment_sums(is_letter[:n], word_offsets, np.int64) > 0


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier.

    Averaging and the output layer are both linear, so ``bucket_logits`` holds their product: one
    row per label, one column per bucket. Mean logits over n n-grams are multiplied by
    ``sharpness * min(n, longest) ** growth``, which makes their softmax a calibrated probability.
    Callers should reject predictions whose probability is below ``threshold``.
    """

    labels: Sequence[str]
    bucket_logits: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    longest: int = 1
    threshold: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's label index and probability, or -1 and 0 if it has no letters."""
        ngrams = Subwords(texts)
        has_letter = (
            _segment_sums(
                ngrams.has_letter.take(ngrams.words), ngrams.text_bounds, np.int64
            )
            > 0
        )
        probs = np.zeros((len(texts), 1))
        if self.labels:
            probs = self._chances(
                *self._mean_logits(ngrams, ngrams.words, ngrams.text_bounds)
            )
        return (
            np.where(has_letter, probs.argmax(axis=1), -1),
            probs.max(axis=1) * has_letter,
        )

    def _mean_logits(
        self, ngrams: Subwords, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        buckets, words = ngrams.buckets.astype(np.intp), words.astype(np.intp)
        word_logits = (
            _segment_sums(row.take(buckets), ngrams.gram_bounds)
            for row in self.bucket_logits
        )
        sums = np.column_stack(
            [_segment_sums(row.take(words), offsets) for row in word_logits]
        )
        ngram_counts = np.maximum(
            _segment_sums(ngrams.gram_counts.take(words), offsets, np.int64), 1
        )
        return sums / ngram_counts[:, None], ngram_counts

    def _chances(self, logits: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        scale = self.sharpness * np.minimum(ngram_counts, self.longest) ** self.growth
        return _softmax(logits * scale[:, None])

    def calibrated(
        self, passages: _Passages, false_rejection_rate: float
    ) -> SubwordModel:
        """Fit the scaling by maximum likelihood, then the threshold for ``false_rejection_rate``."""
        words, offsets, true_labels = passages.draw(_CALIBRATION_PASSAGES)
        logits, ngram_counts = self._mean_logits(passages.grams, words, offsets)
        median_count = float(np.median(ngram_counts))
        max_count = int(ngram_counts.max())
        # Smooth the targets, as in Platt scaling, so an error-free sample has a finite optimum.
        smoothing = 1 / _CALIBRATION_PASSAGES
        targets = np.eye(len(self.labels))[true_labels] * (
            1 - smoothing
        ) + smoothing / len(self.labels)
        candidates = (
            replace(
                self,
                sharpness=scale / median_count**growth,
                growth=growth,
                longest=max_count,
            )
            for scale, growth in product(
                np.geomspace(0.125, 8, 19), (0, 0.25, 0.5, 0.75)
            )
        )
        best = max(
            candidates,
            key=lambda m: np.sum(targets * np.log(m._chances(logits, ngram_counts))),
        )
        probs = best._chances(logits, ngram_counts)
        correct_probs = probs.max(axis=1)[probs.argmax(axis=1) == true_labels]
        threshold = (
            np.quantile(correct_probs, false_rejection_rate, method="lower")
            if len(correct_probs)
            else 0
        )
        return replace(best, threshold=float(threshold))


def train(
    texts: Sequence[str],
    labels: Sequence[str],
    weights: Mapping[str, float],
    false_rejection_rate: float,
    seed: int,
) -> SubwordModel:
    """Fit a model by stochastic gradient descent on passages sampled at random from the texts.

    Each label is sampled in proportion to its weight. Every eighth text of a label is held out for
    calibration; a label with fewer texts is calibrated on its training data. Texts without letters
    are ignored.
    """
    ngrams = Subwords(pa.array(texts, pa.large_string()))
    text_ids = np.repeat(np.arange(len(texts)), np.diff(ngrams.text_bounds))
    has_letter = ngrams.has_letter.take(ngrams.words)
    words = ngrams.words[has_letter]
    text_ids = text_ids[has_letter]
    label_names, label_ids = np.unique(np.array(labels, object), return_inverse=True)

    trained_labels = []
    train_words = []
    calibration_words = []
    for label in np.unique(label_ids[text_ids]):
        label_mask = label_ids[text_ids] == label
        text_rank = np.unique(text_ids[label_mask], return_inverse=True)[1]
        is_holdout = text_rank % _HOLDOUT_INTERVAL == _HOLDOUT_INTERVAL - 1
        trained_labels.append(label_names[label])
        train_words.append(words[label_mask][~is_holdout])
        calibration_words.append(
            words[label_mask][is_holdout] if is_holdout.any() else train_words[-1]
        )
    if not trained_labels:
        return SubwordModel([], np.zeros((0, 1 << _BUCKET_BITS), np.float32))

    rng = np.random.default_rng(seed)
    label_probs = np.array([weights[name] for name in trained_labels]) / sum(
        map(weights.get, trained_labels)
    )
    model = SubwordModel(
        trained_labels,
        _train_sgd(_Passages(ngrams, train_words, label_probs, rng), rng),
    )
    return model.calibrated(
        _Passages(ngrams, calibration_words, label_probs, rng), false_rejection_rate
    )


class _Passages:
    """Samples short spans of words so that the model also learns to classify short texts."""

    def __init__(
        self,
        ngrams: Subwords,
        words_by_label: list[np.ndarray],
        label_probs: np.ndarray,
        rng: np.random.Generator,
    ):
        self.grams = ngrams
        self.n_labels = len(label_probs)
        self._shares = label_probs
        self._random = rng
        self._words = np.concatenate(words_by_label)
        self._bounds = sizes_to_offsets(
            np.array([len(words) for words in words_by_label])
        )

    def draw(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample ``n`` passages; return their concatenated words, offsets and label indices."""
        labels = self._random.choice(self.n_labels, n, p=self._shares)
        ends = self._bounds[labels + 1]
        starts = self._random.integers(self._bounds[labels], ends)
        sizes = np.minimum(
            (_PASSAGE_WORDS ** self._random.random(n)).astype(int), ends - starts
        )
        return (
            self._words[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes),
            labels,
        )


def _train_sgd(passages: _Passages, rng: np.random.Generator) -> np.ndarray:
    """Train the bucket logits. Embeddings start at zero, so unseen n-grams favor no label."""
    ngrams = passages.grams
    batch_size = _PASSAGES_PER_STEP
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS))
    output_weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, passages.n_labels))
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, _STEPS_PER_LABEL * passages.n_labels
    ):
        words, offsets, true_labels = passages.draw(batch_size)
        sizes = ngrams.gram_counts[words]
        buckets = ngrams.buckets[concat_ranges(ngrams.gram_bounds[words], sizes)]
        active_buckets, column = np.unique(buckets, return_inverse=True)
        ngram_counts = _segment_sums(sizes, offsets, np.int64)
        row = np.repeat(np.arange(batch_size), ngram_counts)
        features = np.bincount(
            row * len(active_buckets) + column,
            1 / ngram_counts[row],
            batch_size * len(active_buckets),
        )
        features = features.reshape(batch_size, len(active_buckets))

        hidden = features @ embeddings[active_buckets]
        error = _softmax(hidden @ output_weights)
        error[np.arange(batch_size), true_labels] -= 1
        embeddings[active_buckets] -= learning_rate * (
            features.T @ (error @ output_weights.T)
        )
        output_weights -= (
            learning_rate / _LEARNING_RATE / batch_size * (hidden.T @ error)
        )
    return np.ascontiguousarray((embeddings @ output_weights).T, np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), -700))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment between ``offsets``, which must span ``values``; empty segments give 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def _unicode_major_categories(code_points: np.ndarray) -> np.ndarray:
    """Return the first letter of each code point's Unicode general category."""
    counts = np.bincount(code_points)
    distinct = np.flatnonzero(counts)
    categories = np.zeros(len(counts), np.uint8)
    categories[distinct] = [
        ord(unicodedata.category(chr(cp))[0]) for cp in distinct.tolist()
    ]
    return categories.take(code_points)
