"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a weighted mixture of three predictions: the id frequencies seen
so far (order 0), the id that usually follows the previous one (order 1), and the id that usually
follows the previous two (order 2). Every block starts with an empty model.

To vectorize with NumPy, a block is split into *lanes* of consecutive ids. Each lane has its own
64-bit range coder; all lanes advance one id per step and update one shared model. The model uses
only integer arithmetic, so a block decodes identically on every machine.

Block layout (little-endian): the header below, the CRC-32 of everything else in the block, the
zlib-compressed deltas between its distinct ids, each lane's word count (16 bits each), and the
lanes' 32-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from hearthstat.llm.batches import sizes_to_offsets

# Magic, number of ids, CRC-32 of the ids, size in bytes of the compressed alphabet.
_HEADER_FORMAT = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"HRC1"

_IDS_PER_LANE = 512
_WEIGHT_BITS = 8
_CONFIDENCE_BITS = 3
_CONFIDENCE_LEVELS = 1 << _CONFIDENCE_BITS
_ORDER2_BITS = 17
_MAX_STEPS_PER_REFRESH = 32
MAX_ID = (1 << 20) - 1

_WORD_BITS = np.uint64(32)
_MIN_WIDTH = np.uint64(1 << 32)
_FULL_WIDTH = np.uint64((1 << 64) - 1)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress one or more ids between 0 and ``MAX_ID``."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"A block holds one or more ids between 0 and {MAX_ID}.")
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used)
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1).take(ids)
    words, word_counts = _encode_lanes(
        symbols.reshape(n_lanes, n_steps).T.copy(), len(alphabet)
    )

    deltas = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4").tobytes())
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), zlib.crc32(ids.astype("<u4")), len(deltas)
    )
    body = deltas + word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return header + _checksum(header, body) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into its ids. Raises ``ValueError`` if the block is corrupt."""
    header = block[:_HEADER_BYTES]
    body = block[_HEADER_BYTES + 4 :]
    if not block.startswith(_MAGIC) or not block.startswith(
        _checksum(header, body), len(header)
    ):
        raise ValueError(
            "A block of token ids is damaged: its bytes fail their checksum."
        )
    _, n_ids, ids_crc, delta_bytes = struct.unpack(_HEADER_FORMAT, header)
    alphabet = np.cumsum(
        np.frombuffer(zlib.decompress(body[:delta_bytes]), "<u4")
    ).astype("<u4")
    n_lanes, n_steps = _lane_shape(n_ids)
    word_counts = np.frombuffer(body, "<u2", n_lanes, delta_bytes)
    words = np.frombuffer(body[delta_bytes + word_counts.nbytes :], "<u4")

    symbols = _decode_lanes(words, word_counts, n_steps, len(alphabet))
    ids = alphabet.take(symbols.T.ravel()[:n_ids])
    if zlib.crc32(ids) != ids_crc:
        raise ValueError(
            "A block of token ids is damaged: the decoded ids fail their checksum."
        )
    return ids


def _checksum(header: bytes, body: bytes) -> bytes:
    return struct.pack("<I", zlib.crc32(body, zlib.crc32(header)))


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _encode_lanes(symbols: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode a (step, lane) array of symbols; return all words and the word count per lane."""
    n_lanes = symbols.shape[1]
    model = _MixtureModel(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, _FULL_WIDTH)
    lanes, lows = [], []
    for symbol in symbols:
        model.predict()
        start, size = model.accept(symbol)
        width >>= model.total_bits
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _MIN_WIDTH)
        lanes.append(renorm_lanes)
        lows.append(low.take(renorm_lanes))
        low[renorm_lanes] = lows[-1] << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    lane_ids = np.concatenate([*lanes, *[np.arange(n_lanes)] * 2])
    lane_order = np.argsort(lane_ids.astype(np.min_scalar_type(n_lanes)), kind="stable")
    emitted = np.concatenate([*lows, low, low << _WORD_BITS]).take(lane_order)

    # If the lower bound overflowed since the previous word, propagate a carry into that word.
    words = emitted >> _WORD_BITS
    carries = np.flatnonzero(emitted[1:] < emitted[:-1] << _WORD_BITS)
    while len(carries):
        words[carries] = (words[carries] + 1) % _MIN_WIDTH
        carries = carries[words[carries] == 0] - 1
    return words, np.bincount(lane_ids)


def _decode_lanes(
    words: np.ndarray, word_counts: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    n_lanes = len(word_counts)
    model = _MixtureModel(n_symbols, n_lanes)
    position = sizes_to_offsets(word_counts)[:-1] + 1
    code = words[position - 1].astype(np.uint64) << _WORD_BITS | words[position]
    width = np.full(n_lanes, _FULL_WIDTH)
    symbols = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        model.predict()
        width >>= model.total_bits
        symbols[step] = symbol = model.symbol_at((code // width).astype(np.int32))
        start, size = model.accept(symbol)
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < _MIN_WIDTH)
        position[renorm_lanes] = next_position = position.take(renorm_lanes) + 1
        code[renorm_lanes] = code.take(renorm_lanes) << _WORD_BITS | words.take(
            next_position
        )
        width[renorm_lanes] <<= _WORD_BITS
    return symbols


class _SuccessorPredictor:
    """Stores one predicted next symbol and a confidence counter per context.

    A hit increments the counter and a miss decrements it; a miss at zero replaces the prediction.
    """

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        self._entry = self._table.take(self._contexts)
        self.guess = self._entry >> _CONFIDENCE_BITS
        self.confidence = self._entry.astype(np.uint8) & (_CONFIDENCE_LEVELS - 1)

    def learn(self, symbol: np.ndarray, hit: np.ndarray) -> None:
        increment = hit & (self.confidence < _CONFIDENCE_LEVELS - 1)
        keep = hit | (self.confidence > 0)
        updated = self._entry + (increment.view(np.int8) - (~hit).view(np.int8))
        replacement = symbol << _CONFIDENCE_BITS
        self._table[self._contexts] = replacement + (updated - replacement) * keep


class _MixtureModel:
    """The mixture distribution of each lane's next symbol, as intervals below ``2**total_bits``.

    The weights depend on the mixer context (``_situation``): the confidence of both predictions
    and whether they agree. Each prediction is weighted by its hit rate in that context.
    Frequencies and weights are recomputed every few steps rather than after every step.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._frequency_bits = max(16, (n_symbols - 1).bit_length() + 2)
        self.total_bits = np.uint64(self._frequency_bits + _WEIGHT_BITS)
        self._order1 = _SuccessorPredictor(n_symbols)
        self._order2 = _SuccessorPredictor(1 << _ORDER2_BITS)
        self._last = self._second_last = np.zeros(n_lanes, np.uint32)
        self._counts = np.ones(n_symbols, np.int64)
        # Counts per mixer context: both predictions missed, only order 1 hit, order 2 hit.
        self._outcomes = np.tile([4, 1, 1], (2 * _CONFIDENCE_LEVELS**2, 1)).astype(
            np.int64
        )
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Compute each lane's distribution from its last two symbols."""
        order1, order2 = self._order1, self._order2
        order1.look_up(self._last)
        pair_hash = (
            self._second_last * np.uint32(0x2F0B4C47) + self._last
        ) * np.uint32(0x9E3779B1)
        order2.look_up(pair_hash >> (32 - _ORDER2_BITS))
        confidences = order1.confidence * _CONFIDENCE_LEVELS + order2.confidence
        self._situation = 2 * confidences + (order1.guess == order2.guess).view(
            np.uint8
        )
        index = self._situation.astype(np.intp)
        self._mass1, self._mass2 = self._masses[0].take(index), self._masses[1].take(
            index
        )
        self._scale = (1 << _WEIGHT_BITS) - (
            (self._mass1 + self._mass2) >> self._frequency_bits
        )

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``point``. Predicted mass comes first in it."""
        guess1 = self._order1.guess
        guess2 = self._order2.guess
        start1 = self._scale * self._below.take(guess1) + self._mass2 * (
            guess2 < guess1
        )
        start2 = self._scale * self._below.take(guess2) + self._mass1 * (
            guess1 <= guess2
        )
        offset1 = np.minimum(np.maximum(point, start1) - start1, self._mass1)
        offset2 = np.minimum(np.maximum(point, start2) - start2, self._mass2)
        return self._owner.take((point - offset1 - offset2) // self._scale).astype(
            np.int32
        )

    def accept(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's symbol; return its pre-update interval start and size."""
        guess1 = self._order1.guess
        guess2 = self._order2.guess
        hit1 = guess1 == symbol
        hit2 = guess2 == symbol
        index = symbol.astype(np.intp)
        start = self._scale * self._below.take(index)
        start += self._mass1 * (guess1 < symbol) + self._mass2 * (guess2 < symbol)
        size = (
            self._scale * self._frequency.take(index)
            + self._mass1 * hit1
            + self._mass2 * hit2
        )

        self._order1.learn(symbol, hit1)
        self._order2.learn(symbol, hit2)
        self._second_last, self._last = self._last, symbol.view(np.uint32)
        outcome = (hit1 | hit2).view(np.uint8) + hit2.view(np.uint8)
        np.add.at(self._counts, index, 1)
        outcome_index = 3 * self._situation.astype(np.uint16) + outcome
        self._outcomes += np.bincount(
            outcome_index, minlength=self._outcomes.size
        ).reshape(-1, 3)
        self._steps += 1
        if self._steps >= self._next_refresh:
            self._refresh()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _refresh(self) -> None:
        self._next_refresh = self._steps + min(self._steps // 3, _MAX_STEPS_PER_REFRESH)
        total = 1 << self._frequency_bits
        n_symbols = len(self._counts)
        frequency = 1 + self._counts * (total - n_symbols) // self._counts.sum()
        frequency[frequency.argmax()] += total - frequency.sum()
        self._frequency = frequency.astype(np.int32)
        self._below = sizes_to_offsets(frequency).astype(np.int32)
        self._owner = np.arange(n_symbols, dtype=np.min_scalar_type(n_symbols)).repeat(
            frequency
        )

        weights = (
            self._outcomes.T[1:]
            * ((1 << _WEIGHT_BITS) - 1)
            // self._outcomes.sum(axis=1)
        )
        self._masses = np.ascontiguousarray(weights * total, np.int32)
