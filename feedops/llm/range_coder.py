"""Arithmetic coding with parallel range coders, vectorized with NumPy.

Each lane is a range coder with a 52-bit interval that emits 32-bit words. A symbol occupies
`[start, start + size)` out of a total frequency of `2 ** bits`, where `bits` is at most `MAX_BITS`.
Each call encodes or decodes one symbol per selected lane.
"""

import numpy as np

MAX_BITS = 20

# An array of lane indices, or a slice selecting all lanes.
LaneSelector = np.ndarray | slice
ALL_LANES = slice(None)

_WORD_BITS = 32
_MIN_RANGE = 1 << MAX_BITS
_FULL_RANGE = _MIN_RANGE << _WORD_BITS


def filter_lanes(lanes: LaneSelector, mask: np.ndarray) -> np.ndarray:
    return mask.nonzero()[0] if isinstance(lanes, slice) else lanes.compress(mask)


class RangeEncoder:
    """Encodes up to `max_symbols` symbols in each of `num_lanes` lanes."""

    def __init__(self, num_lanes: int, max_symbols: int):
        self._low = np.zeros(num_lanes, np.int64)
        self._range = np.full(num_lanes, _FULL_RANGE)
        # Word w of lane l is stored at index w * num_lanes + l.
        self._words = np.zeros(
            (max_symbols * (MAX_BITS + 1) // _WORD_BITS + 2) * num_lanes, np.int64
        )
        self._next_word = np.arange(num_lanes)

    def put(
        self,
        lanes: LaneSelector,
        start: np.ndarray,
        size: np.ndarray | int,
        bits: np.ndarray | int,
    ) -> None:
        unit = self._range[lanes] >> bits
        self._low[lanes] += start * unit
        self._range[lanes] = new_range = size * unit
        self._emit(filter_lanes(lanes, new_range <= _MIN_RANGE))

    def finish(self) -> bytes:
        """Flush the encoder and return the per-lane word counts followed by each lane's words."""
        num_lanes = len(self._low)
        # One more word identifies a point in the final interval; the decoder pads it with zeros.
        self._low += _MIN_RANGE - 1
        self._emit(np.arange(num_lanes))
        lengths = self._next_word // num_lanes
        words = self._words.reshape(-1, num_lanes)[: lengths.max()]
        for i in range(len(words) - 1, 0, -1):
            words[i - 1] += words[i] >> _WORD_BITS
        is_used = np.arange(len(words)) < lengths[:, None]
        return (
            lengths.astype("<u2").tobytes() + words.astype("<u4").T[is_used].tobytes()
        )

    def _emit(self, lanes: np.ndarray) -> None:
        """Emit the high bits and renormalize. Carries are held in a 33rd bit until `finish`."""
        low = self._low[lanes]
        word_idx = self._next_word[lanes]
        self._words[word_idx] = low >> MAX_BITS
        self._low[lanes] = (low & (_MIN_RANGE - 1)) << _WORD_BITS
        self._range[lanes] <<= _WORD_BITS
        self._next_word[lanes] = word_idx + len(self._low)


class RangeDecoder:
    """Decodes in two steps: `locate` a symbol's cumulative frequency, then `consume` its range."""

    def __init__(self, data: bytes, num_lanes: int):
        lengths = np.frombuffer(data, "<u2", num_lanes)
        words = np.zeros((int(lengths.max()) + 2, num_lanes), np.uint32)
        is_used = np.arange(len(words)) < lengths[:, None]
        words.T[is_used] = np.frombuffer(data, "<u4", offset=lengths.nbytes)
        # The first 52 bits end inside the second word, so every refill straddles two words.
        high_bits = words >> (_WORD_BITS - MAX_BITS)
        self._offset = (words[0].astype(np.int64) << MAX_BITS) | high_bits[1]
        self._refills = ((words[1:-1] << MAX_BITS) | high_bits[2:]).ravel()
        self._next_refill = np.arange(num_lanes)
        self._range = np.full(num_lanes, _FULL_RANGE)
        self._unit = None

    def locate(self, lanes: LaneSelector, bits: np.ndarray | int) -> np.ndarray:
        self._unit = self._range[lanes] >> bits
        # Below 2^52 this equals integer division, and is several times faster.
        return (self._offset[lanes].astype(float) / self._unit.astype(float)).astype(
            np.int64
        )

    def consume(
        self, lanes: LaneSelector, start: np.ndarray, size: np.ndarray | int
    ) -> None:
        self._offset[lanes] -= start * self._unit
        self._range[lanes] = new_range = size * self._unit
        to_refill = filter_lanes(lanes, new_range <= _MIN_RANGE)
        word_idx = self._next_refill[to_refill]
        self._offset[to_refill] = (
            self._offset[to_refill] << _WORD_BITS
        ) | self._refills[word_idx]
        self._range[to_refill] <<= _WORD_BITS
        self._next_refill[to_refill] = word_idx + len(self._range)
