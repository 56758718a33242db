"""Lossless compression of token ids by adaptive context mixing and range coding.

The model counts ids in contexts of order 2, 1 and 0. Each order-n prediction is interpolated with
the order n - 1 prediction, which gets more weight when the longer context has few repeats
(interpolated absolute discounting; Ney, Essen and Kneser, 1994). Each predictive context has a
frequency table with the interpolated probabilities of its recurring ids. The remaining probability
mass is an escape to the next lower order, and from order 0 to the raw bits of the id.

A block of ids is split into lanes that are coded in lockstep and update one shared model. The model
starts empty in every block and is rebuilt at increasing, then fixed intervals until the lanes end.
The decoder repeats these updates, so no model is stored. The model uses only integer arithmetic, so
decoding is identical across platforms.
"""

from functools import cached_property

import numpy as np

from feedops.llm.batches import gather, lengths_to_offsets, run_starts
from feedops.llm.range_coder import (
    ALL_LANES,
    MAX_BITS,
    LaneSelector,
    RangeDecoder,
    RangeEncoder,
    filter_lanes,
)

_CONTEXT_ORDERS = (0, 1, 2)
_IDS_PER_LANE = 500

# Minimum count, per order, for an id to get an entry in a context's frequency table.
_MIN_COUNTS = (1, 2, 3)

# The steps after which the frequency tables are rebuilt from all ids seen so far.
_EARLY_STEPS = (1, 4, 16, 56, 176)
_REFRESH_INTERVAL = 120
_REFRESH_STEPS = (
    *_EARLY_STEPS[:-1],
    *range(_EARLY_STEPS[-1], _IDS_PER_LANE, _REFRESH_INTERVAL),
)

# Flag in a block's header byte. Blocks written without it were refreshed at the early steps only.
_ADAPTATION_FLAG = 0x80

# Probabilities are multiples of 2^-24, and counts are discounted by three quarters.
_PROBABILITY_BITS = 24
_QUARTERS, _DISCOUNT = 4, 3

# A context's total frequency is more than 2^4 per id, capped at 2^16.
_RESOLUTION_BITS = 4
_SCALE_BITS = 16
_SIZE_MASK = (1 << _SCALE_BITS) - 1

# Hash tables have over 2^2 slots per key (minimum 2^15). Collisions keep the most frequent key.
_SPARE_SLOT_BITS, _MIN_SLOT_BITS = 2, 15
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# The sorted recurring n-grams, their counts, and the counts of their contexts.
NgramCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def compress(ids: np.ndarray) -> bytes:
    """Compress token ids in the range 0 to 2^20 - 1. The number of ids is not stored."""
    if len(ids) == 0:
        return b""
    id_bits = max(int(ids.max()).bit_length(), 1)
    if ids.min() < 0 or id_bits > MAX_BITS:
        raise ValueError(f"token ids must be from 0 to {2**MAX_BITS - 1}")
    num_lanes, num_steps = _compute_lane_layout(len(ids))
    model = _ContextModel(num_lanes, id_bits, _REFRESH_STEPS)
    encoder = RangeEncoder(num_lanes, num_steps * (len(_CONTEXT_ORDERS) + 1))
    ids = np.pad(ids.astype(_id_dtype(id_bits)), (0, num_lanes * num_steps - len(ids)))
    ids = _blocked_transpose(ids.reshape(num_lanes, num_steps))
    for step_ids in ids:
        lanes = ALL_LANES
        symbols = step_ids.astype(np.int64)
        for tables in model.scales:
            lanes = tables.encode(encoder, lanes, model.history[lanes], symbols[lanes])
        encoder.put(lanes, symbols[lanes], 1, id_bits)
        model.learn(symbols)
    return bytes([id_bits | _ADAPTATION_FLAG]) + encoder.finish()


def decompress(data: bytes, num_ids: int) -> np.ndarray:
    """Decompress `num_ids` token ids from the output of `compress`."""
    if num_ids == 0:
        return np.empty(0, np.uint32)
    id_bits, (num_lanes, num_steps) = data[0] & ~_ADAPTATION_FLAG, _compute_lane_layout(
        num_ids
    )
    refresh_steps = _REFRESH_STEPS if data[0] & _ADAPTATION_FLAG else _EARLY_STEPS
    model = _ContextModel(num_lanes, id_bits, refresh_steps)
    decoder = RangeDecoder(data[1:], num_lanes)
    ids = np.empty((num_steps, num_lanes), _id_dtype(id_bits))
    symbols = np.empty(num_lanes, np.int64)
    for step in range(num_steps):
        lanes = ALL_LANES
        for tables in model.scales:
            symbols[lanes], lanes = tables.decode(decoder, lanes, model.history[lanes])
        symbols[lanes] = decoder.locate(lanes, id_bits)
        decoder.consume(lanes, symbols[lanes], 1)
        model.learn(symbols)
        ids[step] = symbols
    return _blocked_transpose(ids).ravel()[:num_ids].astype(np.uint32)


def _compute_lane_layout(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)


def _id_dtype(id_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << id_bits) - 1)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, processing rows in blocks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    block_rows = 32
    for start in range(0, len(matrix), block_rows):
        transposed[:, start : start + block_rows] = matrix[start : start + block_rows].T
    return transposed


class _ContextModel:
    """Tracks each lane's last three ids (packed) and the frequency tables from order 2 down."""

    def __init__(self, num_lanes: int, id_bits: int, refresh_steps: tuple[int, ...]):
        self.history = np.zeros(num_lanes, np.int64)
        self.scales = []
        self._id_bits = id_bits
        self._refreshes = refresh_steps
        self._steps = 0
        self._fresh = []
        self._seen = np.empty(0, np.int64)

    def learn(self, ids: np.ndarray) -> None:
        self.history = (
            _extract_last_ids(self.history, 2, self._id_bits) << self._id_bits
        ) | ids
        self._fresh.append(self.history)
        self._steps += 1
        if self._steps in self._refreshes:
            self._sort_in_fresh()
            self.scales = []
            for order, counts in enumerate(
                _count_ngrams(self._seen, self.history, self._id_bits)
            ):
                backoff = self.scales[0] if order else None
                self.scales.insert(0, _Scales(counts, order, self._id_bits, backoff))

    def _sort_in_fresh(self) -> None:
        """Sort the new histories and merge them in. A stable sort of two sorted runs is a merge."""
        num_sorted = len(self._seen)
        self._fresh, self._seen = [], np.concatenate([self._seen, *self._fresh])
        self._seen[num_sorted:].sort()
        self._seen.sort(stable=True)


class _Scales:
    """Concatenated frequency tables for all contexts of one order, each starting with its escape.

    To reduce memory reads, a context is packed into one integer as (table offset, bits, escape
    size), and an entry as (position, id, size). Sizes are stored minus one, so an empty slot reads
    as an escape-only table, which costs no bits. A hash collision may map a history to the wrong
    context; this costs some bits but still decodes correctly.
    """

    def __init__(
        self,
        ngram_counts: NgramCounts,
        order: int,
        id_bits: int,
        backoff: "_Scales | None",
    ):
        self._order, self._id_bits = order, id_bits
        self._grams, counts, totals = ngram_counts
        contexts = self._grams >> id_bits
        prior = np.full(len(counts), 1 << (_PROBABILITY_BITS - id_bits))
        if backoff is not None:
            suffixes = _extract_last_ids(self._grams, order, id_bits)
            prior = backoff._mixed[backoff._grams.searchsorted(suffixes)]
        discounted = _QUARTERS * counts - _DISCOUNT
        total_mass = _QUARTERS * totals
        backoff_mass = total_mass - _run_totals(discounted, contexts)
        self._mixed = (
            (discounted << _PROBABILITY_BITS) + backoff_mass * prior
        ) // total_mass

        # A table is worth its escape cost if it doubles its ids' total probability or reaches 1/2.
        threshold = np.minimum(
            2 * _run_totals(prior, contexts), 1 << (_PROBABILITY_BITS - 1)
        )
        selected = np.flatnonzero(_run_totals(self._mixed, contexts) >= threshold)
        self._lay_out(self._grams[selected], counts[selected], self._mixed[selected])

    def encode(
        self,
        encoder: RangeEncoder,
        lanes: LaneSelector,
        histories: np.ndarray,
        ids: np.ndarray,
    ) -> np.ndarray:
        """Encode each lane's id, or an escape if it has no table entry. Return the escaped lanes."""
        context = self._contexts.get(
            _extract_last_ids(histories, self._order, self._id_bits)
        )
        offset, bits, escape_size = _unpack(context)
        position, stored_ids, size = _unpack(self._by_id.get(context ^ ids))
        start = position - offset
        escaped = ((stored_ids ^ ids) | (start >> bits) != 0) | (start == 0)
        hit_mask = escaped - 1
        encoder.put(
            lanes,
            start & hit_mask,
            escape_size + ((size - escape_size) & hit_mask),
            bits,
        )
        return filter_lanes(lanes, escaped)

    def decode(
        self, decoder: RangeDecoder, lanes: LaneSelector, histories: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's next id and the escaped lanes, whose ids are undefined."""
        context = self._contexts.get(
            _extract_last_ids(histories, self._order, self._id_bits)
        )
        offset, bits, escape_size = _unpack(context)
        cum_freq = decoder.locate(lanes, bits)
        (entry_idx, entries), escaped = self._by_place, cum_freq < escape_size
        # Escaped lanes all read position 0, which avoids cache misses.
        hit_mask = escaped - 1
        position, ids, size = _unpack(
            gather(entries, gather(entry_idx, (offset + cum_freq) & hit_mask))
        )
        decoder.consume(
            lanes,
            (position - offset) & hit_mask,
            escape_size + ((size - escape_size) & hit_mask),
        )
        return ids, filter_lanes(lanes, escaped)

    def _lay_out(
        self, ngrams: np.ndarray, counts: np.ndarray, probs: np.ndarray
    ) -> None:
        starts = run_starts(ngrams >> self._id_bits)
        ids = _extract_last_ids(ngrams, 1, self._id_bits)
        lengths = np.diff(starts, append=len(ngrams))
        bits = np.minimum(np.frexp(lengths)[1] + _RESOLUTION_BITS, _SCALE_BITS).astype(
            np.int64
        )
        sizes = (probs * np.repeat((1 << bits) - 1, lengths)) >> _PROBABILITY_BITS
        escape_sizes = (1 << bits) - np.add.reduceat(sizes, starts)
        offsets = lengths_to_offsets(1 << bits) + 1
        positions = (
            lengths_to_offsets(sizes)[:-1]
            + np.repeat(escape_sizes.cumsum(), lengths)
            + 1
        )

        contexts = _pack(offsets[:-1], bits, escape_sizes)
        totals = np.add.reduceat(counts, starts)
        self._contexts = _Slots(ngrams[starts] >> self._id_bits, totals, contexts)
        nonzero = np.flatnonzero(sizes)
        self._keys, self._counts = (np.repeat(contexts, lengths) ^ ids)[
            nonzero
        ], counts[nonzero]
        self._parts, self._end = _pack(positions, ids, sizes)[nonzero], offsets[-1]

    @cached_property
    def _by_id(self) -> "_Slots":
        return _Slots(self._keys, self._counts, self._parts)

    @cached_property
    def _by_place(self) -> tuple[np.ndarray, np.ndarray]:
        """The index of the last entry starting at or before each position, and the entries."""
        run_lengths = np.diff(_unpack(self._parts)[0], prepend=0, append=self._end)
        entry_idx = np.arange(
            len(run_lengths), dtype=np.min_scalar_type(len(run_lengths))
        )
        return np.repeat(entry_idx, run_lengths), np.append(0, self._parts)


class _Slots:
    """A hash table without probing or key checks. Lookups return the slot's value, or 0 if empty."""

    def __init__(self, keys: np.ndarray, frequencies: np.ndarray, values: np.ndarray):
        self._bits = max(len(keys).bit_length() + _SPARE_SLOT_BITS, _MIN_SLOT_BITS)
        self._values, slots = np.zeros(1 << self._bits, np.int64), self._slot(keys)
        priorities = frequencies * len(keys) + np.arange(len(keys))
        np.maximum.at(self._values, slots, priorities)
        owns_slot = self._values[slots] == priorities
        self._values[slots[owns_slot]] = values[owns_slot]

    def get(self, keys: np.ndarray) -> np.ndarray:
        return gather(self._values, self._slot(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _HASH_MULTIPLIER) >> (64 - self._bits)).view(
            np.int64
        )


def _pack(position: np.ndarray, payload: np.ndarray, size: np.ndarray) -> np.ndarray:
    return (((position << MAX_BITS) | payload) << _SCALE_BITS) | (size - 1)


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    high_bits = packed >> _SCALE_BITS
    return (
        high_bits >> MAX_BITS,
        high_bits & ((1 << MAX_BITS) - 1),
        (packed & _SIZE_MASK) + 1,
    )


def _run_totals(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of `values` over its run of equal keys."""
    starts = run_starts(keys)
    return np.repeat(np.add.reduceat(values, starts), np.diff(starts, append=len(keys)))


def _extract_last_ids(histories: np.ndarray, num_ids: int, id_bits: int) -> np.ndarray:
    return histories & ((1 << (num_ids * id_bits)) - 1)


def _count_ngrams(
    histories: np.ndarray, latest: np.ndarray, id_bits: int
) -> list[NgramCounts]:
    """Count n-grams for each order from 0 up, given all sorted `histories` and the `latest` ones.

    The contexts of one order are the n-grams of the order below, lagged by one step: they include a
    zero for each lane's start and exclude the latest. Lower orders therefore need no separate sort.
    """
    # In a run of equal n-grams, all but the last `lag` match the one `lag` positions ahead.
    lag = _MIN_COUNTS[-1] - 1
    ngrams, counts = _run_length_encode(
        histories[lag:].compress(histories[lag:] == histories[:-lag])
    )
    contexts, totals = _run_length_encode(histories >> id_bits)
    by_order = [
        (ngrams, counts + lag, totals[contexts.searchsorted(ngrams >> id_bits)])
    ]
    for order in reversed(_CONTEXT_ORDERS[:-1]):
        totals[0] -= len(latest)
        ngrams, counts = _merge_counts(
            _extract_last_ids(latest, order + 1, id_bits), contexts, totals
        )
        contexts = ngrams >> id_bits
        starts = run_starts(contexts)
        frequent = np.flatnonzero(counts >= _MIN_COUNTS[order])
        contexts = contexts[starts]
        totals = np.add.reduceat(counts, starts)
        ngrams = ngrams[frequent]
        by_order.insert(
            0,
            (
                ngrams,
                counts[frequent],
                totals[contexts.searchsorted(ngrams >> id_bits)],
            ),
        )
    return by_order


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    starts = run_starts(values)
    return gather(values, starts), np.diff(starts, append=len(values))


def _merge_counts(
    incoming: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a small batch of `incoming` values into sorted distinct `values` and their `counts`."""
    incoming, incoming_counts = np.unique(incoming, return_counts=True)
    positions = values.searchsorted(incoming)
    is_new = gather(values, positions) != incoming
    values = np.insert(values, positions[is_new], incoming[is_new])
    counts = np.insert(counts, positions[is_new], 0)
    counts[positions + is_new.cumsum() - is_new] += incoming_counts
    return values, counts
