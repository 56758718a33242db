"""Squared Euclidean distances between the rows of two matrices, for use inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Relative tolerance for rounding errors in distances computed from dot products.
ROUNDING_TOLERANCE = 1e-10

# Upper bounds on distance and underflow error, respectively, in `DistancePrefilter`'s scaled units.
_LARGE_DISTANCE = 1e30
_EPSILON = 1e-30

# Block sizes are chosen to fit the CPU cache.
_BLOCK_PROBES = 256
_BLOCK_POINTS = 512
_BLOCK_PAIRS = 1_024
_FIRST_BLOCK_POINTS = 16

_LANES_PER_HIT = 3


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matrix product, to within `ROUNDING_TOLERANCE`."""
    return squared_norms(left)[:, None] + (squared_norms(right) - 2 * left @ right.T)


class DistancePrefilter:
    """Prunes most pairs of `probes` (query vectors) and `points` with a float32 matrix product.

    The product is biased down by more than its rounding error, so it is a lower bound on the true
    distance and causes no false negatives. Only the few remaining candidates need exact distances.
    """

    def __init__(self, probes: np.ndarray, points: np.ndarray):
        self._probes, self._points = probes, points
        origin = np.median(points, axis=0)
        probes, points = probes - origin, points - origin
        self._scale = max(np.abs(probes).max(), np.abs(points).max()) or 1.0
        probes = probes / self._scale
        points = points / self._scale

        # Bound on the product's rounding error, relative to the sum of the two squared norms.
        self._error = 2 * (probes.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self._probe_lengths = squared_norms(probes)
        left = [probes, (1 - self._error) * self._probe_lengths, np.ones(len(probes))]
        right = [
            -2 * points,
            np.ones(len(points)),
            (1 - self._error) * squared_norms(points),
        ]
        self._left = np.column_stack(left).astype(np.float32)
        self._right = np.column_stack(right).astype(np.float32)

    def shortlists(
        self,
        squared_radius: np.ndarray | float,
        k: np.ndarray | None = None,
        pair_filter: PairPredicate | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe and point indices of pairs that may be in range, per chunk of probes.

        `pair_filter` selects pairs by these indices. If `k` is given (at most the number of
        points), pairs that cannot be among a probe's `k` nearest neighbors are also pruned.
        """
        limits = np.full(
            len(self._probes),
            np.minimum(squared_radius / self._scale**2, _LARGE_DISTANCE),
        )
        for start in range(0, len(self._probes), _BLOCK_PROBES):
            chunk = slice(start, start + _BLOCK_PROBES)
            yield self._shortlist(
                chunk, limits[chunk], None if k is None else k[chunk], pair_filter
            )

    def exact(self, probe_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
        """Compute squared distances for the given pairs, summing in index order to match Spark."""
        distances = np.empty(len(probe_idx))
        for start in range(0, len(probe_idx), _BLOCK_PAIRS):
            block = slice(start, start + _BLOCK_PAIRS)
            squares = np.square(
                self._probes[probe_idx[block]] - self._points[point_idx[block]]
            )
            distances[block] = squares.cumsum(axis=1)[:, -1]
        return distances

    def _shortlist(
        self,
        chunk: slice,
        limits: np.ndarray,
        k: np.ndarray | None,
        pair_filter: PairPredicate | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan the points in blocks for candidates, tightening the per-probe distance `limits`.

        Points are assigned round-robin to a few lanes (buckets). The `k`-th smallest lane minimum
        covers at least `k` points and is much cheaper to track than the `k`-th smallest bound.
        """
        num_lanes = (
            0 if k is None else min(_LANES_PER_HIT * int(k.max()), len(self._points))
        )
        lane_minima = np.full((len(limits), num_lanes), _LARGE_DISTANCE, np.float32)
        candidates = []
        for block in _iter_growing_blocks(len(self._points)):
            bounds = self._left[chunk] @ self._right[block].T
            flat_idx = np.flatnonzero(bounds <= np.float32(limits + _EPSILON)[:, None])
            probe_idx, block_offsets = np.divmod(flat_idx, bounds.shape[1])
            if pair_filter:
                is_allowed = pair_filter(
                    probe_idx + chunk.start, block_offsets + block.start
                )
                probe_idx = probe_idx[is_allowed]
                block_offsets = block_offsets[is_allowed]
            point_idx = block_offsets + block.start
            pair_bounds = bounds[probe_idx, block_offsets]
            candidates.append((probe_idx, point_idx, pair_bounds))
            if num_lanes:
                np.minimum.at(
                    lane_minima.ravel(),
                    probe_idx * num_lanes + point_idx % num_lanes,
                    pair_bounds,
                )
                kth_bound = np.sort(lane_minima, axis=1)[np.arange(len(k)), k - 1]
                limits = np.minimum(limits, self._greatest_distance(chunk, kth_bound))

        probe_idx, point_idx, pair_bounds = map(np.concatenate, zip(*candidates))
        in_range = pair_bounds <= limits[probe_idx] + _EPSILON
        return probe_idx[in_range] + chunk.start, point_idx[in_range]

    def _greatest_distance(self, chunk: slice, bound: np.ndarray) -> np.ndarray:
        """Convert a lower bound to an upper bound, using the probe's norm to bound the point's."""
        return (bound + 6 * self._error * self._probe_lengths[chunk]) / (
            1 - 4 * self._error
        )


def _iter_growing_blocks(size: int) -> Iterator[slice]:
    """Yield consecutive slices that start small, since early distance limits prune few pairs."""
    start = 0
    while start < size:
        end = start + min(max(start, _FIRST_BLOCK_POINTS), _BLOCK_POINTS)
        yield slice(start, end)
        start = end
