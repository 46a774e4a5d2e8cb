"""Exact nearest neighbour search over a codebook using LAESA (Micó, Oncina and Vidal, 1994).

For any pivot p, the distance from a point x to an entry e is at least |d(x, p) - d(e, p)|. Entries are evaluated in
order of their tightest lower bound, and the search stops once the next bound exceeds the best distance found. Bounds
are floating-point numbers and are used only for pruning; distances are compared as integers.
"""

from typing import NamedTuple

import numpy as np

# Number of points searched per batch, small enough for their bounds to stay in the CPU cache.
BATCH_SIZE = 256
MAX_STEP_WIDTH = 32
# Bounds are relaxed by this fraction of the largest pivot distance, which far exceeds any rounding error.
TOLERANCE = 2.0**-20


class NearestResult(NamedTuple):
    """Each point's nearest `entry`, its `squared` distance, and the number of distances `evaluated` to find it."""

    entry: np.ndarray
    squared: np.ndarray
    evaluated: np.ndarray


def choose_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the point farthest from `points[0]`."""
    min_sq_dists = _squared_norms(points - points[0])
    pivot_indices = []
    for _ in range(num_pivots):
        pivot_indices.append(min_sq_dists.argmax())
        sq_dists = _squared_norms(points - points[pivot_indices[-1]])
        min_sq_dists = (
            np.minimum(min_sq_dists, sq_dists) if len(pivot_indices) > 1 else sq_dists
        )
    return points[pivot_indices]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot."""
    return np.sqrt(
        np.stack([_squared_norms(points - pivot) for pivot in pivots], axis=1)
    ).astype(np.float32)


def nearest_entries(
    points: np.ndarray,
    to_pivots: np.ndarray,
    entries: np.ndarray,
    entries_to_pivots: np.ndarray,
) -> NearestResult:
    """Find the nearest integer entry for each integer point. `points` must be non-empty; ties go to the lower index."""
    if (
        4 * int(max(np.abs(points).max(), np.abs(entries).max())) ** 2 * points.shape[1]
        < 2**31
    ):
        points, entries = points.astype(np.int32), entries.astype(np.int32)
    batches = (
        slice(start, start + BATCH_SIZE) for start in range(0, len(points), BATCH_SIZE)
    )
    results = [
        _search_batch(points[batch], to_pivots[batch], entries, entries_to_pivots)
        for batch in batches
    ]
    return NearestResult(*map(np.concatenate, zip(*results, strict=True)))


def _search_batch(
    points: np.ndarray,
    to_pivots: np.ndarray,
    entries: np.ndarray,
    entries_to_pivots: np.ndarray,
) -> NearestResult:
    """Search one batch of points, evaluating candidate entries in vectorised steps that double in width."""
    bounds, diffs = np.zeros((2, len(points), len(entries)), np.float32)
    for point_dists, entry_dists in zip(
        to_pivots.T, np.ascontiguousarray(entries_to_pivots.T), strict=True
    ):
        np.subtract(point_dists[:, None], entry_dists, out=diffs)
        np.maximum(bounds, np.abs(diffs, out=diffs), out=bounds)
    order = bounds.argsort(axis=1)
    abs_tolerance = TOLERANCE * float(max(to_pivots.max(), entries_to_pivots.max()))

    best = NearestResult(
        *(np.full(len(points), initial) for initial in (0, np.iinfo(np.int64).max, 0))
    )
    num_evaluated, active = 0, np.arange(len(points))
    while num_evaluated < len(entries):
        active = active[
            bounds[active, order[active, num_evaluated]]
            <= np.sqrt(best.squared[active]) + abs_tolerance
        ]
        if not len(active):
            break
        candidates = order[
            active,
            num_evaluated : num_evaluated + min(num_evaluated + 1, MAX_STEP_WIDTH),
        ].T
        offsets = entries.take(candidates, axis=0)
        offsets -= points[active]
        sq_dists = np.vstack([best.squared[active], _squared_norms(offsets)])
        best.squared[active] = min_sq_dists = sq_dists.min(axis=0)
        best.entry[active] = np.where(
            sq_dists == min_sq_dists,
            np.vstack([best.entry[active], candidates]),
            len(entries),
        ).min(axis=0)
        best.evaluated[active] = num_evaluated = num_evaluated + len(candidates)
    return best


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
