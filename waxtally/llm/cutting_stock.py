"""Solve the cutting-stock problem for a size histogram using column generation (Gilmore and Gomory, 1961).

Runtime depends only on the number of distinct sizes, not on the number of pieces of each size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Column generation stops once the solution is provably within this relative gap of the LP optimum.
OPTIMALITY_GAP = 1e-3
PIVOTS_PER_SIZE = 20


class CuttingPattern(NamedTuple):
    """The piece counts by size for one bin, and the number of bins that use this pattern."""

    pieces: dict[int, int]
    bins: int


def plan_patterns(demand: dict[int, int], capacity: int) -> list[CuttingPattern]:
    """Return patterns that pack exactly `demand[size]` pieces of each size into few bins of the given capacity.

    The LP solution is rounded down, leaving a residual demand of less than one bin per size to pack greedily.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sizes])
    columns, bin_counts = solve_lp_relaxation(sizes, remaining, capacity)
    plan = []

    def apply_pattern(column: np.ndarray, max_bins: float) -> None:
        used = column > 0
        if bins := int(min(max_bins, (remaining[used] // column[used]).min())):
            remaining[used] -= bins * column[used]
            plan.append(
                CuttingPattern(
                    dict(zip(sizes[used].tolist(), column[used].tolist(), strict=True)),
                    bins,
                )
            )

    for column, bin_count in zip(columns, bin_counts, strict=True):
        apply_pattern(column, bin_count + 1e-3)
    while remaining.any():
        apply_pattern(_pack_fullest_bin(sizes, remaining, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the basis patterns (one per size, as rows of piece counts) and their fractional bin counts.

    Uses the revised simplex method, starting from single-size patterns. The pricing subproblem is a knapsack over the
    dual prices: its highest-value pattern enters the basis as long as that value exceeds the cost of one bin.
    """
    columns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly upward to break ties in the ratio test and prevent cycling.
    bin_counts = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(1e-6, 2e-6, len(sizes))
    )
    lower_bound = demand @ (sizes / capacity)
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        column, pattern_value = solve_knapsack(sizes, basis_inverse.sum(0), capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / pattern_value)
        if bin_counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        direction = basis_inverse[:, column > 0] @ column[column > 0]
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > 1e-9,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        nonzero = np.abs(direction) > 1e-12
        basis_inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
        bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
        columns[leaving], basis_inverse[leaving], bin_counts[leaving] = (
            column,
            pivot_row,
            ratios[leaving],
        )
    return columns, bin_counts


def solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Solve the unbounded knapsack problem, returning the optimal piece count per size and the total value."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    reversed_prices = price_by_size[:0:-1].copy()
    best_value = np.zeros(capacity + 1)
    predecessor = [0] * (capacity + 1)
    for subcapacity in range(1, capacity + 1):
        candidates = best_value[:subcapacity] + reversed_prices[-subcapacity:]
        predecessor[subcapacity] = candidates.argmax()
        best_value[subcapacity] = candidates[predecessor[subcapacity]]

    counts = np.zeros(capacity + 1, int)
    subcapacity = capacity
    while subcapacity:
        counts[subcapacity - predecessor[subcapacity]] += (
            price_by_size[subcapacity - predecessor[subcapacity]] > 0
        )
        subcapacity = predecessor[subcapacity]
    return counts[sizes], best_value[capacity]


def _pack_fullest_bin(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Pack the largest remaining piece, then fill its bin by solving subset sum, preferring larger pieces."""

    def iter_candidates() -> Iterator[int]:
        for size_idx in np.flatnonzero(remaining)[::-1].tolist():
            yield from [size_idx] * min(
                remaining[size_idx] - column[size_idx], free_capacity // sizes[size_idx]
            )

    column = np.zeros(len(sizes), int)
    column[np.flatnonzero(remaining)[-1]] = 1
    free_capacity = capacity - int(sizes @ column)
    # Bit n of `subset_sums` is set if a subset of the pieces considered so far sums to n.
    subset_sums, history = 1, []
    for size_idx in iter_candidates():
        history.append((size_idx, subset_sums))
        subset_sums |= (subset_sums << int(sizes[size_idx])) & (
            (2 << free_capacity) - 1
        )
        if subset_sums >> free_capacity:
            break
    total = subset_sums.bit_length() - 1
    for size_idx, previous_sums in reversed(history):
        if not previous_sums >> total & 1:
            column[size_idx] += 1
            total -= int(sizes[size_idx])
    return column
