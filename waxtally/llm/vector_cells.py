"""Voronoi cells around k-means centroids, which determine where a vector is indexed and which shards a query probes."""

from typing import NamedTuple

import numpy as np

KMEANS_ITERATIONS = 8
# Number of queries, and of nearest neighbours per query, used to calibrate the probe count.
TRIAL_QUERIES, TRIAL_NEIGHBOURS = 512, 10
# Maximum number of entries in a distance matrix.
BLOCK_ENTRIES = 1 << 20


class Cells(NamedTuple):
    """The cell `centroids`, and the number of nearest cells expected to contain a query's neighbours (`probes`)."""

    centroids: np.ndarray
    probes: int


def fit_cells(sample: np.ndarray, num_cells: int, recall: float) -> Cells:
    """Run k-means on the distinct points and estimate the number of probes needed to reach the target `recall`.

    Clustered vectors need only a few probes regardless of the cell count; unstructured vectors need most cells.
    Neighbours are farther apart in a sample than in the full dataset, so the estimate is conservative.
    """
    points = np.random.default_rng(0).permutation(np.unique(sample, axis=0))
    centroids = points[:num_cells].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = nearest_points(points, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)

    queries = points[-TRIAL_QUERIES:]
    cell_ranks = nearest_points(queries, centroids, len(centroids)).argsort(axis=1)
    neighbour_cells = nearest_points(points, centroids, 1)[
        nearest_points(queries, points, TRIAL_NEIGHBOURS + 1), 0
    ]
    return Cells(
        centroids,
        int(
            np.quantile(np.take_along_axis(cell_ranks, neighbour_cells, axis=1), recall)
        )
        + 1,
    )


def nearest_points(points: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` nearest `candidates` for each point, nearest first."""
    mean = candidates.mean(axis=0)
    candidates, block_size, results = (
        candidates - mean,
        max(BLOCK_ENTRIES // len(candidates), 1),
        [],
    )
    squared_norms = np.einsum("ij,ij->i", candidates, candidates)
    for start in range(0, len(points), block_size):
        distances = (
            squared_norms
            - 2 * (points[start : start + block_size] - mean) @ candidates.T
        )
        top_k = distances.argpartition(min(k, len(candidates)) - 1, axis=1)[:, :k]
        results.append(
            np.take_along_axis(
                top_k,
                np.take_along_axis(distances, top_k, axis=1).argsort(axis=1),
                axis=1,
            )
        )
    return np.concatenate(results)
