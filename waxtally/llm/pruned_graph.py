"""A directed nearest-neighbour graph with robust pruning over one shard of points (Subramanya et al., 2019).

The graph is a matrix with one adjacency list per row, padded with the node's own index. Searches and pruning run in
batches, so each step is a single vectorized operation. Points are float32.
"""

from typing import NamedTuple

import numpy as np

BATCH_SIZE = 256
NUM_ENTRY_POINTS = 16
MIN_IN_DEGREE = 3
SLOTS_PER_NEAREST = 5
EMPTY_SLOT = np.iinfo(np.int64).max


class GraphConfig(NamedTuple):
    """Maximum out-degree, build-time beam width, and the pruning relaxation factor that preserves long-range edges."""

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2


def rescale_to_float32(points: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Centre and scale points relative to `shard`, then cast to float32, which is most precise near zero."""
    centre = np.median(shard[:BATCH_SIZE], axis=0)
    return np.clip(
        (points - centre) / (np.abs(shard - centre).max() or 1), -1e15, 1e15
    ).astype(np.float32)


def build_graph(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the graph from random edges in two passes: a coarse one with strict pruning, then a relaxed one.

    Each pass finds candidate neighbours by beam search, prunes them to a diverse subset, and then considers the
    reverse of each retained edge as a candidate for its target.
    """
    num_points = len(points)
    shifts = np.random.default_rng(0).permutation(np.arange(1, num_points))
    if num_points <= config.degree + 1:
        return (np.arange(num_points)[:, None] + shifts) % num_points
    entry_points = select_entry_points(points)
    graph = (np.arange(num_points)[:, None] + shifts[: config.degree // 2]) % num_points
    for degree, beam_width, alpha in (
        GraphConfig(config.degree // 2, config.beam // 4, 1.0),
        config,
    ):
        graph = np.hstack(
            [
                graph,
                np.repeat(
                    np.arange(num_points)[:, None], degree - graph.shape[1], axis=1
                ),
            ]
        )
        for nodes in _split_into_batches(np.arange(num_points)):
            _, visited = beam_search(
                points, graph, entry_points, points[nodes], beam_width
            )
            graph[nodes] = robust_prune(
                points, nodes, np.hstack([visited, graph[nodes]]), degree, alpha
            )
        _add_reverse_edges(points, graph, alpha)
    _connect_outliers(graph)
    return graph


def select_entry_points(points: np.ndarray) -> np.ndarray:
    """Select the most central point plus farthest-point samples, so one tight cluster cannot trap every search."""
    selected = [_squared_norms(points - points.mean(axis=0)).argmin()]
    min_sq_dists = np.inf
    while len(selected) < min(NUM_ENTRY_POINTS, len(points)):
        min_sq_dists = np.minimum(
            min_sq_dists, _squared_norms(points - points[selected[-1]])
        )
        selected.append(min_sq_dists.argmax())
    return np.unique(selected)


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam_width` nearest nodes found (nearest first) and the expanded nodes per query, padded with -1."""
    # Each beam entry is an int64 that sorts by distance: 32 distance bits, the node index, and an "expanded" flag bit.
    beam = np.full((len(queries), beam_width), EMPTY_SLOT)
    seen = np.zeros(len(queries) * len(points), bool)
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    expansion_history = []
    while len(active):
        pair_idx = (candidates + len(points) * active[:, None]).reshape(-1)
        unseen_idx = np.flatnonzero(~seen[pair_idx])
        seen[pair_idx] = True
        nodes = candidates.reshape(-1)[unseen_idx]
        new_entries = np.full(candidates.shape, EMPTY_SLOT)
        diffs = points.take(nodes, axis=0)
        diffs -= queries.take(active[unseen_idx // candidates.shape[1]], axis=0)
        new_entries.reshape(-1)[unseen_idx] = (
            _squared_norms(diffs).view(np.int32).astype(np.int64) << 32 | nodes << 1
        )

        merged = np.sort(np.hstack([beam[active], new_entries]), axis=1)[:, :beam_width]
        beam[active], next_slot = merged, (merged & 1).argmin(axis=1)
        has_unexpanded = beam[active, next_slot] & 1 == 0
        active = active[has_unexpanded]
        next_slot = next_slot[has_unexpanded]
        beam[active, next_slot] |= 1
        expansion_history.append(np.full(len(queries), -1))
        expansion_history[-1][active] = expanded = (
            beam[active, next_slot] & 0xFFFFFFFF
        ) >> 1
        candidates = graph[expanded]
    return np.where(beam == EMPTY_SLOT, -1, (beam & 0xFFFFFFFF) >> 1), np.column_stack(
        expansion_history
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those `alpha` times closer to it than to the node.

    Candidates that pass strict pruning are selected first, so edges within a dense cluster cannot displace the edges
    leaving it. The last few slots are reserved for the nearest remaining candidates, because a cluster's centre would
    otherwise prune all its other members.
    """
    candidates = np.sort(np.where(candidates < 0, nodes[:, None], candidates), axis=1)
    diffs = points.take(candidates, axis=0)
    diffs -= points[nodes, None]
    dot_products = diffs @ diffs.transpose(0, 2, 1)
    sq_dists = np.einsum("nii->ni", dot_products).copy()
    rows = np.arange(len(nodes))
    # A candidate's priority (lowest first) is its distance rank plus one penalty for each pruning test it fails.
    penalty = np.int16(candidates.shape[1])
    rank = sq_dists.argsort(axis=1, kind="stable").argsort(axis=1).astype(np.int16)
    rank[
        (candidates == nodes[:, None]) | (np.diff(candidates, axis=1, prepend=-1) == 0)
    ] = (2 * penalty)
    min_sq_dists = np.full_like(sq_dists, np.inf)
    neighbours = np.repeat(nodes[:, None], degree, axis=1)
    relaxed_threshold = sq_dists / alpha**2
    for slot in range(degree):
        is_pruning = slot < degree - degree // SLOTS_PER_NEAREST
        priority = (
            rank
            + penalty
            * (
                (min_sq_dists <= sq_dists).view(np.int8)
                + (min_sq_dists <= relaxed_threshold)
            )
            if is_pruning
            else rank
        )
        best_idx = priority.argmin(axis=1)
        found = priority[rows, best_idx] < 2 * penalty
        neighbours[found, slot], rank[found, best_idx[found]] = (
            candidates[found, best_idx[found]],
            2 * penalty,
        )
        if is_pruning:
            np.minimum(
                min_sq_dists,
                sq_dists
                + sq_dists[rows, best_idx, None]
                - 2 * dot_products[rows, best_idx],
                out=min_sq_dists,
            )
    return neighbours


def _add_reverse_edges(points: np.ndarray, graph: np.ndarray, alpha: float) -> None:
    """Re-prune each node with its in-neighbours as extra candidates, `degree` at a time, as a hub may have many."""
    num_nodes, degree = graph.shape
    sources, edge_slots = np.nonzero(graph != np.arange(num_nodes)[:, None])
    order = np.argsort(targets := graph[sources, edge_slots], kind="stable")
    sources, targets = sources[order], targets[order]
    chunk_ids, chunk_slots = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), degree
    )
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        candidates = np.full(graph.shape, -1)
        candidates[
            targets[chunk_ids == chunk_id], chunk_slots[chunk_ids == chunk_id]
        ] = sources[chunk_ids == chunk_id]
        for nodes in _split_into_batches(np.flatnonzero(candidates[:, 0] >= 0)):
            graph[nodes] = robust_prune(
                points,
                nodes,
                np.hstack([graph[nodes], candidates[nodes]]),
                degree,
                alpha,
            )


def _connect_outliers(graph: np.ndarray) -> None:
    """Add reverse edges to low in-degree nodes, since pruning can leave a cluster's peripheral nodes unreachable.

    Each neighbour uses a free slot if it has one, or else replaces its edge to the node with the highest in-degree.
    """
    is_free = graph == np.arange(len(graph))[:, None]
    in_degree = np.bincount(graph[~is_free], minlength=len(graph))
    for node in np.flatnonzero(in_degree < MIN_IN_DEGREE):
        for neighbour in graph[node]:
            if in_degree[node] >= MIN_IN_DEGREE:
                break
            slot = np.where(
                is_free[neighbour], graph.size, in_degree[graph[neighbour]]
            ).argmax()
            if node not in graph[neighbour] and (
                is_free[neighbour, slot]
                or in_degree[graph[neighbour, slot]] > MIN_IN_DEGREE
            ):
                in_degree[graph[neighbour, slot]] -= not is_free[neighbour, slot]
                graph[neighbour, slot], is_free[neighbour, slot] = node, False
                in_degree[node] += 1


def _split_into_batches(nodes: np.ndarray) -> list[np.ndarray]:
    return np.split(nodes, range(BATCH_SIZE, len(nodes), BATCH_SIZE))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
