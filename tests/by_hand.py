"""Naive reference implementations for logic that cannot be expressed in SQL."""

import re
from collections import defaultdict

import numpy as np

from tests.comparing import select
from waxtally.functions.text import DATABASE_EMAIL_PATTERN, FORM_EMAIL_PATTERN


def groups_from_labels(labels: dict) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in labels.items():
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def _adjacency_matrix(weights: dict, nodes: list) -> np.ndarray:
    index = {node: position for position, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        matrix[index[a], index[b]] = matrix[index[b], index[a]] = weight
    return matrix


def pagerank(weights: dict, left_kind: str, right_kind: str) -> dict:
    """Compute the exact PageRank of each (kind, name) node by solving the linear system."""
    weights = {
        ((left_kind, left), (right_kind, right)): weight
        for (left, right), weight in weights.items()
    }
    nodes = sorted({node for edge in weights for node in edge})
    matrix = _adjacency_matrix(weights, nodes)
    system = np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))),
            strict=True,
        )
    )


def _modularity_matrix(weights: dict, labels: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the modularity matrix and the one-hot community membership matrix."""
    matrix = _adjacency_matrix(weights, list(labels))
    matrix /= matrix.sum()
    membership = np.array(
        [
            [label == group for group in set(labels.values())]
            for label in labels.values()
        ],
        float,
    )
    return matrix - np.outer(matrix.sum(axis=0), matrix.sum(axis=0)), membership


def modularity(weights: dict, labels: dict) -> float:
    modularity_matrix, membership = _modularity_matrix(weights, labels)
    return np.trace(membership.T @ modularity_matrix @ membership)


def best_gain(weights: dict, labels: dict) -> float:
    """Return the maximum modularity gain from moving one node or merging two communities."""
    modularity_matrix, membership = _modularity_matrix(weights, labels)
    np.fill_diagonal(modularity_matrix, 0)
    affinity = modularity_matrix @ membership
    move_gains = affinity - (affinity * membership).sum(axis=1, keepdims=True)
    merge_gains = membership.T @ affinity
    np.fill_diagonal(merge_gains, 0)
    return 2 * max(move_gains.max(), merge_gains.max())


def read_distinct_changes(data_dir: str) -> list[tuple]:
    return select(
        data_dir, "SELECT DISTINCT * FROM subscription_changes ORDER BY change_id"
    )


class SubscriptionSimulator:
    """Replays subscription changes sequentially, reading them from `data_dir` unless `changes` is given."""

    def __init__(self, data_dir: str, changes: list[tuple] | None = None):
        self.genres = {
            name for (name,) in select(data_dir, "SELECT genre_name FROM genres")
        }
        self.versions = defaultdict(list)
        self.open = {}
        self.stored_ids = {}
        self.outcomes = []
        subscribers_sql = """
            SELECT subscriber_id, subscriber_email, subscribe_alert, subscribe_report,
                   (SELECT list(genre_name) FROM subscriber_genres f JOIN genres USING (genre_id)
                    WHERE f.subscriber_id = s.subscriber_id)
            FROM subscribers s"""
        for subscriber_id, email, alert, report, genres in select(
            data_dir, subscribers_sql
        ):
            self.stored_ids[email] = subscriber_id
            self._save(email, None, alert, report, genres)
        changes = read_distinct_changes(data_dir) if changes is None else changes
        for change_id, timestamp, email, *payload in sorted(
            changes, key=lambda change: (change[1], change[0])
        ):
            self.outcomes.append(
                (change_id, email, timestamp, self._apply(timestamp, email, *payload))
            )

    def accounts(self) -> list[tuple]:
        return [(email, *version[2:]) for email, version in self.open.items()]

    def deleted(self) -> set[str]:
        return {email for _, email, _, outcome in self.outcomes if outcome == "deleted"}

    def history(self) -> list[tuple]:
        return [
            (email, version_number, *version)
            for email, versions in self.versions.items()
            for version_number, version in enumerate(versions, start=1)
        ]

    def _apply(self, timestamp, email, change_type, alert, report, genres) -> str:
        if not all(
            re.fullmatch(pattern, email or "")
            for pattern in (FORM_EMAIL_PATTERN, DATABASE_EMAIL_PATTERN)
        ):
            return "bad_email"
        if change_type not in ("insert", "update", "delete"):
            return "bad_type"
        if change_type != "delete" and not self.genres.issuperset(genres or []):
            return "unknown_genre"
        if change_type == "insert":
            if email in self.open:
                return "already_exists"
            self._save(email, timestamp, alert, report, genres)
            return "inserted"
        if email not in self.open:
            return "no_account"
        previous_version = self.open.pop(email)
        previous_version[1] = timestamp
        if change_type == "delete":
            self.stored_ids.pop(email, None)
            return "deleted"
        self._save(email, timestamp, alert, report, genres or previous_version[-1])
        return "updated"

    def _save(self, email, valid_from, alert, report, genres) -> None:
        self.open[email] = [valid_from, None, alert, report, sorted(set(genres or []))]
        self.versions[email].append(self.open[email])
