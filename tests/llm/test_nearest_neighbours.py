import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import stored, with_conflicting_columns
from waxtally.llm.batches import as_lists
from waxtally.llm.nearest_neighbours import (
    ShardingConfig,
    build_index,
    search_index,
    route_queries_to_shards,
)
from waxtally.llm.pruned_graph import robust_prune
from waxtally.llm.queries import nearest_embeddings


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def recall(results: list, points: np.ndarray, query_ids: range) -> float:
    """Validate every score and rank, then return recall@10 against the exact nearest neighbours."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        ids = [vec_id for _, vec_id, _ in neighbours]
        assert neighbours == [
            (rank, i, pytest.approx(distances[i], rel=1e-12))
            for rank, i in enumerate(ids, start=1)
        ]
        assert (
            ids == sorted(set(ids) - {query_id}, key=lambda i: (distances[i], i))
            and len(ids) == 10
        )
        hits += len(
            set(ids)
            & set([i for i in distances.argsort(kind="stable") if i != query_id][:10])
        )
    return hits / (10 * len(query_ids))


def test_relaxed_pruning_keeps_the_long_edge_that_strict_pruning_drops():
    points = np.array([[0.0], [1], [2], [-3], [20]])
    strict, relaxed = (
        robust_prune(points, np.array([0]), np.array([[4, 2, 1, 1, 3, 0, -1]]), 4, a)
        for a in (1, 1.2)
    )
    assert strict.tolist() == [[1, 3, 0, 0]] and relaxed.tolist() == [[1, 3, 4, 0]]


def test_recall_across_shards_with_dense_cluster_and_duplicates(spark, either_plan):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(2400, 32))
    points[:800], points[800:1400] = points[0], points[800] + 0.01 * points[800:1400]
    rng.shuffle(points)
    vectors = table(spark, list(enumerate(points.tolist())))
    index = build_index(vectors, ShardingConfig(shard_rows=500))
    assert sorted(i for row in index.nodes.collect() for i in row.vec_ids) == list(
        range(2400)
    )
    results = search_index(
        index, vectors.where("vec_id % 20 = 0"), block_queries=50
    ).collect()
    assert recall(results, points, range(0, 2400, 20)) > 0.97


def test_queries_on_clustered_vectors_probe_few_shards(spark):
    rng = np.random.default_rng(3)
    points = 3 * rng.normal(size=(200, 16))[rng.integers(0, 200, 12_000)] + rng.normal(
        size=(12_000, 16)
    )
    vectors = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(points)), "embedding": as_lists(points)})
    )
    index = build_index(vectors, ShardingConfig(shard_rows=400))
    queries = vectors.where("vec_id % 100 = 0")
    assert (
        route_queries_to_shards(index, queries, 10).count()
        < 0.1 * route_queries_to_shards(index, queries, 10, probes=999).count()
    )
    assert (
        recall(
            search_index(index, queries).collect(), points, range(0, len(points), 100)
        )
        > 0.95
    )


def test_handles_ties_few_candidates_and_invalid_vectors(spark):
    valid_rows = [
        *[(1, [1.0, 0.0])] * 2,
        (4, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (2, [1.0, -0.0]),
        (5, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=6)]
    )
    index = build_index(vectors)
    results = search_index(
        index, vectors.where("vec_id NOT IN (2, 3, 4) OR vec_id IS NULL")
    )
    assert collect_sorted_rows(results) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 3.0),
        (1, 3, 4, 3.0),
    ]
    assert search_index(index, vectors.limit(0)).isEmpty()
    assert search_index(build_index(vectors.limit(0)), vectors).isEmpty()


def test_query_recall_against_brute_force(spark, sample_dir):
    points = np.array(
        [
            row["embedding"]
            for row in sorted(
                stored(sample_dir, "embeddings"), key=lambda r: r["vec_id"]
            )
        ]
    )
    assert (
        recall(
            nearest_embeddings(spark, sample_dir).collect(),
            points,
            range(0, len(points), 100),
        )
        > 0.97
    )
