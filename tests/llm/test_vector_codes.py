import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import stored, with_conflicting_columns
from waxtally.llm.pivot_search import choose_pivots, nearest_entries, pivot_distances
from waxtally.llm.queries import embedding_codes
from waxtally.llm.vector_codes import CodeSettings, compress_vectors


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_codes(rows: list[dict]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: row["vec_id"])
    vectors = np.floor(1024 * np.array([row["embedding"] for row in rows])).astype(
        np.int64
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.hsplit(vectors, 4):
        codebook = subvectors[:256].copy()
        for _ in range(4):
            assignments = pairwise_squared_distances(subvectors, codebook).argmin(
                axis=1
            )
            for cluster in set(assignments):
                codebook[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        codebooks += codebook.flatten().tolist()
        codes.append(pairwise_squared_distances(subvectors, codebook).argmin(axis=1))
        errors += pairwise_squared_distances(subvectors, codebook).min(axis=1)

    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    for row, error in zip(rows, errors.tolist(), strict=True):
        error_by_label[row["label"]] += error
    return sort_rows(
        (row["vec_id"], bytes(code).hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(
            rows, np.transpose(codes).tolist(), errors.tolist(), strict=True
        )
    )


def run_pivot_search(points: np.ndarray, centroids: np.ndarray):
    pivots = choose_pivots(centroids, 8)
    return nearest_entries(
        points,
        pivot_distances(points, pivots),
        centroids,
        pivot_distances(centroids, pivots),
    )


@pytest.mark.parametrize(
    ("width", "spread", "step"),
    [(1, 40, 1), (2, 6, 1), (3, 3, 10**8 + 1), (16, 500, 1)],
)
def test_pruning_preserves_nearest_centroid_and_tie_breaking(width, spread, step):
    rng = np.random.default_rng(width)
    points, centroids = (
        step * rng.integers(-spread, spread, (count, width)) for count in (1500, 256)
    )
    points += rng.integers(0, 2, points.shape)
    result = run_pivot_search(points, centroids)
    sq_distances = pairwise_squared_distances(points, centroids)
    assert (result.entry == sq_distances.argmin(axis=1)).all() and (
        result.squared == sq_distances.min(axis=1)
    ).all()


def test_pruning_skips_most_distances_at_low_intrinsic_dimension():
    rng = np.random.default_rng(1)
    points = rng.integers(-100, 100, (2000, 3)) @ rng.integers(-5, 5, (3, 16))
    assert run_pivot_search(points[256:], points[:256]).evaluated.mean() < 8


def test_single_kmeans_iteration_with_edge_case_rows(spark):
    """Centroids start at -1 and 4. The first is assigned -1, -1 and 0 and moves to floor(-2/3); the second gets 4 and 7."""
    valid_rows = [(2, [4.0]), (1, [-0.5]), (3, [-0.5]), (None, [7.9]), (4, [])]
    invalid_embeddings = [None, [None], [float("nan")], [float("inf")]]
    vectors_df = table(spark, [*valid_rows, *enumerate(invalid_embeddings, start=-9)])
    compressed = compress_vectors(
        vectors_df, CodeSettings(parts=2, entries=2, rounds=1, scale=1)
    )
    assert compressed.codebooks.tolist() == [[[-1], [5]], [[0], [0]]]
    assert collect_sorted_rows(
        compressed.rows.select(
            "vec_id", "code", "error", compressed.decoded(), "`odd.name`"
        )
    ) == [
        (1, b"\0\0", 0, [-1, 0], "clash"),
        (2, b"\1\0", 1, [5, 0], "clash"),
        (3, b"\0\0", 0, [-1, 0], "clash"),
        (4, b"\0\0", 1, [-1, 0], "clash"),
        (None, b"\1\0", 4, [5, 0], "clash"),
    ]


def test_handles_no_valid_vectors_and_raises_on_overflow(spark):
    empty = compress_vectors(table(spark, [(1, None)]))
    assert empty.rows.collect() == [] and empty.codebooks.size == 0
    with pytest.raises(OverflowError):
        compress_vectors(table(spark, [(1, [1e30])]))


def test_query_handles_duplicates_null_labels_and_fewer_rows_than_centroids(
    spark, as_if_large, tmp_path
):
    vectors = np.random.default_rng(2).integers(-2, 2, (90, 8)) / 1000
    rows = [
        {"vec_id": -i, "embedding": list(vector), "label": (None, 1, 2)[i % 3]}
        for i, vector in enumerate(vectors)
    ]
    rows += rows[:1] * 45
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "embeddings.parquet")
    assert collect_sorted_rows(embedding_codes(spark, tmp_path)) == brute_force_codes(
        rows
    )


def test_query_matches_brute_force(spark, sample_dir):
    assert collect_sorted_rows(embedding_codes(spark, sample_dir)) == brute_force_codes(
        stored(sample_dir, "embeddings")
    )
