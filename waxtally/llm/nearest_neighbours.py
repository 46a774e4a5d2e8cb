"""Approximate nearest neighbour search by Euclidean distance, using one pruned graph per shard of vectors.

Each vector is assigned to the cell of its nearest centroid. Oversized cells are split by id hash, so dense clusters and
duplicates cannot skew a shard. A query searches only the shards of its nearest cells, and the results are merged.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from waxtally.llm.batches import Ragged, as_lists, as_matrix
from waxtally.llm.pruned_graph import (
    BATCH_SIZE,
    GraphConfig,
    beam_search,
    build_graph,
    select_entry_points,
    rescale_to_float32,
)
from waxtally.llm.side_tables import SideTable
from waxtally.llm.vector_cells import Cells, fit_cells, nearest_points
from waxtally.operators.joins import num_shuffle_partitions
from waxtally.operators.ranking import top_k
from waxtally.scratch import stage

SAMPLE_PER_CELL = 500
QUERIES_PER_BLOCK = 16_384
SEARCH_BEAM_WIDTH = 96
# Shards are hash partitioned, so extra partitions reduce the chance of two shards landing in the same task.
PARTITIONS_PER_SHARD = 4
CELL = ["dimensions", "cell"]
SHARD = ["dimensions", "cell", "split"]
NODE_SCHEMA = "dimensions int, cell int, split int, node int, vector array<double>, vec_ids array<bigint>, edges array<int>"
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class ShardingConfig(NamedTuple):
    """Target shard size, maximum number of cells, and target recall of the cells that a query probes.

    The cells for each vector dimension are fitted on a sample of about `sample_rows` rows. Every row is indexed.
    """

    shard_rows: int = 6000
    max_cells: int = 16_384
    sample_rows: int = 200_000
    recall: float = 0.98


class VectorIndex(NamedTuple):
    """Two materialised tables: the graph `nodes`, and `cells` with the centroids and probe count per dimension."""

    nodes: DataFrame
    cells: DataFrame


def build_index(
    vectors: DataFrame,
    sharding: ShardingConfig = ShardingConfig(),
    graph_config: GraphConfig = GraphConfig(),
) -> VectorIndex:
    """Build an index over all valid rows (`vec_id`, `embedding`).

    Rows with a null id are skipped, as are vectors that are null, empty, zero or contain a null or non-finite value.
    Identical vectors in a shard share a node, rows are deduplicated, and each vector dimension is sharded separately.
    Other columns are ignored, and empty input produces an empty index.
    """

    def index_shard(shard: pa.Table) -> pa.Table:
        rows = as_matrix(shard["vector"]) + 0.0
        _, first_idx, node = np.unique(
            rows.view(f"V{rows[0].nbytes}")[:, 0],
            return_index=True,
            return_inverse=True,
        )
        points, (node, ids) = rows[first_idx], np.unique(
            np.stack([node, shard["vec_id"].to_numpy()]), axis=1
        )
        columns = {
            "node": np.arange(len(points), dtype=np.int32),
            "vector": as_lists(points),
            "vec_ids": Ragged(ids, np.bincount(node)).lists(),
            "edges": as_lists(
                build_graph(rescale_to_float32(points, points), graph_config).astype(
                    np.int32
                )
            ),
        }
        return pa.table({name: shard[name][: len(points)] for name in SHARD} | columns)

    valid_df = _filter_valid_vectors(vectors)
    cells_df = stage(_fit_cells(valid_df, sharding))
    assigned_df = stage(
        _assign_cells(
            valid_df,
            {
                dim: cells._replace(probes=1)
                for dim, cells in _cells_by_dimension(cells_df).items()
            },
        )
    )
    splits = ceil(count("*") / sharding.shard_rows).alias("splits")
    split_counts = SideTable.of(assigned_df.groupBy(*CELL).agg(splits))
    sharded_df = split_counts.joined_to(assigned_df, CELL).withColumn(
        "split", pmod(xxhash64("vec_id"), "splits").cast("int")
    )
    num_shards = split_counts.rows.agg(F.sum("splits")).first()[0] or 1
    partitioned_df = sharded_df.repartition(
        PARTITIONS_PER_SHARD * min(num_shards, num_shuffle_partitions(vectors)), *SHARD
    )
    return VectorIndex(
        stage(partitioned_df.groupBy(*SHARD).applyInArrow(index_shard, NODE_SCHEMA)),
        cells_df,
    )


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = SEARCH_BEAM_WIDTH,
    probes: int | None = None,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the `k` nearest rows found per query (`vec_id`, `embedding`) as `query_id`, `rank`, `vec_id` and `score`.

    Each query searches its nearest `probes` cells (by default, the count calibrated for the index), and always enough
    cells to hold `k` other rows. `score` is the exact double-precision distance, and ties go to the smaller `vec_id`.
    Results exclude the query's own id and vectors of a different dimension. Invalid queries return no rows, and queries
    sharing an id are deduplicated by keeping the smallest vector.
    """

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        points = as_matrix(shard["vector"])
        graph = as_matrix(shard["edges"])
        scaled_points = rescale_to_float32(points, points)
        entry_points = select_entry_points(scaled_points)
        ids = pc.list_slice(shard["vec_ids"].combine_chunks(), 0, k + 1)
        results = []
        for batch in query_block.combine_chunks().to_batches(BATCH_SIZE):
            query_vectors = as_matrix(batch["vector"])
            candidates, _ = beam_search(
                scaled_points,
                graph,
                entry_points,
                rescale_to_float32(query_vectors, points),
                max(beam_width, k + 1),
            )
            query_idx = np.nonzero(candidates >= 0)[0]
            node_idx = candidates[candidates >= 0]
            scores = np.linalg.norm(points[node_idx] - query_vectors[query_idx], axis=1)
            results.append(
                _top_k_per_query(
                    batch["vec_id"].to_numpy()[query_idx], ids.take(node_idx), scores, k
                )
            )
        return pa.concat_tables(results)

    routed_df = stage(route_queries_to_shards(index, queries, k, probes))
    # Handle query skew by salting queries into blocks and replicating a hot shard once per block.
    block_counts = SideTable.of(
        routed_df.groupBy(*SHARD).agg(ceil(count("*") / block_queries).alias("blocks"))
    )
    replicated_df = block_counts.joined_to(index.nodes, SHARD, hot=False).withColumn(
        "block", _explode_range("blocks")
    )
    salted_df = block_counts.joined_to(routed_df, SHARD).withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    keys = [*SHARD, "block"]
    num_partitions = num_shuffle_partitions(queries)
    left, right = (
        df.drop("blocks").repartition(num_partitions, *keys).groupBy(*keys)
        for df in (replicated_df, salted_df)
    )
    candidates_df = left.cogroup(right).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    # Deduplicate, since an id with several vectors can be returned by several shards.
    deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    nearest_df = top_k(deduplicated_df, ["query_id"], ["score", "vec_id"], k)
    return nearest_df.select("query_id", col("pos").alias("rank"), "vec_id", "score")


def route_queries_to_shards(
    index: VectorIndex, queries: DataFrame, k: int, probes: int | None = None
) -> DataFrame:
    """Return one row for each valid query and each shard (the SHARD columns) that it must search."""
    shard_sizes = SideTable.of(
        index.nodes.groupBy(*SHARD).agg(F.sum(size("vec_ids")).alias("rows"))
    )
    cell_sizes = {
        (dim, cell): num_rows
        for dim, cell, num_rows in shard_sizes.rows.groupBy(*CELL).sum("rows").collect()
    }
    cells_by_dim = {}
    for dim, cells in _cells_by_dimension(index.cells).items():
        sorted_sizes = sorted(
            cell_sizes.get((dim, cell), 0) for cell in range(len(cells.centroids))
        )
        min_probes = np.searchsorted(np.cumsum(sorted_sizes), k + 1) + 1
        cells_by_dim[dim] = Cells(
            cells.centroids, max(probes or cells.probes, min_probes)
        )
    deduplicated_df = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return shard_sizes.joined_to(
        _assign_cells(
            deduplicated_df.withColumn("dimensions", size("vector")), cells_by_dim
        ),
        CELL,
    ).drop("rows")


def _fit_cells(valid_df: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Fit cells per vector dimension, targeting two thirds of a shard each so that only oversized cells are split."""

    def fit_sample(sample: pa.Table) -> pa.Table:
        cells = fit_cells(
            as_matrix(sample["vector"]), sample["cells"][0].as_py(), sharding.recall
        )
        flat_centroids = as_lists(cells.centroids.reshape(1, -1))
        return pa.table(
            {
                "dimensions": sample["dimensions"][:1],
                "centroids": flat_centroids,
                "probes": [cells.probes],
            }
        )

    num_cells = least(
        ceil(1.5 * count("*") / sharding.shard_rows), lit(sharding.max_cells)
    )
    sample_modulus = ceil(
        count("*") / least(SAMPLE_PER_CELL * num_cells, lit(sharding.sample_rows))
    )
    id_hash = shiftrightunsigned(xxhash64("vec_id"), 1)
    agg_exprs = (
        num_cells.alias("cells"),
        sample_modulus.alias("one_in"),
        F.min(id_hash).alias("first"),
    )
    with_stats_df = SideTable.of(
        valid_df.groupBy("dimensions").agg(*agg_exprs)
    ).joined_to(valid_df, "dimensions")
    sample_df = with_stats_df.where(
        (id_hash - col("first")) % col("one_in") == 0
    ).select("dimensions", "cells", "vector")
    grouped_by_dim = sample_df.distinct().groupBy("dimensions")
    return grouped_by_dim.applyInArrow(
        fit_sample, "dimensions int, centroids array<double>, probes bigint"
    )


def _cells_by_dimension(cells_df: DataFrame) -> dict[int, Cells]:
    dims, centroids, probes = cells_df.toArrow().columns
    rows = zip(dims.to_pylist(), centroids, probes.to_pylist(), strict=True)
    return {
        dim: Cells(flat.values.to_numpy().reshape(-1, dim), num_probes)
        for dim, flat, num_probes in rows
    }


def _assign_cells(df: DataFrame, cells_by_dim: dict[int, Cells]) -> DataFrame:
    """Assign each vector to its nearest cells, returning one row per probed `cell`."""
    broadcast_cells = df.sparkSession.sparkContext.broadcast(
        {dim: tuple(cells) for dim, cells in cells_by_dim.items()}
    )

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["dimensions"].unique().to_pylist():
                dim_batch = batch.filter(pc.equal(batch["dimensions"], dim))
                nearest_cells = nearest_points(
                    as_matrix(dim_batch["vector"]), *broadcast_cells.value[dim]
                )
                yield dim_batch.append_column(
                    "cell", as_lists(nearest_cells.astype(np.int32))
                )

    assigned_df = df.mapInArrow(
        assign_batches,
        "vec_id bigint, vector array<double>, dimensions int, cell array<int>",
    )
    return assigned_df.withColumn("cell", explode("cell"))


def _top_k_per_query(
    query_ids: np.ndarray, vec_ids: pa.ListArray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the `k` nearest ids for each query, given the ids and score of each of its candidate nodes."""
    parent_idx = pc.list_parent_indices(vec_ids).to_numpy()
    candidates = pa.table(
        [query_ids[parent_idx], vec_ids.flatten(), scores[parent_idx]],
        schema=RESULT_SCHEMA,
    ).to_pandas()
    neighbours = candidates[candidates["query_id"] != candidates["vec_id"]].sort_values(
        ["score", "vec_id"]
    )
    nearest = (
        neighbours.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
    )
    return pa.Table.from_pandas(nearest, RESULT_SCHEMA, preserve_index=False)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_df = df.where(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.withColumn("dimensions", size("vector"))


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))
