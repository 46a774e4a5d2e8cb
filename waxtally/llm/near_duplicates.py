"""Near-duplicate detection: LSH candidate generation, verification on full shingle sets, then connected components.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a sketch band share a bucket,
and every pair in a bucket is eventually compared or already known to be connected. Bucket size is not capped, but
candidate pairs are never materialised: buckets are merged into pools, pools are split into blocks of bounded size, and
a task compares one tile (a pair of blocks) at a time and returns at most one edge per node.

1. A chain pass compares adjacent blocks. This takes linear time and connects large clusters of true duplicates.
2. Buckets contained in one component are resolved. Chain passes repeat while they shrink the remaining pools quickly.
3. For each remaining node, the shingles unique to it give an exact bound on its similarity. A node with many unique
   shingles cannot match anything and is pruned. With about half as many it is an outlier (`ALOOF`), which cannot match
   another outlier.
4. The remaining pairs in each pool are compared, except pairs within its largest component and pairs of outliers.
   Runtime therefore stays linear when many documents share a long passage but fall just below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from waxtally.llm.batches import Ragged, limit_arrow_batches, split_batches
from waxtally.llm.expressions import empty_if_null
from waxtally.llm.link_groups import find_connected_components, label_components
from waxtally.llm.side_tables import SideTable
from waxtally.llm.similarity_sketch import (
    band_keys,
    required_band_count,
    shingle_sets,
    find_similar_pairs,
)
from waxtally.operators.joins import prefilter_by_keys, num_shuffle_partitions
from waxtally.scratch import stage, stage_with_metrics

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Target block size in shingles. Each node counts as at least NODE_WEIGHT shingles.
BLOCK_WEIGHT, NODE_WEIGHT = 250_000, 500
# A pool is wide if it has more blocks than this outside its largest component, and is then worth shrinking before
# the all-pairs comparison.
MAX_NARROW_BLOCKS = 4
# Bit flags for a pool member's `kind`. Two members that share a flag do not need to be compared.
IN_LARGEST, ALOOF = 1, 2
KINDS = range((IN_LARGEST | ALOOF) + 1)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept` flag.

    Two documents match if the Jaccard similarity of their word shingle sets, over the full `text`, is at least
    `percent`. A text shorter than `shingle_words` is a single shingle. Null or blank texts and rows without an id match
    nothing and are kept. Rows that share an id are treated as connected, and each produces an output row. Other
    columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("node"), empty_if_null("text").alias("text")
    )
    corpus = _Corpus(texts_df, shingle_words, percent)
    sketches_df = stage(corpus.sketched())
    eligible_df = sketches_df.where(col("node").isNotNull() & (col("n_shingles") > 0))
    if not eligible_df.groupBy("node").count().where(col("count") > 1).isEmpty():
        # Every row with a given id is joined into that id's tiles, so deduplicate to avoid oversized tiles.
        corpus = replace(corpus, texts=texts_df.distinct())

    representatives = _find_shared_keys(eligible_df, "set_key")
    nodes_df = representatives.joined_to(eligible_df, "set_key", "left").withColumn(
        "first", coalesce("first", "node")
    )
    is_representative = col("first") == col("node")
    weight = greatest("n_shingles", lit(NODE_WEIGHT)).alias("weight")
    banded_df = nodes_df.where(is_representative).select(
        "node", weight, explode("buckets").alias("bucket")
    )
    bucket_members_df = stage(
        _find_shared_keys(banded_df, "bucket").joined_to(banded_df, "bucket")
    )

    edges_df = _find_bucket_edges(corpus, bucket_members_df).union(
        nodes_df.where(~is_representative).select("node", "first")
    )
    labelled_df = find_connected_components(SideTable.of(edges_df)).joined_to(
        sketches_df, "node", "left", hot=False
    )
    component = coalesce("component", "node")
    return labelled_df.select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the full rows that `near_duplicate_groups` keeps, deduplicating those with equal non-null id and text."""
    keep_flags_df = (
        near_duplicate_groups(docs, shingle_words, percent)
        .groupBy("doc_id", "kept")
        .count()
        .dropna()
    )
    dropped_or_repeated_ids = SideTable.of(
        keep_flags_df.where(~col("kept") | (col("count") > 1))
    )
    passthrough_df = dropped_or_repeated_ids.joined_to(
        docs, "doc_id", "left_anti", hot=False
    )
    repeated_ids = dropped_or_repeated_ids._replace(
        rows=dropped_or_repeated_ids.rows.where("kept")
    )
    if repeated_ids.rows.isEmpty():
        return passthrough_df
    return passthrough_df.unionByName(
        repeated_ids.joined_to(docs, "doc_id", "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


@dataclass(frozen=True)
class _Corpus:
    """Document texts and the processing steps that read them."""

    texts: DataFrame
    shingle_words: int
    percent: int

    def sketched(self) -> DataFrame:
        shingle_words = self.shingle_words
        num_bands = required_band_count(self.percent)

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, 1 << 19):
                sets = shingle_sets(batch["text"], shingle_words)
                set_keys = [
                    xxhash.xxh3_128_digest(shingles)
                    for shingles in np.split(sets.values, sets.offsets()[1:-1])
                ]
                buckets = Ragged(
                    band_keys(sets, num_bands).reshape(-1),
                    np.full(len(batch), num_bands),
                ).lists()
                yield pa.record_batch(
                    {
                        "node": batch["node"],
                        "n_shingles": sets.sizes,
                        "set_key": set_keys,
                        "buckets": buckets,
                    }
                )

        return self.texts.mapInArrow(
            compute_sketches,
            "node bigint, n_shingles bigint, set_key binary, buckets array<bigint>",
        )

    def links(self, assignments_df: DataFrame) -> DataFrame:
        """Compare all nodes in each `tile` and return edges (`a`, `b`) to the minimum node reachable within it."""
        shingle_words = self.shingle_words
        percent = self.percent

        def compare_tile(tile: pa.Table) -> pa.Table:
            ids = tile["node"].to_numpy()
            left, right = find_similar_pairs(
                shingle_sets(tile["text"].combine_chunks(), shingle_words), percent
            )
            nodes, roots = label_components(ids[left], ids[right])
            return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

        # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
        tiles_df = self._with_texts(assignments_df.select("node", "tile")).repartition(
            num_shuffle_partitions(assignments_df), "tile"
        )
        return tiles_df.groupBy("tile").applyInArrow(compare_tile, "a bigint, b bigint")

    def aloof(self, nodes_df: DataFrame) -> DataFrame:
        """Return each outlier `node`, which cannot match another outlier. `is_loner` marks those that match nothing.

        At threshold t, two matching sets differ in at most (1 - t) / (1 + t) of their combined size, so at least one
        of them has no more than that fraction of unique shingles. In neither set can the fraction exceed 1 - t.
        """
        shingle_words = self.shingle_words

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = shingle_sets(batch["text"], shingle_words)
                node_rows = (
                    batch.select(["node"])
                    .append_column("size", pa.array(sets.sizes))
                    .take(sets.rows())
                )
                yield node_rows.append_column(
                    "shingle", pa.array(sets.values.view(np.int64))
                )

        texts_df = self._with_texts(nodes_df)
        shingles_df = texts_df.mapInArrow(
            explode_shingles, "node bigint, size bigint, shingle bigint"
        )
        doc_frequencies_df = shingles_df.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.max("node").alias("node"),
            F.max("size").alias("size"),
        )
        unique_counts_df = (
            doc_frequencies_df.where(col("holders") == 1)
            .groupBy("node", "size")
            .count()
        )
        scaled_unique_limit = (100 - self.percent) * col("size")
        # An id with multiple texts can match through any of them, so it is never treated as an outlier.
        repeated_ids_df = texts_df.groupBy("node").count().where(col("count") > 1)
        outliers_df = unique_counts_df.where(
            (100 + self.percent) * col("count") > scaled_unique_limit
        ).join(repeated_ids_df, "node", "left_anti")
        return outliers_df.select(
            "node", (100 * col("count") > scaled_unique_limit).alias("is_loner")
        )

    def only(self, nodes_df: DataFrame) -> "_Corpus":
        """Materialise the given nodes' texts, so that repeated passes over them scan the full corpus only once."""
        return replace(
            self, texts=stage(self._with_texts(nodes_df.select("node").distinct()))
        )

    def _with_texts(self, nodes_df: DataFrame) -> DataFrame:
        node_lookup = SideTable.of(nodes_df)
        texts_df = (
            self.texts
            if node_lookup.is_short
            else prefilter_by_keys(self.texts, node_lookup.rows.select("node"))
        )
        return node_lookup.joined_to(texts_df, "node", hot=False)


class _CandidatePools:
    """Pool members (`pool`, `node`, `weight`, `component`) and strategies for assigning them to comparison tiles."""

    def __init__(self, members_df: DataFrame):
        members_df = stage(members_df)
        component_weights_df = members_df.groupBy("pool", "component").agg(
            F.sum("weight").alias("weight")
        )
        pool_sizes_df = component_weights_df.groupBy("pool").agg(
            F.max(struct("weight", "component"))["component"].alias("largest"),
            ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks"),
            ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias("outer"),
        )
        pool_sizes_df, metrics = stage_with_metrics(
            pool_sizes_df.where(col("outer") > 0),
            pools=F.count("*"),
            widest=F.max("outer"),
        )
        self.seats = SideTable(pool_sizes_df, metrics["pools"]).joined_to(
            members_df, "pool"
        )
        self.widest = metrics["widest"] or 0

    def chain(self, seed: int) -> DataFrame:
        """Assign tiles for a chain pass: tile i of a pool contains blocks i and i + 1."""
        block = pmod(xxhash64("node", lit(seed)), "blocks")
        tiles = (
            greatest(least(tile, col("blocks") - 2), lit(0))
            for tile in (block - 1, block)
        )
        return _assign_tiles(self.seats, array_distinct(array(*tiles)))

    def in_full(self, outliers: SideTable | None = None) -> DataFrame:
        """Assign tiles for the all-pairs pass: one for each pair of blocks whose kinds need to be compared.

        Each block contains members of a single kind. `outliers` is computed only over the nodes of wide pools, so it
        is valid only for those pools.
        """
        members_df, kind = self.seats, when(
            col("component") == col("largest"), IN_LARGEST
        ).otherwise(0)
        if outliers is not None:
            members_df = outliers.joined_to(members_df, "node", "left", hot=False)
            members_df = members_df.where(
                ~(_is_wide() & col("is_loner").eqNullSafe(True))
            )
            kind += when(_is_wide() & col("is_loner").isNotNull(), ALOOF).otherwise(0)
        weights = (
            F.sum(when(kind == kind_id, col("weight")).otherwise(0))
            for kind_id in KINDS
        )
        block_counts = array(
            *(ceil(weight / BLOCK_WEIGHT) for weight in weights)
        ).alias("blocks_by_kind")
        members_df = SideTable.of(
            members_df.groupBy("pool").agg(block_counts)
        ).joined_to(members_df.withColumn("kind", kind), "pool")

        def get_candidate_blocks(other_kind: int) -> Column:
            num_blocks = col("blocks_by_kind")[other_kind]
            block_ids = sequence(
                lit(other_kind), len(KINDS) * num_blocks - 1, lit(len(KINDS))
            )
            return when(
                (num_blocks > 0) & (col("kind").bitwiseAND(other_kind) == 0), block_ids
            ).otherwise(array())

        block = col("kind") + len(KINDS) * pmod(
            xxhash64("node"), get("blocks_by_kind", "kind")
        )
        candidate_blocks = array_remove(
            concat(*map(get_candidate_blocks, KINDS)), block
        )
        tiles = transform(
            candidate_blocks,
            lambda other: xxhash64(least(other, block), greatest(other, block)),
        )
        fits_one_tile = (
            least("blocks", sum(col("blocks_by_kind")[kind_id] for kind_id in KINDS))
            <= 2
        )
        return _assign_tiles(
            members_df, when(fits_one_tile, array(lit(0))).otherwise(tiles)
        )


def _is_wide() -> Column:
    return col("outer") > MAX_NARROW_BLOCKS


def _assign_tiles(members_df: DataFrame, tile_numbers: Column) -> DataFrame:
    exploded_df = members_df.withColumn("number", explode(tile_numbers))
    return exploded_df.select("node", xxhash64("pool", "number").alias("tile"))


def _find_shared_keys(rows: DataFrame, key: str) -> SideTable:
    """Return the keys shared by multiple distinct nodes, each with its minimum node id as `first`."""
    node_ranges_df = rows.groupBy(key).agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    return SideTable.of(node_ranges_df.where(col("first") < col("last")).drop("last"))


def _find_bucket_edges(corpus: _Corpus, bucket_members_df: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) that connect every pair of similar nodes sharing a bucket, directly or transitively."""
    pool_members_df = bucket_members_df.groupBy("node").agg(
        F.min("first").alias("pool"), F.max("weight").alias("weight")
    )
    edges_df = corpus.links(
        _CandidatePools(pool_members_df.withColumn("component", col("node"))).chain(0)
    )
    previous_width = float("inf")
    for seed in count(1):
        components = find_connected_components(SideTable.of(edges_df))
        edges_df = components.rows.toDF("a", "b")
        pools = _pool_unresolved_buckets(bucket_members_df, components)
        if not MAX_NARROW_BLOCKS < pools.widest <= previous_width / 2:
            break
        if seed == 1:
            corpus = corpus.only(pools.seats)
        edges_df = edges_df.union(corpus.links(pools.chain(seed)))
        previous_width = pools.widest

    if pools.widest > MAX_NARROW_BLOCKS:
        outliers = SideTable.of(
            corpus.aloof(pools.seats.where(_is_wide()).select("node").distinct())
        )
        return edges_df.union(corpus.links(pools.in_full(outliers)))
    return edges_df.union(corpus.links(pools.in_full())) if pools.widest else edges_df


def _pool_unresolved_buckets(
    bucket_members_df: DataFrame, components: SideTable
) -> _CandidatePools:
    """Pool buckets that still span multiple components by minimum component id, so few nodes end up in many pools."""
    joined_df = components.joined_to(bucket_members_df, "node", "left", hot=False)
    labelled_df = joined_df.select(
        "bucket", "node", "weight", coalesce("component", "node").alias("component")
    )
    unresolved_buckets = _find_shared_keys(
        labelled_df.select("bucket", col("component").alias("node")), "bucket"
    )
    grouped_members = unresolved_buckets.joined_to(labelled_df, "bucket").groupBy(
        col("first").alias("pool"), "node", "component"
    )
    return _CandidatePools(grouped_members.agg(F.max("weight").alias("weight")))
