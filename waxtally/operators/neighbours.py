"""Approximate nearest neighbour search over sets, without comparing all pairs.

Sorting by MinHash signature tends to make similar sets adjacent (Bawa, Condie and Ganesan, "LSH Forest",
WWW 2005). Each set is compared with its neighbours in many such sort orders, so the cost is linear even when
thousands of sets are similar. The number of sort orders is not fixed: more are added until the results converge.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from waxtally.functions.numbers import zero_if_null
from waxtally.operators import union_all
from waxtally.operators.joins import num_shuffle_partitions
from waxtally.operators.ranking import top_k
from waxtally.operators.running import last_non_null, with_running_aggregates
from waxtally.scratch import checkpoint_with_metrics, stage

ORDERS_PER_PASS = 20
SIGNATURE_LENGTH = 4


def nearest_sets(baskets: DataFrame, k: int, min_gain: float = 0.05) -> DataFrame:
    """Return up to `k` `neighbour` rows for each `owner` of a `basket`, with `pos` and exact Jaccard `similarity`.

    Stops after the first pass whose relative gain in the total top-k similarity is at most `min_gain`.
    """
    # Each row is about to be replicated once per sort order, so use more partitions than the input size needs.
    baskets = stage(
        baskets.select("owner", "basket").repartition(
            num_shuffle_partitions(baskets), "owner"
        )
    )
    previous_pairs, previous_total = [], 0.0
    for first_seed in count(0, ORDERS_PER_PASS):
        # An owner has at most two pairs per sort order, so partitioning by owner causes no skew.
        pairs = (
            union_all([_adjacent_pairs(baskets, first_seed), *previous_pairs])
            .repartition("owner")
            .distinct()
        )
        top_pairs = top_k(pairs, ["owner"], [desc("similarity"), "neighbour"], k)
        top_pairs, metrics = checkpoint_with_metrics(
            top_pairs, total=zero_if_null(F.sum("similarity"))
        )
        if metrics["total"] - previous_total <= min_gain * metrics["total"]:
            return top_pairs
        previous_pairs = [top_pairs.drop("pos")]
        previous_total = metrics["total"]


def _adjacent_pairs(baskets: DataFrame, first_seed: int) -> DataFrame:
    seeds = explode(sequence(lit(first_seed), lit(first_seed + ORDERS_PER_PASS - 1)))
    hashes = sort_array(transform("basket", lambda item: xxhash64("order", item)))
    signature = {
        f"hash_{index}": get("hashes", index) for index in range(SIGNATURE_LENGTH)
    }
    hashed = (
        baskets.withColumn("order", seeds)
        .withColumn("hashes", hashes)
        .withColumns({**signature, "lot": xxhash64("order", "owner")})
        .drop("hashes")
    )

    bucket_col, *sort_cols = *signature, "lot"
    lagged = with_running_aggregates(
        hashed,
        ["order", bucket_col],
        sort_cols,
        before=last_non_null(struct("owner", "basket"), sort_cols),
    )
    previous = col("before.value")
    overlap = size(array_intersect("basket", previous["basket"]))
    pairs = stack(lit(2), "owner", previous["owner"], previous["owner"], "owner").alias(
        "owner", "neighbour"
    )
    return (
        lagged.where(previous.isNotNull())
        .withColumn(
            "similarity",
            overlap / (size("basket") + size(previous["basket"]) - overlap),
        )
        .select(pairs, "similarity")
    )
