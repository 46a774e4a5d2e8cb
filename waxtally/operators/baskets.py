"""Operators on baskets: small item sets from a vocabulary of any size, such as a release's or subscriber's genres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from waxtally.functions.lists import collect_sorted_set
from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join
from waxtally.scratch import stage, stage_with_metrics


def build_baskets(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Collect each owner's distinct items into a sorted `basket` array."""
    return df.groupBy(owner_col).agg(collect_sorted_set(item_col).alias("basket"))


def cooccurrence(df: DataFrame, weight: Column) -> DataFrame:
    """Sum the `weight` of the baskets that contain both `item` and `other`, for both orderings of each pair.

    Identical baskets are aggregated first, and pairs are partially aggregated before the shuffle, so the cost
    scales with the pairs that occur rather than with the size of the vocabulary.
    """
    basket = sort_array(array_distinct("basket")).alias("basket")
    baskets = df.where(size("basket") > 1).select(basket, weight.alias("weight"))
    return (
        baskets.groupBy("basket")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("item", explode("basket"))
        .withColumn("other", explode("basket"))
        .where(col("item") != col("other"))
        .groupBy("item", "other")
        .agg(F.sum("weight").alias("weight"))
    )


def frequent_itemsets(df: DataFrame, min_count: float) -> DataFrame:
    """Return each sorted set of `items` found in at least `min_count` baskets, with its `count` and total `weight`.

    Each iteration extends the itemsets by one item. Every frequent itemset carries its basket's remaining items in
    `rest`, and identical suffixes are merged. Every sum uses partial aggregation, so popular items cause no skew.
    """
    aggregates = F.sum("count").alias("count"), F.sum("weight").alias("weight")
    initial = {
        "items": F.slice("basket", 1, 0),
        "rest": sort_array(array_distinct("basket")),
        "count": lit(1),
    }
    prefixes, results = df.withColumns(initial), []
    while True:
        merged = stage(
            prefixes.where(size("rest") > 0).groupBy("items", "rest").agg(*aggregates)
        )
        candidates = merged.select("*", posexplode("rest")).withColumns(
            {
                "items": array_append("items", col("col")),
                "rest": F.slice("rest", col("pos") + 2, size("rest")),
            }
        )
        totals = candidates.groupBy("items").agg(*aggregates)
        frequent, metrics = stage_with_metrics(
            totals.where(col("count") >= min_count), sets=count("*")
        )
        results.append(frequent)
        if not metrics["sets"]:
            return union_all(results)
        prefixes = lookup_join(
            candidates, frequent.select("items"), "items", "left_semi"
        )
