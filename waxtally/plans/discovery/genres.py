"""Genre co-occurrence analysis: community detection and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    product,
    size,
)

from waxtally.functions.numbers import zero_if_null
from waxtally.operators.baskets import cooccurrence, frequent_itemsets
from waxtally.operators.communities import detect_communities
from waxtally.operators.joins import lookup_join
from waxtally.operators.ranking import first_by
from waxtally.plans import star
from waxtally.scratch import stage, stage_with_metrics
from waxtally.sources.store import open_tables


def genre_scenes(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Cluster co-occurring genres into scenes, each named after its genre with the highest weighted degree.

    At convergence, neither moving one genre nor merging two scenes improves modularity by more than `tolerance`.
    """
    tables = open_tables(spark, data_dir)
    releases = star.genre_lists(tables).withColumnRenamed("genres", "basket")
    edges = cooccurrence(releases, lit(1))
    members = detect_communities(
        stage(edges.toDF("node", "neighbour", "weight")), tolerance
    )

    scenes = members.groupBy("community").agg(
        first_by("node", -col("strength")).alias("scene_name"),
        count("*").alias("scene_size"),
    )
    return members.join(scenes, "community").select(
        col("node").alias("genre_name"),
        col("strength").alias("total_weight"),
        "scene_name",
        "scene_size",
    )


def frequent_genre_sets(
    spark: SparkSession, data_dir: str, min_releases: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Return all frequent itemsets of two or more genres, with the units sold of the releases they tag.

    `lift` is the ratio of a set's observed support to its expected support if genres were independent.
    """
    tables = open_tables(spark, data_dir)
    releases = star.catalogue_totals(tables).join(
        star.genre_lists(tables), "release_id"
    )
    releases = releases.select(
        array_distinct("genres").alias("basket"), zero_if_null("units").alias("weight")
    )
    releases, metrics = stage_with_metrics(releases, tagged=count("*"))
    tagged_count = metrics["tagged"]
    itemsets = frequent_itemsets(
        releases, max(min_releases, round(min_share * tagged_count, 6))
    )
    itemsets = itemsets.toDF("genre_names", "release_count", "units").withColumn(
        "genre", explode("genre_names")
    )

    singletons = itemsets.where(size("genre_names") == 1).select(
        "genre", col("release_count").alias("own")
    )
    lift = col("release_count") / tagged_count / product(col("own") / tagged_count)
    multi_genre_sets = lookup_join(
        itemsets.where(size("genre_names") > 1), singletons, "genre"
    )
    return multi_genre_sets.groupBy("genre_names", "release_count", "units").agg(
        lift.alias("lift")
    )
