"""Deduplication of genres that are spelling variants of the same tag, such as 'Hip-Hop' and 'Hip Hop'."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, desc, lit

from waxtally.functions.numbers import zero_if_null
from waxtally.functions.text import normalise_alphanumeric, null_if_empty
from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join
from waxtally.operators.ranking import top_k
from waxtally.plans.subscriptions.settling import settle_versions
from waxtally.scratch import new_scratch_path, stage
from waxtally.session import run_concurrently
from waxtally.sources.schemas import (
    DATED_GENRES,
    GENRES,
    RELEASE_GENRES,
    SUBSCRIBER_GENRES,
    Table,
)
from waxtally.sources.store import Snapshot, Store
from waxtally.sources.tables import Tables

# Maps each merged genre name to the id of its surviving genre.
MERGED_GENRES = Table("former_genres", GENRES.ddl)


def get_genre_aliases(tables: Snapshot) -> DataFrame:
    """Return the dated genres, plus each merged name with the `genre_id` of its survivor."""
    return union_all([tables.read(DATED_GENRES), tables.read(MERGED_GENRES)])


def resolve_genre_survivors(tables: Tables) -> DataFrame:
    """Map each genre to the `survivor_id` and `survivor_name` of its most used spelling.

    A name with no letters or digits normalises to an empty key, so it is never merged.
    """
    match_key = coalesce(
        null_if_empty(normalise_alphanumeric("genre_name")),
        concat(lit("#"), "genre_id"),
    )
    genres = tables.genres.withColumn("spelling", match_key)
    with_counts = genres.join(
        _count_links_per_genre(tables.release_genres, "releases"), "genre_id", "left"
    )
    survivors = top_k(
        with_counts, ["spelling"], [desc("releases"), "genre_name", "genre_id"], 1
    ).select(
        "spelling",
        col("genre_id").alias("survivor_id"),
        col("genre_name").alias("survivor_name"),
    )
    return genres.join(survivors, "spelling").drop("spelling")


def merge_genre_variants(store: Store) -> DataFrame:
    """Deduplicate genres and remap all links in a single commit. Return the genre-to-survivor mapping."""
    mapping = stage(resolve_genre_survivors(store))
    batch = store.begin("genre variants")
    settle_versions(batch)

    def remap_genre_ids(table: Table, df: DataFrame) -> None:
        remapped = lookup_join(df, mapping.drop("genre_name"), "genre_id").withColumn(
            "genre_id", col("survivor_id")
        )
        batch.replace(table, remapped.select(*table.columns).distinct())

    is_survivor = col("genre_id") == col("survivor_id")
    aliases = union_all(
        [store.read(MERGED_GENRES), mapping.where(~is_survivor).select(*GENRES.columns)]
    )
    run_concurrently(
        store.spark,
        lambda: batch.replace(GENRES, mapping.where(is_survivor)),
        lambda: remap_genre_ids(RELEASE_GENRES, store.release_genres),
        lambda: remap_genre_ids(SUBSCRIBER_GENRES, store.subscriber_genres),
        lambda: remap_genre_ids(MERGED_GENRES, aliases),
    )
    batch.commit()
    return mapping


def genre_variant_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge variants in a copy of the tables; return each genre's survivor with its release and follower counts."""
    store = Store(
        spark,
        out_dir or new_scratch_path(spark, "warehouse"),
        copy_of=Tables(spark, data_dir),
    )
    mapping = result = merge_genre_variants(store)
    links_by_metric = {
        "merged_releases": store.release_genres,
        "merged_followers": store.subscriber_genres,
    }
    for name, links in links_by_metric.items():
        survivor_counts = _count_links_per_genre(links, name).withColumnRenamed(
            "genre_id", "survivor_id"
        )
        result = result.join(survivor_counts, "survivor_id", "left")
    return result.select(
        *mapping.columns, *(zero_if_null(name).alias(name) for name in links_by_metric)
    )


def _count_links_per_genre(links: DataFrame, count_column: str) -> DataFrame:
    return links.groupBy("genre_id").agg(count("*").alias(count_column))
