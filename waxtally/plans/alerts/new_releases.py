"""New release alerts for genre followers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from waxtally import defaults
from waxtally.functions.lists import collect_sorted_list
from waxtally.functions.numbers import zero_if_null
from waxtally.operators.joins import lookup_join
from waxtally.operators.ranking import top_k
from waxtally.plans import star
from waxtally.scratch import stage
from waxtally.sources.store import open_tables


def new_release_alerts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.LAST_WEEK_START,
    last_day: date = defaults.DASHBOARD_DAY,
    per_subscriber: int = 3,
) -> DataFrame:
    """Return the best-selling new releases for each subscriber in the genres they follow.

    A release in a subscriber's top k is also in the top k of every followed genre that it belongs to.
    Ranking within each genre first therefore gives an exact result without joining a popular genre's
    followers to all of its releases.
    """
    tables = open_tables(spark, data_dir)
    sort_order = [desc("units"), "release_name", "release_id"]
    new_releases = (
        star.catalogue_totals(tables)
        .where(col("release_date").between(first_day, last_day))
        .select("release_id", "release_name", zero_if_null("units").alias("units"))
    )
    genre_releases = new_releases.join(tables.release_genres, "release_id")
    top_per_genre = top_k(
        genre_releases, ["genre_id"], sort_order, per_subscriber, with_ties=True
    )
    candidates = (
        lookup_join(
            tables.subscriber_genres,
            stage(top_per_genre.join(tables.genres, "genre_id")),
            "genre_id",
        )
        .repartition("subscriber_id")
        .groupBy("subscriber_id", "release_id", "release_name", "units")
        .agg(collect_sorted_list("genre_name").alias("matched_genres"))
    )
    top_per_subscriber = top_k(
        candidates, ["subscriber_id"], sort_order, per_subscriber
    )
    return top_per_subscriber.join(tables.subscribers, "subscriber_id").select(
        "subscriber_email",
        "pos",
        "release_id",
        "release_name",
        "units",
        "matched_genres",
    )
