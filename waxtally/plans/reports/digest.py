"""Per-subscriber genre digest for the daily report."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from waxtally import defaults
from waxtally.functions.money import cents_to_dollars
from waxtally.functions.numbers import change_pct, zero_if_null
from waxtally.operators.joins import lookup_join
from waxtally.operators.ranking import top_k
from waxtally.plans import star
from waxtally.scratch import stage
from waxtally.sources.store import open_tables


def subscriber_genre_digest(
    spark: SparkSession, data_dir: str, day: date = defaults.REPORT_DAY
) -> DataFrame:
    """Return daily sales, day-over-day revenue change and top artist for each report subscriber and followed genre.

    Metrics are computed once per genre before being joined to subscribers.
    """
    tables = open_tables(spark, data_dir)
    releases = star.materialize_release_totals(tables, star.sales_on(tables, day))
    previous_releases = star.release_totals(
        tables, star.sales_on(tables, day - timedelta(days=1))
    )
    previous_totals = star.sum_by_genre(tables, previous_releases).select(
        "genre_name", col("cents").alias("previous")
    )
    artists = star.sum_by_genre_and_artist(tables, releases)
    top_artists = top_k(artists, ["genre_name"], [desc("cents"), "artist_name"], 1)

    genre_metrics = (
        tables.genres.join(star.sum_by_genre(tables, releases), "genre_name", "left")
        .join(previous_totals, "genre_name", "left")
        .join(top_artists.select("genre_name", "artist_name"), "genre_name", "left")
        .select(
            "genre_id",
            "genre_name",
            zero_if_null("units").alias("units"),
            cents_to_dollars("cents").alias("revenue"),
            change_pct(zero_if_null("cents"), "previous").alias("change_pct"),
            coalesce("artist_name", lit(star.NO_NAME)).alias("top_artist"),
        )
    )
    follows = tables.subscriber_genres.join(
        tables.subscribers.where("subscribe_report"), "subscriber_id"
    )
    return lookup_join(follows, stage(genre_metrics), "genre_id").select(
        "subscriber_email", "genre_name", "units", "revenue", "change_pct", "top_artist"
    )
