"""Artist sales trends. Artists are grouped by exact name, and compilations are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide, unix_date

from waxtally.functions.money import cents_to_dollars
from waxtally.functions.numbers import growth_pct, zero_if_null
from waxtally.functions.times import week_start
from waxtally.operators.ranking import top_k
from waxtally.plans import star
from waxtally.scratch import checkpoint
from waxtally.sources.store import open_tables


def rising_artists(
    spark: SparkSession, data_dir: str, min_units: int = 10, growth_factor: float = 2
) -> DataFrame:
    """Return the weeks in which an artist with no earlier weekly top-five entry grew units by at least `growth_factor`.

    The first week of the history is excluded because it has no previous week to compare against.
    """
    tables = open_tables(spark, data_dir)
    sales = tables.sales.withColumn("week_start", week_start("sale_day"))
    keys = ("week_start", "country_id")
    weekly_totals = checkpoint(
        star.sum_by_artist(
            tables, star.release_totals(tables, sales, *keys), *keys, measures=["units"]
        )
        .groupBy("artist_name", "week_start")
        .agg(
            F.sum("units").alias("units"), count("country_id").alias("buyer_countries")
        )
    )
    first_chart_weeks = (
        top_k(
            weekly_totals,
            ["week_start"],
            [desc("units"), "artist_name"],
            star.CHART_LENGTH,
        )
        .groupBy("artist_name")
        .agg(F.min("week_start").alias("first_charted"))
    )

    previous_week_window = (
        Window.partitionBy("artist_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        weekly_totals.withColumn(
            "previous_units", zero_if_null(F.sum("units").over(previous_week_window))
        )
        .where(
            (col("units") >= min_units)
            & (col("units") >= growth_factor * col("previous_units"))
        )
        .where(col("week_start") > sales.agg(F.min("week_start")).scalar())
        .join(first_chart_weeks, "artist_name", "left")
        .where(
            col("first_charted").isNull() | (col("first_charted") >= col("week_start"))
        )
        .select(
            "week_start",
            "artist_name",
            "units",
            "previous_units",
            growth_pct("units", "previous_units").alias("growth_pct"),
            "buyer_countries",
        )
    )


def artist_top_releases(
    spark: SparkSession, data_dir: str, per_type: int = 3
) -> DataFrame:
    """Return each artist's top albums and tracks by revenue, with their share of the artist's total revenue."""
    tables = open_tables(spark, data_dir)
    releases = star.materialize_release_totals(tables, tables.sales)
    artist_totals = star.sum_by_artist(tables, releases).select(
        "artist_name", col("cents").alias("artist_cents")
    )
    typed_releases = releases.where(col("release_type").isNotNull())
    title_totals = star.sum_by_artist(
        tables, typed_releases, "release_type", "release_name"
    )
    top_releases = top_k(
        title_totals,
        ["artist_name", "release_type"],
        [desc("cents"), "release_name"],
        per_type,
    )
    return top_releases.join(artist_totals, "artist_name").select(
        "artist_name",
        "release_type",
        "pos",
        "release_name",
        "units",
        cents_to_dollars("cents").alias("revenue"),
        try_divide("cents", "artist_cents").alias("revenue_share"),
    )
