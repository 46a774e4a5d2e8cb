"""Genre sales trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from waxtally.functions.money import cents_to_dollars
from waxtally.functions.numbers import change_pct, zero_if_null
from waxtally.functions.times import week_start
from waxtally.plans import star
from waxtally.scratch import stage
from waxtally.sources.store import open_tables


def genre_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue, market share and week-over-week change for each genre with sales, including empty weeks.

    A sale counts toward each of its genres but only once toward the market, so a week's shares can sum to over 100%.
    """
    tables = open_tables(spark, data_dir)
    sales = tables.sales.withColumn("week_start", week_start("sale_day"))
    market_totals = stage(
        star.aggregate_sales(sales, "week_start").select(
            "week_start", col("cents").alias("market_cents")
        )
    )
    all_weeks = market_totals.agg(
        sequence(F.min("week_start"), F.max("week_start"), expr("INTERVAL 7 DAYS"))
    )

    genre_totals = star.sum_by_genre(
        tables, star.release_totals(tables, sales, "week_start"), "week_start"
    )
    by_week = map_from_entries(
        collect_list(struct("week_start", struct(*star.MEASURES)))
    )
    genre_weeks = (
        genre_totals.groupBy("genre_name")
        .agg(by_week.alias("by_week"))
        .withColumn("weeks", all_weeks.scalar())
        .withColumn("week_start", explode("weeks"))
        .select(
            "genre_name",
            "week_start",
            try_element_at("by_week", "week_start").alias("week"),
            try_element_at("by_week", date_sub("week_start", 7)).alias("before"),
        )
    )
    return genre_weeks.join(market_totals, "week_start", "left").select(
        "genre_name",
        "week_start",
        zero_if_null("week.units").alias("units"),
        cents_to_dollars("week.cents").alias("revenue"),
        zero_if_null(try_divide(col("week.cents") * 100.0, "market_cents")).alias(
            "share_pct"
        ),
        change_pct(zero_if_null("week.cents"), "before.cents").alias("change_pct"),
    )


def release_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare albums and tracks in each genre by release count, releases with sales, and revenue."""
    tables = open_tables(spark, data_dir)
    catalogue = star.catalogue_totals(tables).where(col("release_type").isNotNull())
    return star.sum_by_genre(
        tables, catalogue, "release_type", measures=star.CATALOGUE_MEASURES
    ).select(
        "genre_name",
        "release_type",
        "release_count",
        "sold_releases",
        zero_if_null("units").alias("units"),
        cents_to_dollars("cents").alias("revenue"),
        try_divide(cents_to_dollars("cents"), "units").alias("mean_price"),
    )
