"""Approximate distinct counts of releases and artists sold, using HyperLogLog sketches (typical error 1.6%)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    xxhash64,
)

from waxtally.functions.times import week_start
from waxtally.operators.joins import lookup_join
from waxtally.plans import star
from waxtally.scratch import new_scratch_path
from waxtally.sources.schemas import Table
from waxtally.sources.store import open_tables
from waxtally.sources.tables import Tables

REACH_SUMMARIES = Table(
    "artist_reach", "country_name string, sale_day date, units bigint, artists binary"
)
# Both settings correspond to 4,096 registers per sketch.
HLL_PRECISION = 12
MAX_DEVIATION = 0.02


def approx_genre_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and approximate distinct release and artist counts per genre and week.

    High volume from few releases indicates a single hit; from many releases, a genre-wide trend.
    """
    tables = open_tables(spark, data_dir)
    weekly_sales = star.aggregate_sales(
        tables.sales, "release_id", week_start("sale_day").alias("week_start")
    )
    genre_sales = weekly_sales.join(_artist_hashes(tables), "release_id").join(
        tables.release_genres, "release_id"
    )
    return (
        lookup_join(genre_sales, tables.genres, "genre_id")
        .groupBy("genre_name", "week_start")
        .agg(
            F.sum("units").alias("units"),
            approx_count_distinct("release_id", MAX_DEVIATION).alias(
                "distinct_releases"
            ),
            approx_count_distinct("artist_hash", MAX_DEVIATION).alias(
                "distinct_artists"
            ),
        )
    )


def build_reach_summaries(tables: Tables) -> DataFrame:
    """Aggregate `units` and an HLL sketch of `artists` (a few kilobytes at most) per country and day.

    Pre-aggregating by release, country and day would barely reduce the row count. Sales are therefore shuffled only
    for the join, where AQE splits partitions skewed by popular releases, and are then reduced to sketches map-side.
    """
    grouped = tables.sales.join(_artist_hashes(tables).dropna(), "release_id").groupBy(
        "country_id", "sale_day"
    )
    sketches = grouped.agg(
        count("*").alias("units"),
        hll_sketch_agg("artist_hash", HLL_PRECISION).alias("artists"),
    )
    by_country_name = sketches.join(tables.countries, "country_id").groupBy(
        "country_name", "sale_day"
    )
    return by_country_name.agg(
        F.sum("units").alias("units"), hll_union_agg("artists").alias("artists")
    )


def rolling_reach(summaries: DataFrame, days: int) -> DataFrame:
    """Return units and estimated distinct artists over a trailing window of `days` days for each summary row."""
    return (
        summaries.withColumn("days_later", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("country_name", date_add("sale_day", "days_later").alias("sale_day"))
        .agg(
            F.sum("units").alias("units"),
            hll_sketch_estimate(hll_union_agg("artists")).alias("distinct_artists"),
            F.min("days_later").alias("days_since_sale"),
        )
        .where(col("days_since_sale") == 0)
        .drop("days_since_sale")
    )


def approx_rolling_artist_reach(
    spark: SparkSession, data_dir: str, days: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Write daily summaries to a new directory and estimate each country's rolling reach from that output alone."""
    output_tables = Tables(spark, out_dir or new_scratch_path(spark, "summaries"))
    build_reach_summaries(open_tables(spark, data_dir)).write.parquet(
        output_tables.path(REACH_SUMMARIES)
    )
    return rolling_reach(output_tables.read(REACH_SUMMARIES), days)


def _artist_hashes(tables: Tables) -> DataFrame:
    """Return each release's nullable `artist_hash`, which is all a sketch needs. Same-name artists share a hash."""
    hashes = star.non_compilation_artists(tables).select(
        "artist_id", xxhash64("artist_name").alias("artist_hash")
    )
    return lookup_join(
        tables.releases.select("release_id", "artist_id"), hashes, "artist_id", "left"
    ).drop("artist_id")
