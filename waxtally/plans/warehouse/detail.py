"""Denormalized sales with ids resolved to names, for tools that cannot join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from waxtally.functions.lists import empty_array_if_null
from waxtally.operators.joins import lookup_join, prefilter_by_keys
from waxtally.plans import star
from waxtally.scratch import new_scratch_path, stage
from waxtally.sources.schemas import Table
from waxtally.sources.sinks import DailyOutput
from waxtally.sources.store import open_tables
from waxtally.sources.tables import Tables

SALE_DETAILS = Table(
    "sale_details",
    "sale_id bigint, sale_date timestamp_ntz, sale_day date, hour_of_day int, sale_price double, "
    "country_name string, release_name string, release_date date, release_type string, artist_name string, "
    "genres array<string>",
    day="sale_day",
)


def enrich_releases(tables: Tables, subset: DataFrame | None = None) -> DataFrame:
    """Add `artist_name` and sorted `genres` to all releases, or only to `subset`, which should be cheap to re-read."""
    artists = (
        tables.artists
        if subset is None
        else prefilter_by_keys(tables.artists, subset.select("artist_id"))
    )
    with_artists = lookup_join(
        tables.releases if subset is None else subset, artists, "artist_id", "left"
    )
    return with_artists.join(
        star.genre_lists(tables, subset), "release_id", "left"
    ).withColumn("genres", empty_array_if_null("genres"))


def sold_releases(tables: Tables, sales: DataFrame) -> DataFrame:
    """Return the stored releases in `sales` with their `units` and `cents`; prefiltering avoids shuffling most others."""
    candidate_releases = prefilter_by_keys(tables.releases, sales.select("release_id"))
    return stage(
        star.aggregate_sales(sales, "release_id").join(candidate_releases, "release_id")
    )


def enrich_sales(
    tables: Tables, sales: DataFrame, releases: DataFrame | None = None
) -> DataFrame:
    """Join dimension names onto sales, keeping one row per sale. Unmatched ids produce null names.

    Artists and genres are joined to the releases first, so sales go through at most one large join. For a batch of
    sales, pass its `sold_releases` to avoid processing the rest of the catalogue.
    """
    with_releases = lookup_join(
        sales, stage(enrich_releases(tables, releases)), "release_id", "left"
    )
    return lookup_join(
        with_releases, tables.countries, "country_id", "left"
    ).withColumn("genres", empty_array_if_null("genres"))


def sale_detail_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all sales with their country, release, artist and genres, partitioned by day, and return the table."""
    tables = open_tables(spark, data_dir)
    output = DailyOutput(
        spark, out_dir or new_scratch_path(spark, "published"), SALE_DETAILS
    )
    output.replace_days(
        enrich_sales(tables, tables.sales).withColumn("hour_of_day", hour("sale_date"))
    )
    return output.read()
