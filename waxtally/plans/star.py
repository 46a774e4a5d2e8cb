"""Aggregate sales over the star schema by genre, artist, country and title.

Sales are always pre-aggregated by id before a join. A best-selling release therefore enters the join as a single row,
which avoids skew, and the many-to-many genre links fan out totals rather than individual sales.
"""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, count, desc, lit, struct, when

from waxtally.functions.lists import collect_sorted_list
from waxtally.functions.money import cents
from waxtally.functions.times import timestamp_literal
from waxtally.operators import literal_frame, union_all
from waxtally.operators.joins import is_broadcastable, lookup_join, prefilter_by_keys
from waxtally.operators.ranking import top_k
from waxtally.scratch import checkpoint
from waxtally.sources.tables import Tables

# Placeholder artist names used for compilations, excluded from artist rankings.
COMPILATIONS = ("Various Artists", "Various")
LEADER_OF_CHART = {
    "genres": "top_genre",
    "countries": "top_country",
    "artists": "top_artist",
    "albums": "top_album",
    "tracks": "top_track",
}
CHARTS = tuple(LEADER_OF_CHART)
CHART_LENGTH = 5
NO_NAME = "N/A"
MEASURES = ("units", "cents")
CATALOGUE_MEASURES = ("release_count", "sold_releases", *MEASURES)


def sales_on(
    tables: Tables, first_day: date, last_day: date | None = None
) -> DataFrame:
    """Return the sales for one calendar day or an inclusive date range."""
    return tables.sales.where(col("sale_day").between(first_day, last_day or first_day))


def sales_between(tables: Tables, start: datetime, end: datetime) -> DataFrame:
    """Return the sales between two timestamps, inclusive."""
    sales = sales_on(tables, start.date(), end.date())
    return sales.where(
        col("sale_date").between(timestamp_literal(start), timestamp_literal(end))
    )


def aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Count sale rows as `units` and sum their prices as `cents`."""
    return sales.groupBy(*keys).agg(
        count("*").alias("units"), F.sum(cents("sale_price")).alias("cents")
    )


def roll_up(
    totals: DataFrame, *keys: Column | str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum totals to the coarser grain given by `keys`."""
    return totals.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def non_compilation_artists(tables: Tables) -> DataFrame:
    """Return all artists except the compilation placeholders."""
    return tables.artists.where(~col("artist_name").isin(*COMPILATIONS))


def with_releases(tables: Tables, totals: DataFrame) -> DataFrame:
    """Join per-release totals to the releases table on `release_id`, dropping unmatched rows."""
    return totals.join(tables.releases, "release_id")


def release_totals(tables: Tables, sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Return `units` and `cents` per key and stored release, with the release's columns."""
    return with_releases(tables, aggregate_sales(sales, "release_id", *keys))


def materialize_release_totals(
    tables: Tables, sales: DataFrame, *keys: Column | str
) -> DataFrame:
    """Return `release_totals` with the aggregation eagerly checkpointed.

    Spark reuses a scan only between consumers that read exactly the same columns.
    """
    return with_releases(
        tables, checkpoint(aggregate_sales(sales, "release_id", *keys))
    )


def catalogue_totals(tables: Tables) -> DataFrame:
    """Return every stored release, including unsold ones, with its all-time `CATALOGUE_MEASURES`."""
    releases = tables.releases.join(
        aggregate_sales(tables.sales, "release_id"), "release_id", "left"
    )
    has_sales = col("units").isNotNull().cast("int")
    return releases.withColumns({"release_count": lit(1), "sold_releases": has_sales})


def sum_by_name(
    totals: DataFrame,
    dimension: DataFrame,
    *keys: str,
    measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Join `totals` to a `dimension` table of (id, name) and aggregate by name and `keys`.

    If the dimension is too large to broadcast, the totals are pre-aggregated by id so that a hot key
    cannot skew the join.
    """
    id_column, name_column = dimension.columns
    if is_broadcastable(dimension):
        dimension = broadcast(dimension)
    else:
        totals = roll_up(totals, id_column, *keys, measures=measures)
    return roll_up(
        totals.join(dimension, id_column), name_column, *keys, measures=measures
    )


def sum_by_artist(
    tables: Tables, releases: DataFrame, *keys: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum release totals by `artist_name`, excluding compilations."""
    return sum_by_name(
        releases, non_compilation_artists(tables), *keys, measures=measures
    )


def sum_by_genre(
    tables: Tables, releases: DataFrame, *keys: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum release totals by `genre_name`; a release counts in full toward each of its genres."""
    return sum_by_name(
        releases.join(tables.release_genres, "release_id"),
        tables.genres,
        *keys,
        measures=measures
    )


def sum_by_genre_and_artist(
    tables: Tables, releases: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum release totals by `genre_name` and `artist_name`."""
    genre_totals = sum_by_genre(tables, releases, "artist_id", measures=measures)
    return sum_by_artist(tables, genre_totals, "genre_name", measures=measures)


def by_country(tables: Tables, sales: DataFrame, *keys: str) -> DataFrame:
    """Sum sales by `country_name`."""
    return sum_by_name(
        aggregate_sales(sales, "country_id", *keys), tables.countries, *keys
    )


def as_chart(chart: Column | str, totals: DataFrame, name_column: str) -> DataFrame:
    """Add a `chart` label to the totals and rename `name_column` to `entry_name`."""
    return totals.withColumn("chart", lit(chart)).withColumnRenamed(
        name_column, "entry_name"
    )


def chart_totals(tables: Tables, sales: DataFrame, *keys: str) -> DataFrame:
    """Return `units` and `cents` per key, `chart` and `entry_name`.

    A sale with no match in a chart's dimension is excluded from that chart only. The four release-based charts share
    one scan and one shuffle of the sales.
    """
    countries = as_chart("countries", by_country(tables, sales, *keys), "country_name")
    return union_all(
        [release_charts(tables, release_totals(tables, sales, *keys), *keys), countries]
    )


def release_charts(tables: Tables, releases: DataFrame, *keys: str) -> DataFrame:
    """Compute the `chart_totals` for genres, artists, albums and tracks from release totals."""
    title_totals = roll_up(
        releases.where(col("release_type").isin("album", "track")),
        "release_type",
        "release_name",
        *keys
    )
    charts = [
        as_chart("genres", sum_by_genre(tables, releases, *keys), "genre_name"),
        as_chart("artists", sum_by_artist(tables, releases, *keys), "artist_name"),
        as_chart(concat("release_type", lit("s")), title_totals, "release_name").drop(
            "release_type"
        ),
    ]
    return union_all(charts)


def top_entries(
    totals: DataFrame, *keys: str, by: str = "cents", k: int = CHART_LENGTH
) -> DataFrame:
    """Return the top `k` entries per chart with their rank as `pos`, breaking ties by ascending name."""
    return top_k(totals, [*keys, "chart"], [desc(by), "entry_name"], k)


def with_placeholder_entries(totals: DataFrame) -> DataFrame:
    """Add a placeholder with a null name and `units` to each chart; it ranks first only if the chart is empty."""
    return union_all([totals, literal_frame(totals.sparkSession, "chart", CHARTS)])


def pivot_leaders(
    totals: DataFrame, *keys: str, charts: Collection[str] = CHARTS
) -> DataFrame:
    """Pivot to one row per key, with a struct column per chart holding its leader's `entry_name` and totals."""
    leader = struct("entry_name", *MEASURES)
    columns = (
        F.max(when(col("chart") == chart, leader)).alias(chart) for chart in charts
    )
    return top_entries(totals, *keys, k=1).groupBy(*keys).agg(*columns)


def genre_lists(tables: Tables, releases: DataFrame | None = None) -> DataFrame:
    """Return the sorted `genres` for each `release_id` that has any.

    If given, `releases` is only a prefilter: the result may still include other releases.
    """
    links = (
        tables.release_genres
        if releases is None
        else prefilter_by_keys(tables.release_genres, releases.select("release_id"))
    )
    links = lookup_join(links, tables.genres, "genre_id")
    return links.groupBy("release_id").agg(
        collect_sorted_list("genre_name").alias("genres")
    )


def followers_by_genre(tables: Tables) -> DataFrame:
    """Count `followers` per `genre_name`, omitting genres with none."""
    follower_counts = tables.subscriber_genres.groupBy("genre_id").agg(
        count("*").alias("followers")
    )
    return sum_by_name(follower_counts, tables.genres, measures=["followers"])
