"""Link the best-selling tracks to their shop pages and players.

The star schema does not store URLs. The feed has one for every sold item, so a release's page is looked up by the
natural key that the loader uses to identify releases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from waxtally.functions.money import cents_to_dollars
from waxtally.functions.text import full_url
from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join, prefilter_by_keys
from waxtally.operators.ranking import first_by, top_k
from waxtally.plans import star
from waxtally.plans.ingest.pages import extract_player_ids, extract_release_dates
from waxtally.plans.warehouse.dimensions import SOLD_RELEASE_KEY, STORED_RELEASE_KEY
from waxtally.scratch import stage
from waxtally.sources import feed
from waxtally.sources.tables import Tables

TRACKS_PER_CHART = 3
ITEM_NAME_KEY = ("artist_name", "release_name", "release_type")


def shop_links(tables: Tables, releases: DataFrame) -> DataFrame:
    """Look up `shop_url` and `player_id` in the feed by SOLD_RELEASE_KEY. The result may include additional releases.

    Picks the most frequent URL among items that match the release's artist, title and type and whose page matches its
    release date; ties are broken by URL, ascending. Items are counted before any join, and only the pages they
    reference are parsed.
    """
    items = feed.explode_items(
        tables.feed_polls, "artist_name", "item_description", "item_type", "url"
    )
    items = items.select(
        "artist_name", "item_description", feed.release_type(), full_url("url")
    )
    candidate_items = prefilter_by_keys(
        items.toDF(*ITEM_NAME_KEY, "url"), releases.select(*ITEM_NAME_KEY)
    )
    url_counts = stage(candidate_items.dropna().groupBy(*ITEM_NAME_KEY, "url").count())

    fetches = prefilter_by_keys(tables.item_pages, url_counts.select("url"))
    pages = (
        extract_release_dates(fetches)
        .join(extract_player_ids(fetches), "url")
        .select("url", "release_date", "player_id")
    )
    candidate_links = lookup_join(url_counts, stage(pages), "url").withColumn(
        "link", struct("url", "player_id")
    )
    top_links = candidate_links.groupBy(*SOLD_RELEASE_KEY).agg(
        first_by("link", -col("count")).alias("link")
    )
    return top_links.select(
        *SOLD_RELEASE_KEY, col("link.url").alias("shop_url"), "link.player_id"
    )


def top_track_links(
    spark: SparkSession, data_dir: str, k: int = TRACKS_PER_CHART
) -> DataFrame:
    """Return the top `k` tracks by revenue for each 'genre' and 'artist', with links from the feed where available.

    Each release id is ranked separately. Ties are broken by title and then id, both ascending.
    """
    tables = Tables(spark, data_dir)
    tracks = stage(
        star.release_totals(tables, tables.sales).where(col("release_type") == "track")
    )
    release_genres = (
        lookup_join(tables.release_genres, tables.genres, "genre_id")
        .drop("genre_id")
        .distinct()
    )
    entries = [
        star.as_chart("genre", tracks.join(release_genres, "release_id"), "genre_name"),
        star.as_chart(
            "artist",
            lookup_join(tracks, star.non_compilation_artists(tables), "artist_id"),
            "artist_name",
        ),
    ]
    top_tracks = top_k(
        union_all(entries),
        ["chart", "entry_name"],
        [desc("cents"), "release_name", "release_id"],
        k,
    )
    top_tracks = top_tracks.select(
        "chart",
        "entry_name",
        "pos",
        "release_id",
        *STORED_RELEASE_KEY,
        cents_to_dollars("cents").alias("revenue")
    )
    with_artists = stage(lookup_join(top_tracks, tables.artists, "artist_id", "left"))
    return lookup_join(
        with_artists, stage(shop_links(tables, with_artists)), SOLD_RELEASE_KEY, "left"
    ).select(
        "chart",
        "entry_name",
        "pos",
        "release_id",
        "release_name",
        "revenue",
        "shop_url",
        "player_id",
    )
