"""Extract genres, release dates and player ids from item pages.

A URL's page is its latest successful fetch. Fields are extracted map-side, so HTML is never shuffled,
and partial aggregation reduces even a frequently fetched URL to one row per task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    create_map,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    when,
)

from waxtally.functions import markup
from waxtally.functions.date_text import written_date
from waxtally.functions.lists import collect_sorted_set
from waxtally.functions.text import null_if_empty, title_case
from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join
from waxtally.operators.ranking import latest_per_key
from waxtally.operators.running import last_non_null, with_running_aggregates
from waxtally.scratch import stage
from waxtally.sources.tables import Tables

# Patterns for the release date in a page's meta description and the player ids in its HTML comments.
RELEASE_DATE_PATTERN = r"(?U)released\s([0-9]{1,2}\s[A-Za-z]+\s[0-9]{4})"
PLAYER_ID_PATTERNS = {"album_id": "album id ([0-9]+)", "track_id": "track id ([0-9]+)"}


def is_successful_fetch() -> Column:
    """Check whether a fetch returned HTTP 200."""
    return col("http_status") == 200


def extract_release_dates(fetches: DataFrame) -> DataFrame:
    """Return each page's `release_date`, the `date_text` it was parsed from, and a `has_description` flag."""
    return _select_page_fields(
        _with_release_date(fetches), "has_description", "date_text", "release_date"
    )


def page_details(fetches: DataFrame, place_names: DataFrame) -> DataFrame:
    """Return the page fields the loader needs: `release_date` and `genres` in their original spelling."""
    tags = _explode_tags(
        _select_page_fields(
            _with_anchors(_with_release_date(fetches)), "release_date", "anchors"
        ),
        place_names,
    )
    return tags.groupBy("url", "fetch_id", "release_date").agg(
        collect_sorted_set("genre_tag").alias("genres")
    )


def extract_player_ids(fetches: DataFrame) -> DataFrame:
    """Extract each page's first `album_id` and `track_id`. `player_id` prefers the album id, even on track pages."""
    id_cols = {
        name: regexp_extract("remarks", pattern, 1)
        for name, pattern in PLAYER_ID_PATTERNS.items()
    }
    with_comments = fetches.withColumn(
        "remarks", array_join(markup.comments("html"), "\n")
    )
    pages = _select_page_fields(with_comments.withColumns(id_cols), *id_cols).replace(
        "", None, list(id_cols)
    )
    return pages.withColumn("player_id", coalesce("album_id", "track_id"))


def page_genre_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's tags split into genres and places, plus the title-cased genre names to store."""
    tables = Tables(spark, data_dir)
    tags = _explode_tags(
        _select_page_fields(_with_anchors(tables.item_pages), "anchors"),
        tables.place_names,
    )
    return tags.groupBy("url", "fetch_id").agg(
        collect_sorted_set("genre_tag").alias("genre_tags"),
        collect_sorted_set("place_tag").alias("place_tags"),
        collect_sorted_set(title_case("genre_tag")).alias("genre_names"),
    )


def page_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's release date, with a status giving the reason if it is missing."""
    status = (
        when(col("release_date").isNotNull(), "ok")
        .when(col("date_text").isNotNull(), "bad_date")
        .when(col("has_description"), "no_date")
        .otherwise("no_description")
    )
    pages = extract_release_dates(Tables(spark, data_dir).item_pages)
    return pages.select(
        "url", "fetch_id", "date_text", "release_date", status.alias("status")
    )


def page_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album and track ids from each page's HTML comments, and the id its embedded player uses."""
    return extract_player_ids(Tables(spark, data_dir).item_pages)


def page_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres added to or removed from a page since its previous fetch. The loader never removes genres.

    Only fetches whose raw anchors differ from the previous fetch are decoded and compared.
    """
    tables = Tables(spark, data_dir)
    fetches = tables.item_pages.where(is_successful_fetch() & (col("html") != ""))
    fetches = stage(_with_anchors(fetches).select("url", "fetch_id", "anchors"))
    with_previous = with_running_aggregates(
        fetches,
        ["url"],
        ["fetch_id"],
        before=last_non_null(col("anchors"), ["fetch_id"]),
    )

    anchors_by_side = create_map(lit("now"), "anchors", lit("before"), "before.value")
    snapshots = with_previous.where(col("anchors") != col("before.value")).select(
        "fetch_id",
        "url",
        col("before.fetch_id").alias("previous_fetch_id"),
        explode(anchors_by_side).alias("side", "anchors"),
    )
    current, previous = (
        collect_sorted_set(when(col("side") == side, col("genre")))
        for side in ("now", "before")
    )
    return (
        _explode_tags(snapshots, tables.place_names)
        .withColumn("genre", title_case("genre_tag"))
        .groupBy("fetch_id", "url", "previous_fetch_id")
        .agg(
            array_except(current, previous).alias("gained"),
            array_except(previous, current).alias("lost"),
        )
        .where(size("gained") + size("lost") > 0)
    )


def place_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower-cased place names used to filter tags, flagging those that collide with a stored genre."""
    tables = Tables(spark, data_dir)
    places = tables.place_names.select(lower("place_name").alias("place"), "place_kind")
    genres = tables.genres.select(lower("genre_name").alias("place"), "genre_id")
    return (
        union_all([places, genres])
        .groupBy("place")
        .agg(
            collect_sorted_set("place_kind").alias("place_kinds"),
            count("place_kind").alias("source_rows"),
            (count("genre_id") > 0).alias("blocks_genre"),
        )
        .where(col("source_rows") > 0)
    )


def _select_page_fields(fetches: DataFrame, *fields: str) -> DataFrame:
    """Select `url`, `fetch_id` and the given fields from each URL's latest successful fetch."""
    return latest_per_key(
        fetches.where(is_successful_fetch()).select("url", "fetch_id", *fields),
        ["url"],
        "fetch_id",
    )


def _with_anchors(fetches: DataFrame) -> DataFrame:
    return fetches.withColumn("anchors", markup.extract_tag_anchors("html"))


def _with_release_date(fetches: DataFrame) -> DataFrame:
    return (
        fetches.withColumn("description", markup.extract_meta_description("html"))
        .withColumn("has_description", col("description") != "")
        .withColumn(
            "found",
            regexp_extract(
                markup.decode_entities("description"), RELEASE_DATE_PATTERN, 1
            ),
        )
        .withColumn("date_text", regexp_replace(null_if_empty("found"), r"(?U)\s", " "))
        .withColumn("release_date", written_date("date_text"))
    )


def _explode_tags(pages: DataFrame, place_names: DataFrame) -> DataFrame:
    """Explode `anchors` to one row per tag, classified as `genre_tag` or `place_tag`. Untagged pages keep one row."""
    places = place_names.select(lower("place_name").alias("place")).distinct()
    tags = pages.withColumn(
        "tag", explode_outer(markup.extract_visible_texts("anchors"))
    )
    joined = lookup_join(
        tags.withColumn("place", lower("tag")),
        places.withColumn("is_place", lit(True)),
        "place",
        "left",
    )
    is_place = col("is_place").isNotNull()
    return joined.withColumns(
        {
            "genre_tag": when(~is_place, col("tag")),
            "place_tag": when(is_place, col("tag")),
        }
    )
