"""Parsing of the sales feed: JSON documents of events, where each event is a purchase of one or more items.

A poll is one response from the feed, with an id and the time at which it was fetched.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    isnull,
    lit,
    md5,
    posexplode,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

# The fields of a feed item and their types.
ITEM_FIELDS = {
    "utc_date": "double",
    "artist_name": "string",
    "item_type": "string",
    "item_description": "string",
    "album_title": "string",
    "slug_type": "string",
    "track_album_slug_text": "string",
    "currency": "string",
    "amount_paid": "double",
    "item_price": "double",
    "amount_paid_usd": "double",
    "country": "string",
    "art_id": "bigint",
    "releases": "string",
    "package_image_id": "bigint",
    "url": "string",
    "country_code": "string",
    "amount_paid_fmt": "string",
    "art_url": "string",
}

# Deduplication key. Events have no id, so items that match on these fields are redeliveries of the same sale.
SALE_KEY_COLUMNS = ("utc_date", "url", "country", "amount_paid_usd", "item_description")

# Random per process, so that a response body cannot contain it and forge the end of its wrapper.
_SENTINEL = uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def event_type(item_fields: Iterable[str] = ITEM_FIELDS) -> str:
    """Return the DDL type of an event. Only the given item fields are parsed."""
    item_ddl = ", ".join(f"{name}: {ITEM_FIELDS[name]}" for name in item_fields)
    return f"struct<event_type: string, utc_date: double, items: array<struct<{item_ddl}>>>"


def build_feed_schema(item_fields: Iterable[str] = ITEM_FIELDS) -> str:
    """Return the DDL type of a document's `feed_data`."""
    metadata_ddl = (
        "start_date: bigint, end_date: bigint, data_delay_sec: int, server_time: bigint"
    )
    return f"struct<{metadata_ddl}, events: array<{event_type(item_fields)}>>"


def documents(polls: DataFrame, item_fields: Iterable[str] = ITEM_FIELDS) -> DataFrame:
    """Parse each poll, adding its `status` ('empty', 'malformed', 'no_feed' or 'ok') and, if ok, its `feed`.

    Spark's JSON parser stops after the first value and returns partial results for malformed input. To detect
    both cases, the body is parsed inside a wrapper whose trailing sentinel field is reached only if exactly one
    complete value precedes it. The rare document with a type mismatch is parsed again leniently, so that only
    the mismatched value is lost.
    """
    wrapped_body = concat(lit('{"values":['), "body", lit(f'],"seal":"{_SENTINEL}"}}'))
    feed_schema = build_feed_schema(item_fields)
    wrapper_schema = (
        f"values array<struct<feed_data: {feed_schema}>>, seal string, flaw string"
    )
    # Filters are not pushed down through a generator, so every body is parsed only once.
    parsed_df = polls.select(
        "*",
        inline(array(from_json(wrapped_body, wrapper_schema, _STRICT_JSON_OPTIONS))),
    )

    matches_schema = isnull("flaw")
    body_variant = try_parse_json("body")
    document = get("values", 0)
    is_single_value = (col("seal") == _SENTINEL) & (size("values") == 1)
    is_well_formed = (
        is_single_value
        & document.isNotNull()
        & (matches_schema | body_variant.isNotNull())
    )
    feed = when(matches_schema, document["feed_data"]).otherwise(
        try_variant_get(body_variant, "$.feed_data", feed_schema)
    )
    validated_df = parsed_df.withColumn("whole", is_well_formed).withColumn(
        "feed", when(col("whole"), feed)
    )

    has_events = col("feed.events").isNotNull()
    status = (
        when(has_events, "ok")
        .when(col("whole"), "no_feed")
        .when(col("body").rlike(r"(?U)\S"), "malformed")
        .otherwise("empty")
    )
    return validated_df.select(
        *polls.columns,
        status.alias("status"),
        when(has_events, col("feed")).alias("feed"),
    )


def events(polls: DataFrame, item_fields: Iterable[str]) -> DataFrame:
    """Return one row per `event` in each valid document, with its zero-based `event_pos`."""
    exploded_events = posexplode("feed.events").alias("event_pos", "event")
    return documents(polls, item_fields).select("poll_id", "polled_at", exploded_events)


def explode_items(polls: DataFrame, *item_fields: str) -> DataFrame:
    """Return one row per item of every event, with its zero-based `item_pos` and the requested fields."""
    exploded_items = posexplode("event.items").alias("item_pos", "item")
    event_columns = ("poll_id", "polled_at", "event_pos")
    return (
        events(polls, item_fields)
        .select(*event_columns, exploded_items)
        .select(*event_columns, "item_pos", "item.*")
    )


def extract_music_sales(polls: DataFrame, *item_fields: str) -> DataFrame:
    """Return the items the loader counts as sales: the first item of each event, if it is an album or a track."""
    event_columns = ("poll_id", "polled_at", "event_pos")
    first_item = get("event.items", 0).alias("item")
    items = (
        events(polls, ("item_type", *item_fields))
        .select(*event_columns, first_item)
        .select(*event_columns, "item.*")
    )
    return items.where(is_music())


def event_key() -> Column:
    """Return a 128-bit hash of the SALE_KEY_COLUMNS of an `event`'s first item, stable across redeliveries."""
    return unhex(
        md5(
            to_json(
                struct(
                    *(
                        get("event.items", 0)[name].alias(name)
                        for name in SALE_KEY_COLUMNS
                    )
                )
            )
        )
    )


def is_music() -> Column:
    """Return whether `item_type` is an album or a track, rather than merchandise or a bundle."""
    return release_type().isNotNull()


def release_type() -> Column:
    """Map `item_type` to 'album' or 'track', or to null for anything else."""
    return when(col("item_type") == "a", "album").when(col("item_type") == "t", "track")
