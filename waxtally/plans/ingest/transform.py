"""Validate feed events and transform the valid ones into sale rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    month,
    posexplode_outer,
    size,
    to_json,
    when,
    year,
)

from waxtally.functions.text import full_url, null_if_empty
from waxtally.operators.joins import lookup_join, sample_for_skew
from waxtally.plans.ingest.pages import page_details, extract_release_dates
from waxtally.scratch import new_scratch_path, stage
from waxtally.sources import feed
from waxtally.sources.schemas import Table
from waxtally.sources.tables import Tables

REJECTS = Table(
    "feed_rejects",
    "poll_id bigint, event_pos int, reason string, rejected string, polled_at timestamp_ntz",
)
SALE_FIELDS = (
    "item_type",
    "item_description",
    "album_title",
    "artist_name",
    "country",
    "amount_paid_usd",
    "url",
)
# A valid document with no events produces neither a sale nor a reject.
NO_EVENTS = "no_events"
# Required fields of an event's first item and its page, in validation order, mapped to the reject reason if null.
REJECT_REASON_BY_REQUIRED_FIELD = {
    "release_type": "not_music",
    "url": "no_url",
    "fetch_id": "no_page",
    "release_date": "no_release_date",
    "artist_name": "no_artist",
    "release_name": "no_title",
    "amount_paid_usd": "no_price",
}


def explode_events(
    polls: DataFrame, item_fields: Iterable[str] = feed.ITEM_FIELDS
) -> DataFrame:
    """Explode polls to one row per `event`, with its document's `status`.

    A document with no events, valid or not, produces one row with an `event_pos` of -1, so that every poll is
    accounted for.
    """
    return (
        feed.documents(polls, item_fields)
        .withColumn("unreadable_body", when(col("status") != "ok", col("body")))
        .select("*", posexplode_outer("feed.events").alias("event_pos", "event"))
        .drop("body", "feed")
        .fillna({"event_pos": -1})
    )


def validate_polls(
    polls: DataFrame, pages: DataFrame, item_fields: Iterable[str] = SALE_FIELDS
) -> DataFrame:
    """Run `validate_events` on all events in the polls."""
    skew_sample = feed.events(sample_for_skew(polls), ["url"]).select(event_page_url())
    return validate_events(explode_events(polls, item_fields), pages, skew_sample)


def validate_events(
    events: DataFrame, pages: DataFrame, skew_sample: DataFrame | None = None
) -> DataFrame:
    """Join each event's first item to its page and add a reject `reason`, which is null for valid sales.

    `pages` has one row per `url` with `fetch_id` and `release_date`.
    """
    items = (
        events.withColumn("item", get("event.items", 0))
        .select(*events.columns, "item.*")
        .withColumns(
            {
                "url": full_url("url"),
                "release_type": feed.release_type(),
                "sale_date": col("polled_at"),
            }
        )
        .withColumnRenamed("item_description", "release_name")
    )
    reason = (
        when(col("status") != "ok", "bad_document")
        .when(col("event_pos") < 0, NO_EVENTS)
        .when(isnull("event.items") | (size("event.items") == 0), "no_item")
    )
    for field, reason_code in REJECT_REASON_BY_REQUIRED_FIELD.items():
        reason = reason.when(isnull(field), reason_code)
    return lookup_join(items, pages, "url", "left", skew_sample).withColumn(
        "reason", reason
    )


def event_page_url() -> Column:
    """Return the full `url` of the first item in `event`, used as the join key to pages."""
    return full_url(get("event.items", 0)["url"]).alias("url")


def is_awaiting_page() -> Column:
    """Check whether a rejected event could still become a sale after a later fetch of its page."""
    return col("reason").isin(
        REJECT_REASON_BY_REQUIRED_FIELD["fetch_id"],
        REJECT_REASON_BY_REQUIRED_FIELD["release_date"],
    )


def with_rejected_text(validated: DataFrame) -> DataFrame:
    """Add `rejected`: the raw body of an invalid document, or the JSON of a rejected event."""
    payload = coalesce("unreadable_body", to_json("event"))
    return validated.withColumn("rejected", when(col("reason").isNotNull(), payload))


def rejects(validated: DataFrame) -> DataFrame:
    """Return the documents and events that failed validation."""
    return validated.where(col("reason") != NO_EVENTS)


def filter_valid_events(validated: DataFrame) -> DataFrame:
    """Return the events that passed validation and become sales."""
    return validated.where(isnull("reason"))


def feed_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one clean row per album or track sale whose page has a release date, with the page's genres.

    The sale date is the poll timestamp. Missing names and prices stay null here; the load step
    rejects them.
    """
    tables = Tables(spark, data_dir)
    validated = validate_polls(
        tables.feed_polls, stage(page_details(tables.item_pages, tables.place_names))
    )
    fallback_album_title = when(col("release_type") == "album", col("release_name"))
    return validated.dropna(subset=["release_type", "release_date"]).select(
        "poll_id",
        "event_pos",
        "release_type",
        "release_name",
        coalesce(null_if_empty("album_title"), fallback_album_title).alias(
            "album_title"
        ),
        "artist_name",
        "country",
        "amount_paid_usd",
        "genres",
        "release_date",
        "sale_date",
        year("sale_date").alias("sale_year"),
        month("sale_date").alias("sale_month"),
    )


def feed_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rejected documents and events to a new directory and return their reject reasons."""
    tables = Tables(spark, data_dir)
    validated = validate_polls(
        tables.feed_polls, extract_release_dates(tables.item_pages), feed.ITEM_FIELDS
    )
    output_tables = Tables(spark, out_dir or new_scratch_path(spark, "rejects"))
    rejects(with_rejected_text(validated)).select(*REJECTS.columns).write.parquet(
        output_tables.path(REJECTS)
    )
    return output_tables.read(REJECTS).select("poll_id", "event_pos", "reason")
