"""Validate and flatten landed feed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_size, col, lit, when

from waxtally.functions.numbers import zero_if_null
from waxtally.functions.text import full_url
from waxtally.functions.times import from_unix_second
from waxtally.scratch import new_scratch_path
from waxtally.sources import feed
from waxtally.sources.inbox import Inbox
from waxtally.sources.tables import Tables


def extract_documents(landing: Inbox, out_dir: str) -> DataFrame:
    """Parse landed documents, write them to a new directory partitioned by `shelf` in one pass, and read them back.

    `shelf=readable` holds the typed, nested `feed`; `shelf=quarantine` holds invalid documents with their `status`
    and raw body. Raises `EmptyInboxError` if nothing has landed.
    """
    is_valid = col("status") == "ok"
    documents = feed.documents(landing.read()).withColumns(
        {
            "body": when(~is_valid, col("body")),
            "shelf": when(is_valid, "readable").otherwise("quarantine"),
        }
    )
    documents.write.parquet(out_dir, partitionBy="shelf")
    return landing.spark.read.schema(documents.schema).parquet(out_dir)


def feed_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land and extract all polls; return each poll's status and, if valid, its window and event and item counts."""
    landing = Inbox(spark, new_scratch_path(spark, "landing"))
    landing.deliver(Tables(spark, data_dir).feed_polls)
    item_count = aggregate(
        "feed.events.items",
        lit(0).cast("bigint"),
        lambda acc, items: acc + zero_if_null(array_size(items)),
    )
    return extract_documents(
        landing, out_dir or new_scratch_path(spark, "documents")
    ).select(
        "poll_id",
        "status",
        from_unix_second("feed.start_date").alias("window_start"),
        from_unix_second("feed.end_date").alias("window_end"),
        "feed.data_delay_sec",
        array_size("feed.events.items").cast("bigint").alias("event_count"),
        item_count.alias("item_count"),
    )


def feed_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid documents to one row per item, with its event and item positions. Requires no shuffle."""
    passthrough_cols = (
        "artist_name",
        "item_description",
        "country",
        "currency",
        "amount_paid",
        "amount_paid_usd",
    )
    return feed.explode_items(
        Tables(spark, data_dir).feed_polls,
        "utc_date",
        "item_type",
        "url",
        *passthrough_cols,
    ).select(
        "poll_id",
        "event_pos",
        "item_pos",
        from_unix_second("utc_date").alias("item_time"),
        "item_type",
        feed.release_type().alias("release_type"),
        *passthrough_cols,
        full_url("url").alias("full_url"),
    )
