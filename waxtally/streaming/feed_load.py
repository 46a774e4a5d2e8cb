"""Streaming version of the load job: load polls on arrival, and pending sales once their item pages arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from waxtally.functions.money import cents_to_dollars
from waxtally.plans.warehouse.detail import enrich_releases, sold_releases
from waxtally.plans.warehouse.dimensions import SOLD_RELEASE_KEY
from waxtally.plans.warehouse.load import get_loaded_sales, write_batch
from waxtally.scratch import new_scratch_path
from waxtally.sources.inbox import Inbox
from waxtally.sources.schemas import FEED_POLLS, ITEM_PAGES, RELEASES
from waxtally.sources.store import Store
from waxtally.sources.tables import Tables
from waxtally.streaming.replay import DELIVERIES, replay
from waxtally.streaming.runner import start_stream


def start_feed_load(
    polls: DataFrame, source: Tables, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Load each micro-batch, plus pending events whose page has arrived, using the item pages in `source`.

    New fetches trigger a micro-batch just as polls do. Their rows are filtered out because the loader reads the new
    files itself, sharing its file tracking with scheduled loads. An empty warehouse starts as a copy of `source`.
    """
    fetches = Inbox(source.spark, source.path(ITEM_PAGES), ITEM_PAGES).stream()
    combined_stream = polls.unionByName(
        fetches.where("false").select(), allowMissingColumns=True
    )
    return start_stream(
        "feed-load",
        combined_stream,
        partial(write_batch, source=source),
        warehouse_dir,
        every,
        copy_of=source,
    )


def stream_feed_to_star(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay all polls into a copy of the stored tables and return the releases with new sales."""
    source = Tables(spark, data_dir)
    out_dir = new_scratch_path(spark, "warehouse")
    replay(
        source,
        {FEED_POLLS: "poll_id"},
        lambda polls: start_feed_load(polls, source, out_dir),
        deliveries,
    )

    store = Store(spark, out_dir, copy_of=source)
    releases_with_new_sales = enrich_releases(
        store, sold_releases(store, get_loaded_sales(store))
    )
    sale_counts = store.sales.groupBy("release_id").agg(count("*").alias("total_sales"))
    new_releases = store.read_added(RELEASES).select(
        "release_id", lit(True).alias("added")
    )
    return (
        releases_with_new_sales.join(sale_counts, "release_id")
        .join(new_releases, "release_id", "left")
        .select(
            *SOLD_RELEASE_KEY,
            col("added").isNotNull().alias("is_new"),
            col("units").alias("new_sales"),
            cents_to_dollars("cents").alias("new_revenue"),
            "total_sales",
            array_distinct("genres").alias("genres"),
        )
    )
