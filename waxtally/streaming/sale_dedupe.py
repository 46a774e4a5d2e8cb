"""Deduplicate sales that are redelivered by overlapping polls and retries.

Duplicates can arrive arbitrarily late, so keys can never expire, and `dropDuplicates` would keep all sales
in executor state forever. The output table serves as the deduplication state instead. It is partitioned by
sale day, which all duplicates share, so a micro-batch reads only the partitions for the days it contains.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from waxtally.functions.times import to_day, from_unix_second
from waxtally.operators.joins import prefilter_by_keys
from waxtally.scratch import new_scratch_path, stage_with_metrics
from waxtally.sources import feed
from waxtally.sources.feed import ITEM_FIELDS, SALE_KEY_COLUMNS
from waxtally.sources.schemas import FEED_POLLS, Table
from waxtally.sources.store import Batch, Store
from waxtally.sources.tables import Tables
from waxtally.streaming.replay import DELIVERIES, replay
from waxtally.streaming.runner import start_stream

DISTINCT_SALES = Table(
    "distinct_sales",
    ", ".join(f"{name} {ITEM_FIELDS[name]}" for name in SALE_KEY_COLUMNS)
    + ", sale_day date",
    day="sale_day",
)


def start_sale_dedupe(
    polls: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each album or track sale to the distinct sales table the first time it arrives."""
    sales = (
        feed.extract_music_sales(polls, *SALE_KEY_COLUMNS)
        .where(col("utc_date").isNotNull())
        .select(*SALE_KEY_COLUMNS)
    )
    return start_stream("sale-dedupe", sales, _append_new_sales, out_dir, every)


def stream_sale_dedupe(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay all polls and return the distinct sales."""
    out_dir = new_scratch_path(spark, "distinct-sales")
    source = Tables(spark, data_dir)
    replay(
        source,
        {FEED_POLLS: "poll_id"},
        lambda polls: start_sale_dedupe(polls, out_dir),
        deliveries,
    )
    return Store(spark, out_dir).read(DISTINCT_SALES).select(*SALE_KEY_COLUMNS)


def _append_new_sales(batch: Batch, sales: DataFrame) -> dict[str, int]:
    sale_day = coalesce(to_day(from_unix_second("utc_date")), lit(date.max))
    incoming_sales, metrics = stage_with_metrics(
        sales.distinct().withColumn("sale_day", sale_day), days=collect_set("sale_day")
    )
    existing_sales = prefilter_by_keys(
        batch.read_parts(DISTINCT_SALES, metrics["days"]),
        incoming_sales.select("utc_date"),
    )
    new_sales = incoming_sales.subtract(existing_sales.select(*incoming_sales.columns))
    return {"sales_added": batch.append(DISTINCT_SALES, new_sales)["rows"]}
