"""Completeness, reconciliation and latency checks for the polled feed and fetched pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    row_number,
    stack,
    struct,
    unix_date,
    when,
)

from waxtally.functions.money import cents, cents_to_dollars
from waxtally.functions.numbers import zero_if_null
from waxtally.functions.text import full_url
from waxtally.functions.times import (
    to_day,
    from_unix_second,
    hour_number,
    hour_start,
    unix_second,
)
from waxtally.operators.running import RunningAggregate, with_running_aggregates
from waxtally.plans.ingest.pages import is_successful_fetch
from waxtally.sources import feed
from waxtally.sources.tables import Tables

SECONDS_PER_DAY = 86_400


def page_fetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs of sold music that have no successful fetch, with their pending sale counts and revenue."""
    tables = Tables(spark, data_dir)
    sales_by_url = (
        feed.extract_music_sales(tables.feed_polls, "url", "amount_paid_usd")
        .groupBy(full_url("url").alias("full_url"))
        .agg(
            count("*").alias("waiting_events"),
            cents_to_dollars(F.sum(cents("amount_paid_usd"))).alias("waiting_revenue"),
            F.min("polled_at").alias("first_polled_at"),
        )
        .where(col("full_url").isNotNull())
    )
    fetch_stats = tables.item_pages.groupBy(col("url").alias("full_url")).agg(
        count("*").alias("fetches"),
        count_if(is_successful_fetch()).alias("successes"),
        max_by("http_status", "fetch_id").alias("last_status"),
    )
    pending = sales_by_url.join(fetch_stats, "full_url", "left").where(
        zero_if_null("successes") == 0
    )
    return pending.select(
        *sales_by_url.columns,
        zero_if_null("fetches").alias("failed_fetches"),
        "last_status",
    )


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncovered time gaps between polled windows. Sales in these gaps were missed."""
    windows = (
        feed.documents(Tables(spark, data_dir).feed_polls, item_fields=())
        .where(col("feed.end_date") > col("feed.start_date"))
        .groupBy(col("feed.start_date").alias("start"))
        .agg(F.max("feed.end_date").alias("end"))
    )
    coverage = with_running_aggregates(
        windows, [], ["start"], covered_until=RunningAggregate(F.max, col("end"))
    )
    return coverage.where(col("start") > col("covered_until")).select(
        from_unix_second("covered_until").alias("gap_start"),
        from_unix_second("start").alias("gap_end"),
        (col("start") - col("covered_until")).alias("gap_seconds"),
    )


def feed_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts and revenue per poll day, classified by how the loader handles each item.

    'later_item' and 'not_music' are skipped; 'first_seen' is a sale's first delivery and 'repeat' is any duplicate.
    Duplicates are pre-aggregated per day, so the window ranks one row per sale and day however many there are.
    """
    items = feed.explode_items(
        Tables(spark, data_dir).feed_polls, "item_type", *feed.SALE_KEY_COLUMNS
    )
    item_class = (
        when(col("item_pos") > 0, "later_item")
        .when(feed.is_music(), "repeat")
        .otherwise("not_music")
    )
    sale_key = when(col("item_class") == "repeat", struct(*feed.SALE_KEY_COLUMNS))
    daily_totals = (
        items.withColumn("item_class", item_class)
        .groupBy(
            "item_class", sale_key.alias("sale"), to_day("polled_at").alias("poll_day")
        )
        .agg(
            count("*").alias("items"),
            F.sum(cents("amount_paid_usd")).alias("cents"),
            F.min("poll_id").alias("first_poll"),
        )
    )

    # Reclassify one occurrence of each sale from 'repeat' to 'first_seen' on the day it was first polled.
    is_first_day = (
        row_number().over(Window.partitionBy("sale").orderBy("first_poll")) == 1
    )
    first_seen_count = (is_first_day & col("sale").isNotNull()).cast("bigint")
    class_totals = (
        daily_totals.withColumn("moved", first_seen_count)
        .groupBy("poll_day", "item_class")
        .agg(
            *(F.sum(name).alias(name) for name in ("items", "cents", "moved")),
            zero_if_null(F.sum(col("moved") * cents("sale.amount_paid_usd"))).alias(
                "moved_cents"
            ),
        )
    )
    remaining = (
        col("item_class"),
        col("items") - col("moved"),
        cents_to_dollars(col("cents") - col("moved_cents")),
    )
    first_seen = (lit("first_seen"), col("moved"), cents_to_dollars("moved_cents"))
    unpivoted = stack(lit(2), *remaining, *first_seen).alias(
        "item_class", "item_count", "revenue"
    )
    return class_totals.select("poll_day", unpivoted).where(col("item_count") > 0)


def feed_clock_lag(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 1800
) -> DataFrame:
    """Summarise, per poll hour, the lag in seconds between each sale's event time and the poll time assigned to it."""
    sales = feed.extract_music_sales(
        Tables(spark, data_dir).feed_polls, "utc_date"
    ).where(col("utc_date").isNotNull())
    lag = unix_second("polled_at") - floor("utc_date")
    is_different_day = floor(floor("utc_date") / SECONDS_PER_DAY) != unix_date(
        to_day("polled_at")
    )
    return sales.groupBy(hour_start(hour_number("polled_at")).alias("poll_hour")).agg(
        count("*").alias("item_count"),
        avg(lag).alias("mean_lag"),
        F.max(lag).alias("max_lag"),
        count_if(lag > late_after_seconds).alias("late_items"),
        count_if(is_different_day).alias("other_day_items"),
    )
