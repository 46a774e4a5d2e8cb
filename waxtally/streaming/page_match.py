"""Match each sale to the first fetch of its page within the loader's run time limit (`MAX_FETCH_DELAY`).

Spark's stream-stream join would pair every sale of a popular item with every fetch of its page, and drop late polls.
Instead, both streams are unioned into one timeline per URL and each sale takes the next fetch (a forward as-of join).

Polls and fetches can both arrive arbitrarily late. Matches are partitioned by poll day. New fetches trigger rematching
of the stored sales for their URLs and time ranges, and only the partitions they could match are rewritten.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from waxtally.functions.text import full_url
from waxtally.functions.times import to_day, unix_second
from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join
from waxtally.operators.running import RunningAggregate, with_running_aggregates
from waxtally.plans.ingest.pages import is_successful_fetch
from waxtally.scratch import new_scratch_path, stage, stage_with_metrics
from waxtally.session import run_concurrently
from waxtally.sources import feed
from waxtally.sources.schemas import FEED_POLLS, ITEM_PAGES, Table
from waxtally.sources.store import Batch, Store
from waxtally.sources.tables import Tables
from waxtally.streaming.replay import DELIVERIES, replay
from waxtally.streaming.runner import start_stream

MAX_FETCH_DELAY = timedelta(minutes=15)

SALE_EVENT_COLUMNS = ("poll_id", "event_pos", "full_url", "polled_at")
MATCHES = Table(
    "page_matches",
    "poll_id bigint, event_pos int, full_url string, polled_at timestamp_ntz, "
    "fetch_id bigint, fetched_at timestamp_ntz",
    day="poll_day",
    day_from="polled_at",
)
FETCHES = Table(
    "fetches",
    "full_url string, fetch_id bigint, fetched_at timestamp_ntz",
    day="fetch_day",
    day_from="fetched_at",
)


def start_page_match(
    polls: DataFrame, fetches: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Match a stream of polls with a stream of page fetches."""
    sales = (
        feed.extract_music_sales(polls, "url")
        .withColumn("full_url", full_url("url"))
        .select(*SALE_EVENT_COLUMNS)
        .dropna()
    )
    successful_fetches = (
        fetches.where(is_successful_fetch())
        .withColumnRenamed("url", "full_url")
        .select(*FETCHES.columns)
    )
    return start_stream(
        "page-match",
        union_all([sales, successful_fetches]),
        _match_arrivals,
        out_dir,
        every,
    )


def get_page_matches(store: Store) -> DataFrame:
    """Return each stored sale with its matching fetch, or nulls if the page was fetched too late or is pending."""
    return store.read(MATCHES).drop("polled_at", MATCHES.day)


def stream_sale_page_match(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay all polls and fetches, and return every sale with its matching fetch, if any."""
    out_dir = new_scratch_path(spark, "page-matches")
    sort_keys = {FEED_POLLS: "poll_id", ITEM_PAGES: unix_second("fetched_at")}
    replay(
        Tables(spark, data_dir),
        sort_keys,
        lambda *streams: start_page_match(*streams, out_dir),
        deliveries,
    )
    return get_page_matches(Store(spark, out_dir))


def _match_arrivals(batch: Batch, arrivals: DataFrame) -> None:
    match_window_start = col("fetched_at") - lit(MAX_FETCH_DELAY)
    arrivals, affected_days = stage_with_metrics(
        arrivals,
        polled=collect_set(to_day("polled_at")),
        served=array_union(
            collect_set(to_day(match_window_start)), collect_set(to_day("fetched_at"))
        ),
    )
    fetches = arrivals.where(col("fetch_id").isNotNull())
    match_windows = stage(
        fetches.groupBy("full_url").agg(
            F.min(match_window_start).alias("start"), F.max("fetched_at").alias("end")
        )
    )
    existing_matches = lookup_join(
        batch.read_parts(MATCHES, affected_days["served"]),
        match_windows,
        "full_url",
        "left",
    )
    needs_rematch = col("polled_at").between(col("start"), col("end")).eqNullSafe(True)

    fetch_days = {
        day + timedelta(days=offset)
        for day in (*affected_days["polled"], *affected_days["served"])
        for offset in (0, 1)
    }
    timeline = union_all(
        [
            existing_matches.where(needs_rematch).select(*SALE_EVENT_COLUMNS),
            arrivals,
            batch.read_parts(FETCHES, fetch_days),
        ]
    )
    new_matches = stage(_with_next_fetch(timeline))

    def write_matches() -> None:
        in_rewritten_partition = to_day("polled_at").isin(affected_days["served"])
        batch.replace_parts(
            MATCHES,
            union_all(
                [
                    existing_matches.where(~needs_rematch),
                    new_matches.where(in_rewritten_partition),
                ]
            ),
        )
        batch.append(MATCHES, new_matches.where(~in_rewritten_partition))

    run_concurrently(batch.spark, write_matches, lambda: batch.append(FETCHES, fetches))


def _with_next_fetch(sales_and_fetches: DataFrame) -> DataFrame:
    """Return each sale with the next fetch of its URL, or nulls if there is none within `MAX_FETCH_DELAY`."""
    timeline = sales_and_fetches.withColumn(
        "moment", coalesce("polled_at", "fetched_at")
    )
    fetch = when(col("fetch_id").isNotNull(), struct("fetched_at", "fetch_id"))
    # Sales have a null fetch_id, so they sort before fetches with the same timestamp.
    order_by = ["moment", "fetch_id", "poll_id", "event_pos"]
    with_next_fetch = with_running_aggregates(
        timeline,
        ["full_url"],
        order_by,
        next_fetch=RunningAggregate(F.min, fetch, ahead=True),
    )
    matching_fetch = when(
        col("next_fetch.fetched_at") <= col("polled_at") + lit(MAX_FETCH_DELAY),
        col("next_fetch"),
    )
    return (
        with_next_fetch.where(isnull("fetch_id"))
        .select(*SALE_EVENT_COLUMNS, matching_fetch.alias("match"))
        .select(*SALE_EVENT_COLUMNS, "match.*")
    )
