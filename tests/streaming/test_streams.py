import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    RELEASE_DATE,
    parse_timestamp,
    make_feed_document,
    item,
    make_sale_rows,
)
from tests.by_hand import SubscriptionSimulator
from tests.comparing import assert_matches_spec, sort_rows, collect_sorted_rows
from tests.small_market import MARKET_TABLES
from waxtally.functions.times import unix_second
from waxtally.plans.warehouse.load import WAITING_EVENTS, get_loaded_sales
from waxtally.sources.inbox import Inbox
from waxtally.sources.schemas import (
    FEED_POLLS,
    ITEM_PAGES,
    PLACE_NAMES,
    SALES,
    STAR_TABLES,
    SUBSCRIPTION_CHANGES,
)
from waxtally.sources.store import Store
from waxtally.sources.tables import Tables
from waxtally.streaming.alerts import stream_alerts
from waxtally.streaming.feed_load import start_feed_load
from waxtally.streaming.genre_trending import (
    LEADERBOARD,
    GENRE_HOURS,
    start_genre_trending,
)
from waxtally.streaming.hourly_sales import HOURLY_SALES, start_hourly_sales
from waxtally.streaming.page_match import get_page_matches, start_page_match
from waxtally.streaming.replay import replay
from waxtally.streaming.subscriptions import stream_subscriptions


def crash_before_and_after_commit(monkeypatch, start_query) -> None:
    """Run the query twice, injecting a failure first just before the commit and then just after it."""
    original_publish = Store.publish

    def fail_before_commit(store, state):
        raise OSError("stopped by the test")

    def fail_after_commit(store, state):
        original_publish(store, state)
        fail_before_commit(store, state)

    for failing_publish in (fail_before_commit, fail_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Store, "publish", failing_publish)
            start_query().awaitTermination()


def run_with_crashes(spark, data_dir, tmp_path, monkeypatch, start_query) -> None:
    """Stream the sales out of order, injecting two crashes halfway through."""
    inbox = Inbox(spark, str(tmp_path / "inbox"), SALES)
    sales = Tables(spark, data_dir).sales
    inbox.deliver(sales.where("hash(sale_id) % 2 = 0"))
    crash_before_and_after_commit(monkeypatch, lambda: start_query(inbox.stream()))
    inbox.deliver(sales.where("hash(sale_id) % 2 <> 0"))
    start_query(inbox.stream()).awaitTermination()


def test_hourly_sales_are_counted_exactly_once_across_crashes(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    run_with_crashes(
        spark,
        odd_dir,
        tmp_path,
        monkeypatch,
        lambda sales: start_hourly_sales(sales, out_dir),
    )
    assert_matches_spec(
        Store(spark, out_dir).read(HOURLY_SALES), odd_dir, "stream_hourly_sales"
    )


def test_leaderboard_counts_once_across_crashes_and_evicts_old_hours(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    tables = Tables(spark, odd_dir)
    run_with_crashes(
        spark,
        odd_dir,
        tmp_path,
        monkeypatch,
        lambda sales: start_genre_trending(sales, tables, out_dir),
    )
    store = Store(spark, out_dir)
    assert_matches_spec(store.read(LEADERBOARD), odd_dir, "stream_genre_trending")
    assert (
        store.read(GENRE_HOURS).selectExpr("max(next_hour) - min(next_hour)").first()[0]
        < 48
    )


def test_running_stream_processes_new_sales(spark, odd_dir, tmp_path, out_dir):
    inbox = Inbox(spark, str(tmp_path / "inbox"), SALES)
    sales = Tables(spark, odd_dir).sales
    inbox.deliver(sales.where("sale_price < 1"))
    query = start_hourly_sales(inbox.stream(), out_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        inbox.deliver(sales.where("sale_price >= 1"))
        # Wait twice: a file listing started before the delivery can make the first call return early.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_spec(
        Store(spark, out_dir).read(HOURLY_SALES), odd_dir, "stream_hourly_sales"
    )


@pytest.mark.parametrize("deliveries", [1, 2])
def test_late_sales_do_not_reopen_finalized_hour(spark, tables_of, deliveries):
    sales = [
        ("2025-12-01 10:30", 1),
        ("2025-12-01 11:30", 1),
        *[("2025-12-01 10:40", 2)] * 3,
        ("2025-12-01 12:30", 1),
    ]
    data_dir = tables_of(
        sale_facts=make_sale_rows(*sales),
        releases=[
            (1, "Tides", RELEASE_DATE, 1, "album"),
            (2, "Night", RELEASE_DATE, 2, "album"),
        ],
        artists=[(1, "Moth"), (2, "Owl")],
    )
    assert collect_sorted_rows(stream_alerts(spark, data_dir, deliveries)) == [
        (parse_timestamp("2025-12-01 11:00"), "top_artist", "Moth", 1, 0)
    ]


def test_page_match_handles_late_pages_and_late_polls(
    spark, tables_of, tmp_path, out_dir
):
    url = "https://moth.example/Tides"
    polls = [
        (0, parse_timestamp("2025-12-29 23:50"), make_feed_document(item())),
        (1, parse_timestamp("2025-12-30 00:05"), make_feed_document(item())),
    ]
    fetches = [
        (fetch_id, url, parse_timestamp(time), 200, "")
        for fetch_id, time in enumerate(["2025-12-30 00:05", "2026-01-02"])
    ]
    source = Tables(spark, tables_of(feed_polls=polls, item_pages=fetches))
    poll_inbox, fetch_inbox = (
        Inbox(spark, str(tmp_path / table.name), table)
        for table in (FEED_POLLS, ITEM_PAGES)
    )

    def deliver_and_match(poll_filter: str, fetch_filter: str) -> list[tuple]:
        poll_inbox.deliver(source.feed_polls.where(poll_filter))
        fetch_inbox.deliver(source.item_pages.where(fetch_filter))
        start_page_match(
            poll_inbox.stream(), fetch_inbox.stream(), out_dir
        ).awaitTermination()
        return collect_sorted_rows(
            get_page_matches(Store(spark, out_dir)).select("poll_id", "fetch_id")
        )

    assert deliver_and_match("poll_id = 0", "false") == [(0, None)]
    assert deliver_and_match("false", "true") == [(0, 0)]
    assert deliver_and_match("poll_id = 1", "false") == [(0, 0), (1, 0)]


def test_fetches_in_reverse_order_give_the_same_matches(spark, odd_dir, out_dir):
    sort_keys = {FEED_POLLS: "poll_id", ITEM_PAGES: -unix_second("fetched_at")}
    replay(
        Tables(spark, odd_dir),
        sort_keys,
        lambda *streams: start_page_match(*streams, out_dir),
    )
    assert_matches_spec(
        get_page_matches(Store(spark, out_dir)), odd_dir, "stream_sale_page_match"
    )


def test_streamed_subscriptions_match_sequential_reference(spark, odd_dir):
    assert collect_sorted_rows(stream_subscriptions(spark, odd_dir)) == sort_rows(
        SubscriptionSimulator(odd_dir).accounts()
    )


def test_late_page_loads_pending_sales_without_new_poll(spark, tables_of, out_dir):
    market = Tables(spark, tables_of(**MARKET_TABLES))
    source = Tables(spark, f"{out_dir}-landed")
    Path(source.root).mkdir()
    for table in (*STAR_TABLES, PLACE_NAMES):
        shutil.copy(market.path(table), source.path(table))
    poll_inbox = Inbox(spark, f"{source.root}/polls")
    fetch_inbox = Inbox(spark, source.path(ITEM_PAGES), ITEM_PAGES)
    poll_inbox.deliver(market.feed_polls)

    def load_page_and_count(fetch_id: int) -> tuple[int, int]:
        fetch_inbox.deliver(market.item_pages.where(f"fetch_id = {fetch_id}"))
        start_feed_load(poll_inbox.stream(), source, out_dir).awaitTermination()
        return (
            get_loaded_sales(Store(spark, out_dir)).count(),
            Store(spark, out_dir).read(WAITING_EVENTS).count(),
        )

    assert [load_page_and_count(1), load_page_and_count(2)] == [(1, 2), (3, 0)]
