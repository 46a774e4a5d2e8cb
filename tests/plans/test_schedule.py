"""Tests for the hourly schedule. All email addresses are fictitious."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.building import (
    RELEASE_DATE,
    parse_timestamp,
    make_feed_document,
    item,
    make_sale_rows,
    page,
)
from tests.by_hand import SubscriptionSimulator
from tests.comparing import assert_same_rows, collect_sorted_rows, select
from waxtally.cli import main
from waxtally.plans.reports.archive import read_archived_report
from waxtally.plans.schedule.run import queued_messages, warehouse_schedule_run
from waxtally.plans.subscriptions.records import change_log
from waxtally.sources.inbox import Inbox
from waxtally.sources.schemas import FEED_POLLS, SUBSCRIPTION_CHANGES
from waxtally.sources.store import Store
from waxtally.sources.tables import Tables
from waxtally.sql_specs import render_sql_spec

HOUR = timedelta(hours=1)


def read_sales_and_genre_links(data_dir: str) -> tuple[list[tuple], dict]:
    """Return all sales as (time, release, artist, cents), and the effective time of each release-genre link."""
    cents_sql = "({}::DECIMAL(18, 2) * 100)::BIGINT"
    stored_sql = f"SELECT sale_date, release_id, artist, {cents_sql.format('sale_price')} FROM ({render_sql_spec('named_sales')})"
    sales = select(data_dir, f"{stored_sql} WHERE release_name IS NOT NULL")
    links = defaultdict(dict)
    for release, genre in select(
        data_dir,
        "SELECT release_id, genre_name FROM release_genres NATURAL JOIN genres",
    ):
        links[release][genre] = parse_timestamp("1970-01-01")
    loaded_sql = f"""SELECT sale_date, stored_id, artist_name, (release_name, release_date, release_type)::VARCHAR,
                 {cents_sql.format("amount_paid_usd")}, genre_names FROM ({render_sql_spec("accepted_sales")}) ORDER BY 1"""
    for sale_time, stored_id, artist, title, price, genres in select(
        data_dir, loaded_sql
    ):
        release = stored_id or (artist, title)
        sales.append(
            (
                sale_time,
                release,
                None if artist in ("Various", "Various Artists") else artist,
                price,
            )
        )
        links[release] = dict.fromkeys(genres, sale_time) | links[release]
    return sales, links


def reference_alerts(sales: list[tuple], links: dict, now) -> list[tuple]:
    recent = defaultdict(Counter)
    historic = defaultdict(Counter)
    revenue = defaultdict(Counter)
    for sale_time, release, artist, price in sales:
        if now - 48 * HOUR <= sale_time <= now:
            genres = [
                genre
                for genre, valid_from in links[release].items()
                if valid_from <= now
            ]
            for counts in (recent, historic) if sale_time <= now - HOUR else (recent,):
                counts["top_genre"].update(genres)
                counts["top_artist"].update([artist] * (artist is not None))
            for genre in genres * (artist is not None):
                revenue[genre][artist] += price

    def top_k(counts: Counter, k: int) -> list[str]:
        return sorted(counts, key=lambda name: (-counts[name], name))[:k]

    leaders = [
        (kind, *top_k(recent[kind], 1))
        for kind in recent
        if top_k(recent[kind], 1) != top_k(historic[kind], 1)
    ]
    growth = {
        genre: 100 * (recent["top_genre"][genre] - n) / n
        for genre, n in historic["top_genre"].items()
    }
    growth_alerts = [
        ("genre_growth", genre, pct, top_k(revenue[genre], 3))
        for genre, pct in growth.items()
        if pct > 20
    ]
    return [(*leader, None, None) for leader in leaders] + growth_alerts


def test_backfill_matches_hourly_reference(spark, sample_dir):
    (sales, links), history, expected = (
        read_sales_and_genre_links(sample_dir),
        SubscriptionSimulator(sample_dir).history(),
        [],
    )
    loaded_sql = (
        f"SELECT sale_date, amount_paid_usd FROM ({render_sql_spec('accepted_sales')})"
    )
    prices_sql = f"SELECT sale_date, sale_price FROM sale_facts UNION ALL {loaded_sql}"
    daily_sql = f"SELECT sale_date::DATE, count(*), sum(sale_price::DECIMAL(18, 2))::DOUBLE FROM ({prices_sql}) GROUP BY 1"
    totals = {day: metrics for day, *metrics in select(sample_dir, daily_sql)}
    for now in (
        parse_timestamp("2025-12-29") + hours * HOUR for hours in range(4 * 24 + 10)
    ):
        alerts = reference_alerts(sales, links, now)
        yesterday = (now - 24 * HOUR).date()
        for (
            email,
            _,
            valid_from,
            valid_to,
            wants_alerts,
            wants_report,
            genres,
        ) in history:
            if (valid_from or now) <= now < (valid_to or now + HOUR):
                for kind, topic, *details in alerts:
                    if topic in genres if kind == "genre_growth" else wants_alerts:
                        expected.append((now, kind, topic, email, *details, None, None))
                if wants_report and now.hour == 9:
                    report_name = f"daily_sales_report_{yesterday}"
                    expected.append(
                        (
                            now,
                            "daily_report",
                            report_name,
                            email,
                            None,
                            None,
                            *totals[yesterday],
                        )
                    )

    assert {row[1] for row in expected} >= {"genre_growth", "daily_report"}
    assert_same_rows(
        collect_sorted_rows(warehouse_schedule_run(spark, sample_dir)), expected
    )


def test_schedule_recovers_from_crash_after_alerts(
    spark, tables_of, tmp_path, out_dir, monkeypatch
):
    """Owl leads with two stored sales to Moth's one. Moth ties at 08:30 and wins the tie-break on name.

    Moth's album is only tagged Drone as of that poll. Owl's is tagged by the 09:30 poll, too late for the report.
    """
    early_email, on_time_email, deleted_email = (
        f"{name}@post.example" for name in ("early", "punctual", "leaver")
    )
    nine_am = parse_timestamp("2025-12-29 09:00")
    ten_am = parse_timestamp("2025-12-29 10:00")
    data_dir = tables_of(
        artists=[(1, "Moth"), (2, "Owl")],
        releases=[
            (1, "Tides", RELEASE_DATE, 1, "album"),
            (2, "Night", RELEASE_DATE, 2, "album"),
        ],
        sale_facts=make_sale_rows(
            ("2025-12-28 12:00", 1, 1.5), *[("2025-12-28 12:00", 2, 4.0)] * 2
        ),
        subscribers=[(1, deleted_email, True, True)],
        item_pages=[
            (1, f"https://moth.example/{title}", nine_am, 200, page("drone"))
            for title in ("Tides", "Night")
        ],
        feed_polls=[
            (1, parse_timestamp("2025-12-29 08:30"), make_feed_document(item())),
            (
                2,
                parse_timestamp("2025-12-29 09:30"),
                make_feed_document(item("Night", artist_name="Owl")),
            ),
        ],
        subscription_changes=[
            (
                1,
                parse_timestamp("2025-12-29 08:29"),
                early_email,
                "insert",
                True,
                True,
                ["Drone"],
            ),
            (2, nine_am, on_time_email, "insert", False, False, ["Drone"]),
            (3, ten_am, deleted_email, "delete", None, None, None),
        ],
    )
    for table in (FEED_POLLS, SUBSCRIPTION_CHANGES):
        Inbox(spark, f"{tmp_path}/{table.name}", table).deliver(
            Tables(spark, data_dir).read(table)
        )
    Store(spark, f"{tmp_path}/warehouse", copy_of=Tables(spark, data_dir)).begin(
        "copy"
    ).commit()
    command = f"schedule --warehouse {tmp_path}/warehouse --inbox {tmp_path} --pages {data_dir} --out {out_dir}".split()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("waxtally.plans.reports.daily.archive_report", lambda *_: 1 / 0)
        main([*command, "--since", "2025-12-29T08:00", "--until", "2025-12-29T09:00"])
    assert queued_messages(spark, out_dir).count() == 2
    main([*command, "--until", "2025-12-29T10:59"])

    messages = (
        queued_messages(spark, out_dir)
        .where("subject <> '' AND body <> ''")
        .drop("subject", "body")
    )
    assert_same_rows(
        collect_sorted_rows(messages),
        [
            (nine_am, "top_artist", "Moth", deleted_email, None, None, None, None),
            (
                nine_am,
                "genre_growth",
                "Drone",
                on_time_email,
                100.0,
                ["Moth"],
                None,
                None,
            ),
            (
                nine_am,
                "daily_report",
                "daily_sales_report_2025-12-28",
                deleted_email,
                None,
                None,
                3,
                9.5,
            ),
            (
                ten_am,
                "genre_growth",
                "Drone",
                on_time_email,
                25.0,
                ["Owl", "Moth"],
                None,
                None,
            ),
        ],
    )
    sections = read_archived_report(spark, f"{out_dir}/archive", date(2025, 12, 28))[
        "sections"
    ]
    assert {
        line["entry_name"]: line["amount"]
        for line in sections
        if line["section"] == "genres"
    } == {"Drone": 1.5}
    log = change_log(Store(spark, f"{tmp_path}/warehouse")).select(
        "change_id", "subscriber_email", "reason"
    )
    assert collect_sorted_rows(log) == [
        (1, early_email, "unknown_genre"),
        (2, on_time_email, None),
        (3, None, None),
    ]
