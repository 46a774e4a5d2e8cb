import json
import os
from datetime import date
from pathlib import Path

import pytest

from tests.building import (
    RELEASE_DATE,
    parse_timestamp,
    make_feed_document,
    item,
    make_sale_rows,
    page,
)
from tests.comparing import (
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
    count_scanned_rows,
)
from tests.small_market import NEW_ITEM, MARKET_TABLES, MONDAY, TUESDAY
from waxtally.plans.ingest.extract import feed_extract
from waxtally.plans.ingest.transform import REJECTS
from waxtally.plans.warehouse import dimensions
from waxtally.plans.warehouse.compaction import compact_warehouse
from waxtally.plans.warehouse.detail import enrich_sales
from waxtally.plans.warehouse.genre_variants import merge_genre_variants
from waxtally.plans.warehouse.late_pages import get_event_outcomes, rejected_sale_retry
from waxtally.plans.warehouse.load import (
    WAITING_EVENTS,
    get_loaded_sale_details,
    load_landed_files,
    load_polls,
    get_loaded_sales,
)
from waxtally.plans.warehouse.repeats import repeated_sale_impact
from waxtally.plans.warehouse.stored_pages import PAGES, get_pages_for_urls
from waxtally.plans.warehouse.upserts import (
    name_dimensions_upsert,
    release_genre_upsert,
)
from waxtally.session import setting
from waxtally.sources.inbox import Inbox
from waxtally.sources.schemas import ITEM_PAGES, PLACE_NAMES, STAR_TABLES
from waxtally.sources.store import ROWS_PER_PAGE, Store
from waxtally.sources.tables import Tables
from waxtally.sql_specs import render_sql_spec


def snapshot_tables(store: Store) -> dict[str, list]:
    return {table.name: collect_sorted_rows(store.read(table)) for table in STAR_TABLES}


def test_load_recovers_from_crash_and_is_idempotent(
    spark, tables_of, out_dir, monkeypatch
):
    source = Tables(spark, tables_of(**MARKET_TABLES))
    load_polls(
        Store(spark, out_dir, copy_of=source),
        source.feed_polls.where("poll_id < 3"),
        source,
        "monday",
    )
    monday_snapshot = snapshot_tables(Store(spark, out_dir))

    refetched = (3, "https://moth.example/Fresh", TUESDAY, 200, page("drone"))
    source = Tables(
        spark,
        tables_of(
            **MARKET_TABLES | {"item_pages": [*MARKET_TABLES["item_pages"], refetched]}
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(dimensions, "add_genre_links", lambda *_: 1 / 0)
        load_polls(Store(spark, out_dir), source.feed_polls, source, "crash")
    assert snapshot_tables(Store(spark, out_dir)) == monday_snapshot

    store = Store(spark, out_dir)
    for batch_name in ("restart", "repeat"):
        load_polls(store, source.feed_polls, source, batch_name)
    assert collect_sorted_rows(store.ledger().select("version", "batch")) == [
        (1, "monday"),
        (2, "restart"),
    ]

    sales = (
        enrich_sales(store, get_loaded_sales(store))
        .orderBy("poll_id", "event_pos")
        .collect()
    )
    assert [(sale.artist_name, sale.country_name, sale.genres) for sale in sales] == [
        ("Moth", "Norland", ["Folk", "Hip-Hop"]),
        *[("Newcomer", "Newland", ["90S R&B", "Drone"])] * 2,
    ]
    assert sales[0].release_id == 5 and sales[1].release_id == sales[2].release_id > 6
    assert len({1, *(sale.sale_id for sale in sales)}) == 4
    assert collect_sorted_rows(store.artists.select("artist_name")) == [
        ("Moth",),
        ("Moth",),
        ("Newcomer",),
    ]
    assert {
        Path(file).parent.name for file in get_loaded_sales(store).inputFiles()
    } == {
        "sale_day=2025-12-29",
        "sale_day=2025-12-30",
    }

    rejected_event, rejected_document = collect_sorted_rows(store.read(REJECTS))
    assert rejected_document == (2, -1, "bad_document", "<html>Busy</html>", MONDAY)
    assert (
        rejected_event[:3] == (1, 2, "no_price")
        and json.loads(rejected_event[3])["items"][0]["artist_name"] == "Unpaid"
    )


class LandingZone:
    """Landing directories that receive polls and pages incrementally, and a warehouse that loads from them."""

    def __init__(self, source: Tables, base_dir: Path):
        self.source = source
        self.pages = Tables(source.spark, base_dir)
        self.polls = Inbox(source.spark, f"{base_dir}/landed polls")
        self.fetches = Inbox(source.spark, self.pages.path(ITEM_PAGES), ITEM_PAGES)
        self.store = Store(source.spark, f"{base_dir}/warehouse", copy_of=source)
        source.place_names.write.parquet(self.pages.path(PLACE_NAMES))

    def load(
        self,
        polls: str | None = None,
        fetches: str | None = None,
        day: date | None = None,
    ) -> list[tuple]:
        for inbox, predicate in ((self.polls, polls), (self.fetches, fetches)):
            if predicate:
                inbox.deliver(self.source.read(inbox.table).where(predicate), day)
        load_landed_files(self.store, self.polls, self.pages)
        return collect_sorted_rows(
            get_loaded_sale_details(self.store).select(
                "poll_id", "release_name", "sale_date"
            )
        )


def test_sale_waits_for_its_page_when_fetches_arrive_out_of_order(
    spark, tables_of, tmp_path
):
    landing = LandingZone(Tables(spark, tables_of(**MARKET_TABLES)), tmp_path)
    assert landing.load("true", "fetch_id = 2") == [
        (1, "Fresh", MONDAY),
        (3, "Fresh", TUESDAY),
    ]
    assert collect_sorted_rows(
        landing.store.read(WAITING_EVENTS).select("event_pos", "reason")
    ) == [(0, "no_page"), (2, "no_page")]

    # Corrupt the already ingested files, preserving size and mtime, so that any attempt to reread them fails.
    for file in (
        *Path(landing.polls.folder).rglob("part-*"),
        *Path(landing.fetches.folder).rglob("part-*"),
    ):
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    expected_sales = [(1, "Fresh", MONDAY), (1, "Tides", MONDAY), (3, "Fresh", TUESDAY)]
    assert landing.load(fetches="fetch_id = 1") == landing.load() == expected_sales
    assert (
        landing.store.state.version == 2
        and landing.store.read(WAITING_EVENTS).isEmpty()
    )
    outcomes = collect_sorted_rows(
        get_event_outcomes(landing.store).select("poll_id", "event_pos", "outcome")
    )
    assert outcomes == [
        (1, 0, "recovered"),
        (1, 1, "loaded"),
        (1, 2, "no_price"),
        (3, 0, "loaded"),
    ]


def test_late_arriving_poll_loads_once_with_its_original_date(
    spark, tables_of, tmp_path
):
    landing = LandingZone(Tables(spark, tables_of(**MARKET_TABLES)), tmp_path)
    assert landing.load("poll_id = 3", "true", date(2025, 12, 30)) == [
        (3, "Fresh", TUESDAY)
    ]
    expected_sales = [(1, "Fresh", MONDAY), (1, "Tides", MONDAY), (3, "Fresh", TUESDAY)]
    assert (
        landing.load("true", day=date(2026, 1, 5))
        == landing.load("true", day=date(2026, 1, 9))
        == expected_sales
    )


def test_page_lookup_scans_one_block_per_url_even_after_ten_refetches(
    spark, as_if_large, out_dir
):
    store = Store(spark, out_dir)
    urls_df = spark.range(30_000, numPartitions=1).selectExpr(
        "concat('https://shop.example/', id) AS url"
    )
    lookup_urls_df = urls_df.where("url LIKE '%/777' OR url LIKE '%/29999'")

    def load_and_measure_lookup(fetch_ids: range) -> int:
        batch = store.begin("fetches")
        for fetch_id in fetch_ids:
            page_exprs = (
                f"{fetch_id}L AS fetch_id",
                "DATE '2025-03-07' AS release_date",
                "array('Folk') AS genre_names",
            )
            batch.append(
                PAGES,
                urls_df.selectExpr("url", "xxhash64(url) AS url_hash", *page_exprs),
            )
        batch.commit()
        compact_warehouse(store)
        with setting(spark, "spark.sql.adaptive.enabled", False):
            pages_df = get_pages_for_urls(store, lookup_urls_df)
            scanned_rows = count_scanned_rows(pages_df)
        assert [row.fetch_id for row in pages_df.collect()] == [
            fetch_ids[-1]
        ] * 2 and store.read(PAGES).count() == 30_000
        return scanned_rows

    assert (
        max(load_and_measure_lookup(range(1)), load_and_measure_lookup(range(1, 11)))
        <= 2 * ROWS_PER_PAGE
    )


def test_daily_runs_join_each_sale_to_its_page_as_of_load_time(
    spark, as_if_large, tables_of
):
    friday = parse_timestamp("2026-01-02")
    fetches = [
        ("Tides", MONDAY, page("folk")),
        ("Fresh", MONDAY, page("early", released="soon")),
        ("Undated", TUESDAY, page(released="soon")),
        ("Tides", TUESDAY, page("later", released="1 May 2020")),
        ("Fresh", friday, page("drone")),
    ]
    pages = [
        (i, f"https://moth.example/{name}", fetched_at, 200, html)
        for i, (name, fetched_at, html) in enumerate(fetches)
    ]
    polls = [
        (
            1,
            MONDAY,
            make_feed_document(
                item(), NEW_ITEM, item("Undated"), item("Unfetched"), None
            ),
        )
    ]
    outcomes_df = rejected_sale_retry(
        spark, tables_of(**MARKET_TABLES | {"item_pages": pages, "feed_polls": polls})
    )
    assert collect_sorted_rows(
        outcomes_df.select(
            "event_pos", "outcome", "loaded_on", "sale_date", "release_date", "genres"
        )
    ) == [
        (0, "loaded", MONDAY.date(), MONDAY, RELEASE_DATE, ["Folk"]),
        (1, "recovered", friday.date(), MONDAY, RELEASE_DATE, ["Drone"]),
        (2, "no_release_date", None, None, None, None),
        (3, "no_page", None, None, None, None),
        (4, "no_item", None, None, None, None),
    ]


def test_late_page_outcomes_match_daily_revalidation_of_pending_events(
    spark, sample_dir
):
    validation_sql = f"""SELECT poll_id, event_pos, reason, release_date FROM ({render_sql_spec("feed_events")})
                 LEFT JOIN ({render_sql_spec("feed_rejects")}) USING (poll_id, event_pos)
                 LEFT JOIN ({render_sql_spec("feed_transform")}) USING (poll_id, event_pos)"""
    expected = {}
    arrival_date_exprs = {
        "feed_polls": "polled_at::DATE",
        "item_pages": "fetched_at::DATE",
    }
    with connect_duckdb(sample_dir) as connection:
        run_dates = connection.sql(
            " UNION ".join(
                f"SELECT {date_expr} FROM {table}"
                for table, date_expr in arrival_date_exprs.items()
            )
        )
        for (run_date,) in sorted(run_dates.fetchall()):
            for table, date_expr in arrival_date_exprs.items():
                full_table = connection.read_parquet(f"{sample_dir}/{table}.parquet")
                full_table.filter(f"{date_expr} <= '{run_date}'").create_view(table)
            for poll_id, event_pos, reason, release_date in connection.sql(
                validation_sql
            ).fetchall():
                previous_outcome = expected.get((poll_id, event_pos), [None])[0]
                if previous_outcome in (None, "no_page", "no_release_date"):
                    loaded_outcome = (
                        "recovered" if previous_outcome else "loaded",
                        run_date,
                        release_date,
                    )
                    expected[poll_id, event_pos] = (
                        (reason, None, None) if reason else loaded_outcome
                    )

    outcomes_df = rejected_sale_retry(spark, sample_dir)
    actual = collect_sorted_rows(
        outcomes_df.select(
            "poll_id", "event_pos", "outcome", "loaded_on", "release_date"
        )
    )
    assert actual == sort_rows(
        (*event, *outcome) for event, outcome in expected.items()
    )
    assert outcomes_df.selectExpr(
        "count(DISTINCT sale_id) = count(loaded_on) AND any(outcome = 'recovered')"
    ).first()[0]


def test_day_partition_is_written_in_parallel_and_compacted_to_one_file(
    spark, as_if_large, tables_of, out_dir
):
    polls = [
        (poll_id, MONDAY, make_feed_document(item(), item("Unfetched")))
        for poll_id in range(40)
    ]
    source = Tables(spark, tables_of(**MARKET_TABLES | {"feed_polls": polls}))
    store = Store(spark, out_dir, copy_of=source)

    def count_rows_and_files() -> list[tuple[int, int]]:
        return [
            (df.count(), len(df.inputFiles()))
            for df in (get_loaded_sales(store), store.read(WAITING_EVENTS))
        ]

    load_polls(store, source.feed_polls.where("poll_id > 0"), source, "most")
    assert all(
        row_count == 39 and file_count > 2
        for row_count, file_count in count_rows_and_files()
    )
    load_polls(store, source.feed_polls, source, "the last")
    compact_warehouse(store)
    assert count_rows_and_files() == [(40, 1), (40, 1)]


def test_load_does_not_recreate_merged_genre_variants(spark, tables_of, out_dir):
    variant_tables = {
        "genres": [(1, "Hip Hop"), (2, "Hip-Hop"), (3, "Hiphop")],
        "release_genres": [(2, 1)],
    }
    fetch = (1, "https://moth.example/Tides", MONDAY, 200, page("hip-hop", "hiphop"))
    source = Tables(
        spark, tables_of(**MARKET_TABLES | variant_tables | {"item_pages": [fetch]})
    )
    store = Store(spark, out_dir, copy_of=source)
    merge_genre_variants(store)
    load_polls(store, source.feed_polls, source, "after the merge")
    assert collect_sorted_rows(store.genres) == [(1, "Hip Hop")]
    assert collect_sorted_rows(store.release_genres) == [(2, 1), (5, 1)]


def test_same_event_in_two_polls_is_a_duplicate_but_similar_purchases_are_not(
    spark, tables_of
):
    polls = [
        (1, MONDAY, make_feed_document(item(), item(utc_date=1767002401.5))),
        (2, TUESDAY, make_feed_document(item(), NEW_ITEM)),
    ]
    existing_sales = make_sale_rows(
        *[("2025-12-01", 5, 2.0)] * 2, ("2025-12-01", 5, 6.0)
    )
    assert collect_sorted_rows(
        repeated_sale_impact(
            spark,
            tables_of(
                **MARKET_TABLES | {"feed_polls": polls, "sale_facts": existing_sales}
            ),
        )
    ) == [
        (date(2025, 12, 1), 3, 10.0, 0, 0.0, 1, 2.0, 25.0),
        (MONDAY.date(), 2, 14.0, 0, 0.0, 0, 0.0, 0.0),
        (TUESDAY.date(), 2, 14.0, 1, 7.0, 0, 0.0, 100.0),
    ]


@pytest.mark.parametrize("upsert", [name_dimensions_upsert, release_genre_upsert])
def test_upsert_is_idempotent(spark, tables_of, out_dir, upsert):
    input_dir = tables_of(**MARKET_TABLES)
    report = collect_sorted_rows(upsert(spark, input_dir, out_dir))
    snapshot = snapshot_tables(Store(spark, out_dir))
    assert collect_sorted_rows(upsert(spark, input_dir, out_dir)) == report
    assert snapshot_tables(Store(spark, out_dir)) == snapshot

    ids = {}
    for name in ("artists", "countries", "genres", "releases"):
        assert set(MARKET_TABLES[name]) <= set(snapshot[name])
        ids[name] = {row[0] for row in snapshot[name]}
        assert len(ids[name]) == len(snapshot[name])
    assert {release[3] for release in snapshot["releases"]} <= ids["artists"]
    assert all(
        release in ids["releases"] and genre in ids["genres"]
        for release, genre in snapshot["release_genres"]
    )


def test_malformed_documents_are_quarantined_with_raw_body(spark, tables_of, out_dir):
    feed_extract(spark, tables_of(**MARKET_TABLES), out_dir)
    quarantined_df = spark.read.parquet(f"{out_dir}/shelf=quarantine").select(
        "poll_id", "status", "body"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (2, "malformed", "<html>Busy</html>")
    ]
    readable_df = spark.read.parquet(f"{out_dir}/shelf=readable")
    assert collect_sorted_rows(
        readable_df.selectExpr("feed.events[0].items[0].artist_name")
    ) == [("Moth",), ("Newcomer",)]
