"""Incremental load of landed polls and pages into the sales and dimension tables.

Each batch commits atomically, along with its processed files and poll ids. Only new files are read and
redelivered polls are skipped, so reruns and restarts are idempotent.

A page is fetched only after a poll references it, so the first sales of a new release arrive before their page. These
events are queued in a separate table with no expiry, and are revalidated by every batch that includes their page.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    when,
)

from waxtally.functions.money import cents, cents_to_dollars
from waxtally.functions.numbers import zero_if_null
from waxtally.operators import union_all
from waxtally.operators.ids import with_new_ids
from waxtally.operators.joins import lookup_join, prefilter_by_keys
from waxtally.plans.ingest import transform
from waxtally.plans.warehouse import dimensions
from waxtally.plans.warehouse.detail import enrich_sales, sold_releases
from waxtally.plans.warehouse.dimensions import ARTIST, COUNTRY, GENRE, SOLD_RELEASE_KEY
from waxtally.plans.warehouse.stored_pages import PAGES, add_pages, get_pages_for_urls
from waxtally.scratch import new_scratch_path, stage_with_metrics
from waxtally.session import run_concurrently
from waxtally.sources import feed
from waxtally.sources.inbox import EmptyInboxError, Inbox
from waxtally.sources.schemas import (
    ARTISTS,
    COUNTRIES,
    GENRES,
    ITEM_PAGES,
    RELEASES,
    SALES,
    Table,
)
from waxtally.sources.sinks import staged_days
from waxtally.sources.store import Batch, Store
from waxtally.sources.tables import Tables

# The sales table, plus lineage columns that trace each loaded sale to its source event and batch.
SALES_WITH_LINEAGE = Table(
    SALES.name,
    f"{SALES.ddl}, poll_id bigint, event_pos int, event_key binary, version bigint, recovered boolean",
    SALES.day,
    SALES.day_from,
    spread_by="sale_id",
)
LOADED_POLLS = Table("loaded_polls", "poll_id bigint", sorted_by="poll_id")
WAITING_EVENTS = Table(
    "waiting_events",
    f"poll_id bigint, event_pos int, polled_at timestamp_ntz, url string, reason string, event {feed.event_type()}",
    day="poll_day",
    day_from="polled_at",
    spread_by="poll_id",
)

SURROGATE_KEY_TABLES = (SALES, RELEASES, ARTISTS, GENRES, COUNTRIES)
SALE_ROW_COLUMNS = (
    *SOLD_RELEASE_KEY,
    "sale_date",
    "amount_paid_usd",
    "country",
    "genre_names",
    "recovered",
)
SALE_DETAIL_COLUMNS = (
    "sale_id",
    "sale_date",
    "sale_price",
    "country_name",
    *SOLD_RELEASE_KEY,
    "genres",
)


def write_batch(
    batch: Batch, polls: DataFrame | None, source: Tables
) -> dict[str, int]:
    """Write a batch without committing, using the item pages and places of `source`; return its metrics, if any."""

    def ingest_pages() -> tuple[int, list[DataFrame]]:
        count = _write_new_pages(batch, source)
        return count, (
            [_dequeue_ready_events(batch)]
            if count and batch.holds(WAITING_EVENTS)
            else []
        )

    (pages_read, retry_dfs), new_dfs, _ = run_concurrently(
        batch.spark,
        ingest_pages,
        lambda: [] if polls is None else [_get_new_events(batch, polls)],
        partial(batch.note_highest_ids, *SURROGATE_KEY_TABLES),
    )
    metrics = {"pages_read": pages_read} if pages_read else {}
    event_dfs = new_dfs + retry_dfs
    return (
        metrics | _write_events(batch, union_all(event_dfs)) if event_dfs else metrics
    )


def load_polls(
    store: Store, polls: DataFrame | None, source: Tables, batch_name: str
) -> None:
    """Load polls and any waiting events whose page has arrived as one batch. Skip the commit if nothing is new."""
    batch = store.begin(batch_name)
    batch.commit_if_changed(**write_batch(batch, polls, source))


def load_landed_files(
    store: Store, landing: Inbox, source: Tables, batch_name: str = "landed polls"
) -> None:
    """Like `load_polls`, but read the polls from the unprocessed files in a landing directory."""
    batch = store.begin(batch_name)
    batch.commit_if_changed(**write_batch(batch, landing.take_new(batch), source))


def require_polls(store: Store, landing: Inbox) -> None:
    """Raise `EmptyInboxError` if no poll has ever been loaded into the store."""
    if not store.holds(LOADED_POLLS):
        raise EmptyInboxError(f"No polls have landed in {landing.folder}")


def get_pending_days(store: Store, polls: DataFrame) -> list[tuple[date, DataFrame]]:
    """Return the polls not yet loaded as (day, polls) pairs, oldest first. The backlog is scanned once."""
    pending_polls = polls.join(store.read(LOADED_POLLS), "poll_id", "left_anti")
    return list(staged_days(pending_polls, "polled_at").items())


def load_backlog(store: Store, polls: DataFrame, source: Tables) -> None:
    """Load a backlog in one batch per poll day. Call again to resume after an interruption."""
    for day, daily_polls in get_pending_days(store, polls):
        load_polls(store, daily_polls, source, day.isoformat())


def get_daily_load_metrics(store: Store) -> DataFrame:
    """Aggregate the metrics of committed backlog batches by day."""

    def sum_metric(name: str) -> Column:
        return F.sum(col("figures")[name]).alias(name)

    batches = (
        store.ledger()
        .withColumn("batch_day", col("batch").try_cast("date"))
        .dropna(subset="batch_day")
    )
    return batches.groupBy("batch_day").agg(
        sum_metric("polls"),
        sum_metric("sales_added"),
        cents_to_dollars(sum_metric("cents_added")).alias("revenue_added"),
        *(
            sum_metric(f"{table.name}_added")
            for table in (COUNTRIES, ARTISTS, GENRES, RELEASES)
        ),
    )


def get_loaded_sales(store: Store) -> DataFrame:
    """Return the sales loaded from the feed, with their `poll_id` and `event_pos`."""
    return store.read_added(SALES_WITH_LINEAGE).where(col("poll_id").isNotNull())


def get_loaded_sale_details(store: Store) -> DataFrame:
    """Return `get_loaded_sales` enriched with dimension attributes."""
    sales = get_loaded_sales(store)
    return enrich_sales(store, sales, sold_releases(store, sales)).withColumn(
        "genres", array_distinct("genres")
    )


def feed_to_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land all polls, load them into a copy of the stored tables, and return the new sales as written."""
    source = Tables(spark, data_dir)
    landing = Inbox(spark, new_scratch_path(spark, "landing"))
    landing.deliver(source.feed_polls)
    store = Store(
        spark, out_dir or new_scratch_path(spark, "warehouse"), copy_of=source
    )
    load_landed_files(store, landing, source)
    require_polls(store, landing)
    return get_loaded_sale_details(store).select(
        "poll_id", "event_pos", *SALE_DETAIL_COLUMNS
    )


def feed_load_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery and return the daily load metrics, which match those of an uninterrupted run.

    The backlog is loaded day by day, and the last day is written but not committed. A new run then resumes
    from the persisted state alone, and the first day is redelivered.
    """
    source = Tables(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "warehouse")
    store = Store(spark, out_dir, copy_of=source)
    backlog = get_pending_days(store, source.feed_polls)
    for day, polls in backlog[:-1]:
        load_polls(store, polls, source, day.isoformat())
    for day, polls in backlog[-1:]:
        write_batch(store.begin(day.isoformat()), polls, source)

    restarted_store = Store(spark, out_dir, copy_of=source)
    load_backlog(restarted_store, source.feed_polls, source)
    for day, polls in backlog[:1]:
        load_polls(restarted_store, polls, source, day.isoformat())
    return get_daily_load_metrics(restarted_store)


def _write_new_pages(batch: Batch, source: Tables) -> int:
    fetches = Inbox(batch.spark, source.path(ITEM_PAGES), ITEM_PAGES).take_new(batch)
    return 0 if fetches is None else add_pages(batch, fetches, source.place_names)


def _get_new_events(batch: Batch, polls: DataFrame) -> DataFrame:
    """Return the events of polls not yet loaded. Only the batch's `poll_id` range is read from LOADED_POLLS."""
    events, id_range = stage_with_metrics(
        transform.explode_events(polls), first=F.min("poll_id"), last=F.max("poll_id")
    )
    loaded_polls = batch.read(LOADED_POLLS).where(
        col("poll_id").between(id_range["first"], id_range["last"])
    )
    return events.join(loaded_polls, "poll_id", "left_anti").withColumn(
        "recovered", lit(False)
    )


def _dequeue_ready_events(batch: Batch) -> DataFrame:
    """Remove and return the waiting events whose page arrived in this batch. Only their partitions are rewritten."""
    urls = batch.read_new(PAGES).select("url")
    ready_events = lookup_join(
        prefilter_by_keys(batch.read(WAITING_EVENTS), urls), urls, "url", "left_semi"
    )
    ready_events, metrics = stage_with_metrics(
        ready_events, days=collect_set(WAITING_EVENTS.day)
    )
    if days := metrics["days"]:
        batch.replace_parts(
            WAITING_EVENTS,
            lookup_join(
                batch.read_parts(WAITING_EVENTS, days), urls, "url", "left_anti"
            ),
            days,
        )
    retry_columns = {
        "status": lit("ok"),
        "unreadable_body": lit(None).cast("string"),
        "recovered": lit(True),
    }
    return ready_events.drop("url", "reason", WAITING_EVENTS.day).withColumns(
        retry_columns
    )


def _write_events(batch: Batch, events: DataFrame) -> dict[str, int]:
    """Validate events and route each to the sales, waiting or rejects table; return the ledger metrics, if any."""
    pages = get_pages_for_urls(batch, events.select(transform.event_page_url()))
    validated = transform.with_rejected_text(transform.validate_events(events, pages))
    is_waiting = transform.is_awaiting_page()
    is_poll_start = (col("event_pos") <= 0) & ~col("recovered")
    # Keep only the representation of each event that its target table stores.
    validated = validated.withColumn("rejected", when(~is_waiting, col("rejected")))
    event_key = when(isnull("reason"), feed.event_key())
    event_columns = (
        event_key.alias("event_key"),
        "url",
        when(is_waiting, col("event")).alias("event"),
    )
    validated, event_metrics = stage_with_metrics(
        validated.select(*transform.REJECTS.columns, *SALE_ROW_COLUMNS, *event_columns),
        polls=count_if(is_poll_start),
        events_retried=count_if("recovered"),
    )
    if not any(event_metrics.values()):
        return {}
    write_metrics, *_ = run_concurrently(
        batch.spark,
        lambda: _write_sales(batch, transform.filter_valid_events(validated)),
        lambda: batch.append(WAITING_EVENTS, validated.where(is_waiting)),
        lambda: batch.append(
            transform.REJECTS, transform.rejects(validated).where(~is_waiting)
        ),
        lambda: batch.append(LOADED_POLLS, validated.where(is_poll_start)),
    )
    return event_metrics | write_metrics


def _write_sales(batch: Batch, valid_events: DataFrame) -> dict[str, int]:
    """Upsert the dimensions that the valid events reference, write the events as sales, and return the metrics."""
    (artists_added, resolved_releases), countries_added, genres_added = (
        run_concurrently(
            batch.spark,
            lambda: (
                ARTIST.add_missing(batch, valid_events),
                dimensions.resolve_release_ids(batch, valid_events),
            ),
            lambda: COUNTRY.add_missing(batch, valid_events),
            lambda: GENRE.add_missing(batch, valid_events),
        )
    )
    sales_metrics, releases_added, _ = run_concurrently(
        batch.spark,
        lambda: _append_sales(batch, valid_events, resolved_releases),
        lambda: dimensions.insert_new_releases(batch, resolved_releases),
        lambda: dimensions.add_genre_links(batch, valid_events, resolved_releases),
    )
    return {
        "sales_added": sales_metrics["rows"],
        "cents_added": sales_metrics["cents"],
        "countries_added": countries_added,
        "artists_added": artists_added,
        "genres_added": genres_added,
        "releases_added": releases_added,
    }


def _append_sales(
    batch: Batch, events: DataFrame, releases: DataFrame
) -> dict[str, int]:
    sales = events.withColumnsRenamed(
        {"amount_paid_usd": "sale_price", "country": "country_name"}
    )
    sales = lookup_join(
        lookup_join(sales, releases, SOLD_RELEASE_KEY),
        COUNTRY.ids(batch, events),
        "country_name",
        "left",
    )
    sales = with_new_ids(
        sales, "sale_id", ["poll_id", "event_pos"], batch.marks["sale_id"]
    )
    revenue_cents = zero_if_null(F.sum(cents("sale_price")))
    metrics = batch.append(
        SALES_WITH_LINEAGE,
        batch.stamped(sales),
        highest=F.max("sale_id"),
        cents=revenue_cents,
    )
    batch.raise_mark("sale_id", metrics["highest"])
    return metrics
