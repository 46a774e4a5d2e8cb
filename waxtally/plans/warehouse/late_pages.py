"""Loading with late-arriving pages, which in production land after the polls that reference them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join, sample_for_skew
from waxtally.plans.ingest.transform import REJECTS
from waxtally.plans.warehouse.load import (
    SALE_DETAIL_COLUMNS,
    WAITING_EVENTS,
    get_loaded_sale_details,
    load_landed_files,
    get_loaded_sales,
)
from waxtally.scratch import new_scratch_path, stage, new_staging_path, temporary_stages
from waxtally.session import run_concurrently
from waxtally.sources.inbox import Inbox
from waxtally.sources.schemas import ITEM_PAGES, PLACE_NAMES
from waxtally.sources.sinks import staged_days
from waxtally.sources.store import Store
from waxtally.sources.tables import Tables


def get_event_outcomes(store: Store) -> DataFrame:
    """Return each event's `outcome`: 'loaded' on the first try, 'recovered' on retry, or its latest rejection reason.

    Sales also include their details and `loaded_on`, the date parsed from their batch name.
    """
    batches = stage(
        store.ledger().select(
            "version", col("batch").try_cast("date").alias("loaded_on")
        )
    )
    sales = lookup_join(
        get_loaded_sale_details(store),
        batches,
        "version",
        probe=sample_for_skew(get_loaded_sales(store)),
    )
    sales = sales.withColumn(
        "outcome", when(col("recovered"), "recovered").otherwise("loaded")
    )
    not_loaded = union_all(
        [store.read(WAITING_EVENTS), store.read(REJECTS).where(col("event_pos") >= 0)]
    )
    outcomes = union_all(
        [
            sales,
            not_loaded.select("poll_id", "event_pos", col("reason").alias("outcome")),
        ]
    )
    return outcomes.select(
        "poll_id", "event_pos", "outcome", "loaded_on", *SALE_DETAIL_COLUMNS
    )


def rejected_sale_retry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay polls and page fetches as daily loads into a copy of the tables, and return `get_event_outcomes`.

    Each run sees only the pages that have landed so far. The last run is repeated, which is a no-op.
    """
    source = Tables(spark, data_dir)
    store = Store(
        spark, out_dir or new_scratch_path(spark, "warehouse"), copy_of=source
    )
    with temporary_stages(spark):
        landed = Tables(spark, new_staging_path(spark))
        poll_inbox = Inbox(spark, f"{landed.root}/polls")
        page_inbox = Inbox(spark, landed.path(ITEM_PAGES), ITEM_PAGES)
        polls_by_day, pages_by_day, _ = run_concurrently(
            spark,
            lambda: staged_days(source.feed_polls, "polled_at"),
            lambda: staged_days(source.item_pages, "fetched_at"),
            lambda: source.place_names.write.parquet(landed.path(PLACE_NAMES)),
        )
        days = sorted({*polls_by_day, *pages_by_day})
        for day in days + days[-1:]:
            run_concurrently(
                spark,
                partial(_deliver_day, poll_inbox, polls_by_day, day),
                partial(_deliver_day, page_inbox, pages_by_day, day),
            )
            load_landed_files(store, poll_inbox, landed, day.isoformat())
    return get_event_outcomes(store)


def _deliver_day(inbox: Inbox, coming: dict[date, DataFrame], day: date) -> None:
    if day in coming:
        inbox.deliver(coming.pop(day), day)
