"""Compact the small directories and remove the superseded rows that accumulate from frequent runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join
from waxtally.operators.ranking import latest_per_key
from waxtally.plans.ingest.transform import REJECTS
from waxtally.plans.subscriptions.erasure import finish_erasure
from waxtally.plans.subscriptions.records import (
    ERASED,
    LOG,
    PERIODS,
    RECEIVED,
    REJECTED,
    TOMBSTONES,
    effective_periods,
)
from waxtally.plans.subscriptions.settling import settle_versions
from waxtally.plans.warehouse.load import (
    LOADED_POLLS,
    SALES_WITH_LINEAGE,
    WAITING_EVENTS,
)
from waxtally.plans.warehouse.stored_pages import PAGES, current_pages
from waxtally.scratch import temporary_stages
from waxtally.session import run_concurrently
from waxtally.sources import schemas
from waxtally.sources.accounts import ACCOUNTS
from waxtally.sources.inbox import taken_files
from waxtally.sources.store import Store

# Tables that are compacted without dropping any rows.
COMPACTED_TABLES = (
    *(
        SALES_WITH_LINEAGE,
        schemas.RELEASES,
        schemas.ARTISTS,
        schemas.COUNTRIES,
        schemas.DATED_GENRES,
        schemas.DATED_LINKS,
    ),
    *(LOADED_POLLS, REJECTS, WAITING_EVENTS, RECEIVED, ERASED),
    *map(
        taken_files,
        (schemas.FEED_POLLS, schemas.ITEM_PAGES, schemas.SUBSCRIPTION_CHANGES),
    ),
)


def compact_warehouse(store: Store) -> None:
    """Compact each table's directories in a single commit without changing query results.

    Also deduplicates pages by URL, merges account versions into the baseline and purges rows of erased subscribers.
    """
    finish_erasure(store)
    batch = store.begin("compaction")
    address_entries = store.address_book.entries().select("person", "seal")

    def drop_erased(df: DataFrame) -> DataFrame:
        return lookup_join(df, address_entries, "person", "left").where(
            isnull("person") | col("seal").isNotNull()
        )

    row_filters = {
        PAGES: current_pages,
        LOG: drop_erased,
        REJECTED: drop_erased,
        PERIODS: lambda df: effective_periods(drop_erased(df)),
        TOMBSTONES: lambda df: latest_per_key(df, ["digest"], "version"),
    }
    tasks = (
        partial(batch.compact, table, row_filters.get(table))
        for table in (*COMPACTED_TABLES, *row_filters)
    )
    with temporary_stages(store.spark):
        run_concurrently(store.spark, partial(settle_versions, batch), *tasks)
    batch.commit()
    if store.address_book.exists():
        store.address_book.keep_only(
            union_all(map(store.read, (ACCOUNTS, LOG, REJECTED))).select("person")
        )
