"""Erase the personal data of unsubscribed users from all tables.

An email address counts as *deleted* if it once had an account and no longer does. One commit marks its changes as
erased and writes a tombstone: its last delete, identified by a keyed digest. Its address book entry is then removed,
which makes the address, and its encrypted preferences and history, unrecoverable from all files at once
(crypto-shredding).

The tombstone is replayed with any later changes for the address. As a result, a late-arriving sign-up that predates
the delete creates no account, an orphaned update is erased by the run that ingests it, and a new sign-up starts with
no prior history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, struct

from waxtally.operators import union_all
from waxtally.plans.subscriptions import records
from waxtally.plans.subscriptions.changes import CHANGE_ORDER
from waxtally.plans.subscriptions.records import (
    ERASED,
    LAST_RUN_KEY,
    LOG,
    REJECTED,
    TOMBSTONES,
)
from waxtally.scratch import stage, stage_with_metrics
from waxtally.session import run_concurrently
from waxtally.sources.address_book import person_page_number
from waxtally.sources.store import Batch, Store

# Watermark keys: the commit up to which all deleted addresses have tombstones, and the first commit whose
# tombstoned addresses may still be in the address book.
CHECKED = "erasure checked"
PENDING = "erasure pending"


def write_erasure(batch: Batch) -> dict[str, int]:
    """Write tombstones for all deleted addresses without committing, and return the metrics for the ledger.

    Only people with changes since the last erasure are checked. Call `finish_erasure` after the commit.
    """
    changes = union_all(map(batch.read, (LOG, REJECTED))).where(
        col("version") > batch.marks.get(CHECKED, 0)
    )
    changed_people, page_metrics = stage_with_metrics(
        changes.select("person").distinct(), pages=collect_set(person_page_number())
    )
    batch.marks[CHECKED] = batch.state.version
    if not page_metrics["pages"]:
        return {}
    people = stage(
        batch.address_book.entries(set(page_metrics["pages"])).join(
            changed_people, "person"
        )
    )
    tombstones, metrics = stage_with_metrics(
        _find_deleted_people(batch, people), addresses_erased=count("*")
    )
    if metrics["addresses_erased"]:
        changes_to_erase = union_all(
            records.read_rows_for_people(batch, table, tombstones)
            for table in (LOG, REJECTED)
        )
        erased = changes_to_erase.dropna(subset="changed_at").withColumn(
            "erased_run", lit(batch.marks[LAST_RUN_KEY])
        )
        run_concurrently(
            batch.spark,
            lambda: batch.append(TOMBSTONES, batch.stamped(tombstones)),
            lambda: batch.append(ERASED, erased),
        )
        batch.marks.setdefault(PENDING, batch.state.version)
    return metrics


def finish_erasure(store: Store) -> None:
    """Remove addresses with committed tombstones from the address book, if an erasure is still pending."""
    if PENDING in store.marks:
        batch = store.begin("erasure")
        apply_pending_erasures(batch)
        batch.commit()


def apply_pending_erasures(batch: Batch) -> None:
    """Like `finish_erasure`, but within an existing batch. Must run before any address is added to the address book."""
    if (pending_version := batch.marks.pop(PENDING, None)) is not None:
        batch.address_book.strike(
            batch.read(TOMBSTONES)
            .where(col("version") >= pending_version)
            .select("digest")
        )


def _find_deleted_people(batch: Batch, people: DataFrame) -> DataFrame:
    """Return a tombstone row for each `person` who once had an account and no longer does.

    An account always exists after an insert and never after a delete, so only the latest insert or delete matters.
    """
    inserts_and_deletes = records.read_rows_for_people(batch, LOG, people).where(
        col("change_type") != "update"
    )
    changes_by_person = union_all(
        [inserts_and_deletes, records.tombstones_as_deletes(batch, people)]
    ).groupBy("person")
    had_account = bool_or((col("change_type") == "insert") | col("digest").isNotNull())
    latest_states = changes_by_person.agg(
        had_account.alias("had_account"),
        F.max(struct(*CHANGE_ORDER, "change_type")).alias("last"),
    )
    deleted = latest_states.where(
        col("had_account") & (col("last.change_type") == "delete")
    ).join(people, "person")
    return deleted.select(
        "person",
        batch.address_book.digest().alias("digest"),
        "last.changed_at",
        "last.change_id",
    )
