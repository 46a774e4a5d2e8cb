"""Incrementally merge change events from the sign-up form into the subscriber tables.

The store keeps a change log for every email address that has ever had a change. Each run appends the unseen changes
and replays only the affected addresses, so late-arriving changes are applied in event-time order and redelivered ones
are ignored. It appends only a new version of each affected account and the history rows that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
)

from waxtally.functions.lists import collect_sorted_set
from waxtally.operators import union_all
from waxtally.operators.ids import with_new_ids
from waxtally.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    lower_broadcast_threshold,
    push_down_key_filter,
)
from waxtally.plans.subscriptions import records
from waxtally.plans.subscriptions.changes import (
    EMAIL_KEY,
    CHANGE_ORDER,
    account_versions,
    as_initial_inserts,
    validate_changes,
)
from waxtally.plans.subscriptions.erasure import (
    finish_erasure,
    apply_pending_erasures,
    write_erasure,
)
from waxtally.plans.subscriptions.lists import accounts, with_followed_genres
from waxtally.plans.subscriptions.records import (
    LAST_RUN_KEY,
    LOG,
    PERIODS,
    RECEIVED,
    REJECTED,
)
from waxtally.plans.warehouse.genre_variants import get_genre_aliases
from waxtally.scratch import (
    new_scratch_path,
    stage,
    stage_with_metrics,
    temporary_stages,
)
from waxtally.session import run_concurrently
from waxtally.sources.accounts import ACCOUNTS, ACCOUNT_VERSIONS, unchanged
from waxtally.sources.address_book import (
    PREFERENCE_FIELDS,
    encrypt_preferences,
    decrypt_preferences,
)
from waxtally.sources.inbox import Inbox
from waxtally.sources.schemas import SUBSCRIBER_GENRES, SUBSCRIBERS
from waxtally.sources.store import Batch, Store
from waxtally.sources.tables import Tables

PERIOD_COLUMNS = ("subscriber_id", "valid_from", "valid_to", *PREFERENCE_FIELDS)


def merge_changes(
    store: Store,
    changes: DataFrame | Inbox,
    erase: bool = False,
    run_no: int | None = None,
    strict: bool = False,
) -> None:
    """Merge a DataFrame of changes, or an inbox's new files, as one batch. If nothing is new, nothing is committed.

    With `erase`, the same batch erases unsubscribed users. Runs are numbered from 1 unless a scheduler supplies its
    own `run_no`. With `strict`, a change may reference a loaded genre only from the time of the poll that added it.
    """
    with temporary_stages(store.spark), lower_broadcast_threshold(store.spark):
        batch = store.begin("subscription changes")
        incoming = changes.take_new(batch) if isinstance(changes, Inbox) else changes
        metrics = (
            {} if incoming is None else write_changes(batch, incoming, run_no, strict)
        )
        batch.commit_if_changed(**metrics, **(write_erasure(batch) if erase else {}))
        finish_erasure(store)


def write_changes(
    batch: Batch, changes: DataFrame, run_no: int | None = None, strict: bool = False
) -> dict[str, int]:
    """Validate and apply unseen changes without committing, and return the metrics for the ledger."""
    address_book = batch.address_book
    if not address_book.exists():
        address_book.create(batch.subscribers.count())
    apply_pending_erasures(batch)

    received = push_down_key_filter(batch.read(RECEIVED), changes.select("change_id"))
    genres = (
        get_genre_aliases(batch)
        if strict
        else get_genre_aliases(batch).drop("known_since")
    )
    metric_exprs = {
        "changes_accepted": count_if(isnull("reason")),
        "changes_rejected": count("reason"),
    }
    new_changes = validate_changes(
        changes.join(received, "change_id", "left_anti"), genres
    )
    validated, metrics = stage_with_metrics(
        new_changes, pages=collect_set(address_book.page()), **metric_exprs
    )
    if not (pages := set(metrics.pop("pages"))):
        return metrics

    batch.marks[LAST_RUN_KEY] = run_no or batch.marks.get(LAST_RUN_KEY, 0) + 1
    people, *_ = run_concurrently(
        batch.spark,
        lambda: address_book.enrol(validated, pages),
        lambda: batch.append(
            RECEIVED, validated.withColumn("run_no", lit(batch.marks[LAST_RUN_KEY]))
        ),
        lambda: batch.note_highest_ids(SUBSCRIBERS),
    )
    accepted = validated.where(isnull("reason"))
    rejected = validated.where(col("reason").isNotNull())
    run_concurrently(
        batch.spark,
        lambda: metrics["changes_accepted"] and _apply(batch, accepted, people),
        lambda: metrics["changes_rejected"]
        and batch.append(REJECTED, _prepare_for_storage(batch, rejected, people)),
    )
    return metrics


def subscription_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all changes into a copy of the tables and return the resulting accounts.

    `stored_id` is set for accounts that existed before the merge and were never deleted.
    """
    source = Tables(spark, data_dir)
    store = Store(
        spark, out_dir or new_scratch_path(spark, "warehouse"), copy_of=source
    )
    merge_changes(store, source.subscription_changes)
    original_ids = source.subscribers.select(
        "subscriber_id", col("subscriber_id").alias("stored_id")
    )
    return (
        accounts(store)
        .join(original_ids, "subscriber_id", "left")
        .select(
            "subscriber_email",
            "subscriber_id",
            "stored_id",
            "subscribe_alert",
            "subscribe_report",
            "genre_names",
        )
    )


def _apply(batch: Batch, accepted: DataFrame, people: DataFrame) -> None:
    """Append the accepted changes to the log and update the affected accounts and their history."""
    log, id_metrics = stage_with_metrics(
        _extend_log(batch, accepted, people), highest=F.max("subscriber_id")
    )
    batch.raise_mark("subscriber_id", id_metrics["highest"])
    run_concurrently(
        batch.spark,
        lambda: batch.append(
            LOG, _prepare_for_storage(batch, log.where("is_new"), people)
        ),
        lambda: _write_differences(batch, log, people),
    )


def _extend_log(batch: Batch, accepted: DataFrame, people: DataFrame) -> DataFrame:
    """Return the full log for `people`, flagging the accepted changes and newly logged baseline accounts as `is_new`.

    Every insert is assigned its account's id up front, so ids stay stable when the log is replayed.
    """
    stored_log = records.read_rows_for_people(batch, LOG, people)
    initial_inserts = as_initial_inserts(_baseline_accounts(batch, people, stored_log))
    is_insert = col("change_type") == "insert"
    inserts = with_new_ids(
        accepted.where(is_insert),
        "subscriber_id",
        ["change_id"],
        batch.marks["subscriber_id"],
    )
    new_entries = union_all([inserts, accepted.where(~is_insert), initial_inserts])
    entries = [
        new_entries.withColumn("is_new", lit(True)),
        decrypt_preferences(stored_log, people),
        records.tombstones_as_deletes(batch, people),
    ]
    return union_all(entries).select(
        *EMAIL_KEY,
        *CHANGE_ORDER,
        "change_type",
        *PREFERENCE_FIELDS,
        "subscriber_id",
        "is_new",
    )


def _baseline_accounts(
    batch: Batch, people: DataFrame, stored_log: DataFrame
) -> DataFrame:
    """Return the accounts and followed genres of the `people` who have no log entries yet.

    Erased accounts are excluded because they already have an account version.
    """
    inherited_accounts = prefilter_by_keys(
        batch.read_written(SUBSCRIBERS), people.select(*EMAIL_KEY)
    ).join(people, EMAIL_KEY)
    store_accounts = push_down_key_filter(
        batch.read(ACCOUNTS), people.select("person")
    ).join(people, "person")
    unlogged_accounts = union_all([inherited_accounts, store_accounts]).join(
        stored_log.select("person").distinct(), "person", "left_anti"
    )
    baseline = stage(
        unchanged(unlogged_accounts, batch.read(ACCOUNT_VERSIONS)).select(
            *SUBSCRIBERS.columns
        )
    )
    links = push_down_key_filter(
        batch.read_written(SUBSCRIBER_GENRES), baseline.select("subscriber_id")
    )
    return with_followed_genres(batch, baseline, links)


def _write_differences(batch: Batch, log: DataFrame, people: DataFrame) -> None:
    """Append the periods that differ from the stored ones, and a version of each account whose open period changed."""
    stored_periods = decrypt_preferences(
        records.effective_periods(records.read_rows_for_people(batch, PERIODS, people)),
        people,
    )
    join_keys = [*EMAIL_KEY, "version_no"]
    before = col("before")
    after = col("after")
    periods_by_side = {"before": stored_periods, "after": account_versions(log)}
    old_periods, new_periods = (
        df.select(*join_keys, struct(*PERIOD_COLUMNS).alias(side))
        for side, df in periods_by_side.items()
    )
    differences = stage(
        old_periods.join(new_periods, join_keys, "full").where(
            ~before.eqNullSafe(after)
        )
    )

    open_before, open_after = (
        differences.select(*EMAIL_KEY, f"{side}.*").where(
            col("subscriber_id").isNotNull() & isnull("valid_to")
        )
        for side in periods_by_side
    )
    initial_inserts = log.where(col("is_new") & isnull("changed_at"))
    closed_accounts = (
        union_all([open_before, initial_inserts])
        .join(open_after, "subscriber_id", "left_anti")
        .select("subscriber_id")
    )
    followed_genres = open_after.select(
        "subscriber_id", explode("genre_names").alias("genre_name")
    )
    genres_by_subscriber = lookup_join(
        followed_genres, _genre_ids(batch), "genre_name"
    ).groupBy("subscriber_id")
    open_accounts = open_after.join(
        genres_by_subscriber.agg(collect_sorted_set("genre_id").alias("genre_ids")),
        "subscriber_id",
        "left",
    )
    changed_accounts = union_all([open_accounts, closed_accounts]).withColumn(
        "is_open", col("subscriber_email").isNotNull()
    )
    run_concurrently(
        batch.spark,
        lambda: batch.append(
            PERIODS,
            _prepare_for_storage(
                batch, differences.select(*join_keys, "after.*"), people
            ),
        ),
        lambda: batch.append(
            ACCOUNT_VERSIONS, _prepare_for_storage(batch, changed_accounts, people)
        ),
    )


def _prepare_for_storage(batch: Batch, df: DataFrame, people: DataFrame) -> DataFrame:
    return batch.stamped(
        encrypt_preferences(lookup_join(df, people, EMAIL_KEY, "left"))
    )


def _genre_ids(batch: Batch) -> DataFrame:
    """Map each genre name to its `genre_id`; a name in the log may since have been merged into another genre."""
    return (
        get_genre_aliases(batch)
        .groupBy("genre_name")
        .agg(F.min("genre_id").alias("genre_id"))
    )
