"""End-to-end subscription jobs that merge sign-up form changes and erase unsubscribed users' data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from waxtally.operators.joins import lookup_join, sample_for_skew
from waxtally.operators.running import RunningAggregate, with_running_aggregates
from waxtally.plans.subscriptions.changes import EMAIL_KEY
from waxtally.plans.subscriptions.lists import accounts
from waxtally.plans.subscriptions.merge import merge_changes
from waxtally.plans.subscriptions.records import change_log
from waxtally.scratch import (
    new_scratch_path,
    stage,
    stage_with_metrics,
    temporary_stages,
)
from waxtally.sources.address_book import PREFERENCE_FIELDS
from waxtally.sources.store import Store
from waxtally.sources.tables import Tables

RUNS = 4


def subscriber_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all changes into a copy of the tables, erase unsubscribed addresses, then replay every change.

    Returns the change log, in which erased changes retain only their id, timestamp and type.
    """
    source = Tables(spark, data_dir)
    store = Store(
        spark, out_dir or new_scratch_path(spark, "warehouse"), copy_of=source
    )
    for _ in range(2):
        merge_changes(store, source.subscription_changes, erase=True)
    is_erased = col("erased_run").isNotNull().alias("is_erased")
    return change_log(store).select(
        "change_id",
        "changed_at",
        "change_type",
        is_erased,
        *EMAIL_KEY,
        *PREFERENCE_FIELDS,
    )


def live_unsubscribe_job(
    spark: SparkSession, data_dir: str, num_runs: int = RUNS, out_dir: str | None = None
) -> DataFrame:
    """Process changes in arrival order over `num_runs` equal-sized merge-and-erase runs, then replay them all.

    Returns every change with the run that ingested it and the run that erased it, if any. Changes that were not erased
    also include the email address, its final `has_account` status and the account's preferences.
    """
    source = Tables(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "warehouse")
    changes = source.subscription_changes
    with temporary_stages(spark):
        run_assignments = _assign_runs(changes, num_runs)
        for run_no in range(1, num_runs + 1):
            run_changes = changes.join(
                run_assignments.where(col("run_no") == run_no), "change_id", "left_semi"
            )
            merge_changes(
                Store(spark, out_dir, copy_of=source),
                run_changes,
                erase=True,
                run_no=run_no,
            )
    store = Store(spark, out_dir, copy_of=source)
    merge_changes(store, changes, erase=True)

    log = change_log(store).select("change_id", "run_no", "erased_run", *EMAIL_KEY)
    has_account = when(isnull("erased_run"), col("subscriber_id").isNotNull()).alias(
        "has_account"
    )
    with_accounts = lookup_join(
        log, accounts(store), EMAIL_KEY, "left", probe=sample_for_skew(changes)
    )
    return with_accounts.select(*log.columns, has_account, *PREFERENCE_FIELDS)


def _assign_runs(changes: DataFrame, num_runs: int) -> DataFrame:
    """Assign each `change_id` a `run_no` by splitting the ordered ids evenly across the runs."""
    ids, metrics = stage_with_metrics(
        changes.select("change_id").distinct(), count=count("*")
    )
    with_offsets = with_running_aggregates(
        ids,
        [],
        ["change_id"],
        before=RunningAggregate(F.sum, lit(num_runs).cast("bigint")),
    )
    return stage(
        with_offsets.selectExpr(
            "change_id",
            f"1 + coalesce(before div {metrics['count'] or 1}, 0) AS run_no",
        )
    )
