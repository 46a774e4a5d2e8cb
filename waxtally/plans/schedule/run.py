"""Entry point for all scheduled jobs: the warehouse load, subscription merge, hourly alerts and daily report.

The warehouse stores the next due hour as a watermark and advances it only after that hour's messages are in their
outboxes. An interrupted run is therefore retried in full by the next, which skips data that is already loaded and
queues only the missing messages.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date

from waxtally import defaults
from waxtally.functions.times import (
    datetime_to_hour_number,
    hour_start,
    timestamp_literal,
    hour_number_to_datetime,
    utc_now,
)
from waxtally.operators import union_all
from waxtally.operators.joins import lower_broadcast_threshold
from waxtally.plans.alerts import hourly
from waxtally.plans.alerts.rules import AlertRules
from waxtally.plans.reports import daily
from waxtally.plans.schedule.due_alerts import due_messages
from waxtally.plans.schedule.timeline import TablesAsOf, Timeline
from waxtally.plans.subscriptions.erasure import finish_erasure, write_erasure
from waxtally.plans.subscriptions.merge import merge_changes
from waxtally.plans.warehouse.load import load_landed_files
from waxtally.scratch import new_scratch_path, new_staging_path, temporary_stages
from waxtally.session import run_concurrently
from waxtally.sources.inbox import Inbox
from waxtally.sources.schemas import FEED_POLLS, SUBSCRIPTION_CHANGES
from waxtally.sources.sinks import DailyOutput
from waxtally.sources.store import Store
from waxtally.sources.tables import Tables

REPORT_HOUR = 9
# A report compares yesterday with the day before.
REPORT_LOOK_BACK = timedelta(days=2)
NEXT_DUE_HOUR_KEY = "next due hour"


class Inputs(NamedTuple):
    """The inboxes for feed polls and subscription changes, and the directory of item page and place tables."""

    polls: Inbox
    changes: Inbox
    pages: Tables


def run_schedule(
    store: Store,
    inputs: Inputs,
    out_dir: str,
    until: datetime | None = None,
    since: datetime | None = None,
    rules: AlertRules = hourly.STANDARD_RULES,
    erase: bool = False,
) -> None:
    """Load and merge newly landed files, then queue the messages for every whole hour up to `until` (default: now).

    The first run on a warehouse starts at the hour of `since` (default: `until`); later runs resume from the
    watermark. Each hour sees only the polls and changes timestamped up to it, so the output does not depend on how the
    hours are split across runs. With `erase`, unsubscribed users are erased once no pending hour needs their data.
    """
    until = until or utc_now()
    if NEXT_DUE_HOUR_KEY not in store.marks:
        batch = store.begin("schedule start")
        batch.raise_mark(NEXT_DUE_HOUR_KEY, datetime_to_hour_number(since or until))
        batch.commit()
    with temporary_stages(store.spark):
        load_landed_files(store, inputs.polls, inputs.pages)
        merge_changes(store, inputs.changes, strict=True)
        due_hours = range(
            store.marks[NEXT_DUE_HOUR_KEY], datetime_to_hour_number(until) + 1
        )
        if due_hours:
            look_back = max(REPORT_LOOK_BACK, timedelta(minutes=rules.period_minutes))
            _queue_messages(Timeline(store, due_hours, look_back), out_dir, rules)
        batch = store.begin("schedule")
        batch.raise_mark(NEXT_DUE_HOUR_KEY, due_hours.stop)
        with lower_broadcast_threshold(store.spark):
            metrics = {
                "hours_run": len(due_hours),
                **(write_erasure(batch) if erase else {}),
            }
        if any(metrics.values()):
            batch.commit(**metrics)
        finish_erasure(store)


def queued_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the union of the alert and report outboxes, keyed by `run_at`, `message_kind`, `topic` and recipient."""
    alerts, reports = (
        DailyOutput(spark, out_dir, job.OUTBOX).read() for job in (hourly, daily)
    )
    message_columns = {
        "run_at": hour_start((unix_date("report_date") + 1) * 24 + REPORT_HOUR),
        "message_kind": lit("daily_report"),
        "topic": col("report_name"),
    }
    alerts = alerts.withColumnsRenamed(
        {"as_of": "run_at", "alert_kind": "message_kind"}
    )
    return union_all(
        [
            alerts,
            reports.withColumns(message_columns).drop("report_date", "report_name"),
        ]
    )


def warehouse_schedule_run(
    spark: SparkSession,
    data_dir: str,
    since: datetime = defaults.SCHEDULE_START,
    stops: Sequence[datetime] = defaults.SCHEDULE_STOPS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the schedule on a copy of the stored tables and return the queued messages without subject or body.

    The schedule runs up to each time in `stops`, and the last run is repeated. Before each run, the polls and changes
    timestamped up to its stop time are delivered to the inboxes.
    """
    source = Tables(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "schedule")
    with temporary_stages(spark):
        polls, changes = (
            Inbox(spark, new_staging_path(spark), table)
            for table in (FEED_POLLS, SUBSCRIPTION_CHANGES)
        )
        for previous_stop, stop in pairwise([datetime.min, *stops, *stops[-1:]]):
            for inbox, event_time in (
                ((polls, col("polled_at")), (changes, col("changed_at")))
                if stop > previous_stop
                else ()
            ):
                inbox.deliver(
                    source.read(inbox.table).where(
                        (event_time > timestamp_literal(previous_stop))
                        & (event_time <= timestamp_literal(stop))
                    )
                )
            store = Store(spark, f"{out_dir}/warehouse", copy_of=source)
            run_schedule(store, Inputs(polls, changes, source), out_dir, stop, since)
    return queued_messages(spark, out_dir).drop("subject", "body")


def _queue_messages(timeline: Timeline, out_dir: str, rules: AlertRules) -> None:
    spark = timeline.tables.spark

    def queue_alerts() -> None:
        days = {hour_number_to_datetime(hour).date() for hour in timeline.hours}
        outbox = DailyOutput(spark, out_dir, hourly.OUTBOX)
        outbox.append_missing(due_messages(timeline, rules), days, hourly.MESSAGE_KEY)

    def queue_reports() -> None:
        for hour in timeline.hours:
            if hour % 24 == REPORT_HOUR:
                daily.run_daily_report(
                    TablesAsOf(timeline, hour),
                    out_dir,
                    hour_number_to_datetime(hour).date() - timedelta(days=1),
                )

    run_concurrently(spark, queue_alerts, queue_reports)
