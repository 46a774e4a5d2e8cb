"""Incrementally update subscriber preferences from form commands, which may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waxtally.operators.joins import lower_broadcast_threshold
from waxtally.plans.subscriptions.erasure import finish_erasure, write_erasure
from waxtally.plans.subscriptions.lists import accounts
from waxtally.plans.subscriptions.merge import write_changes
from waxtally.scratch import new_scratch_path
from waxtally.sources.schemas import SUBSCRIPTION_CHANGES
from waxtally.sources.store import Batch, Store
from waxtally.sources.tables import Tables
from waxtally.streaming.replay import DELIVERIES, replay
from waxtally.streaming.runner import start_stream


def start_subscriptions(
    changes: DataFrame,
    source: Tables,
    warehouse_dir: str,
    every: str | None = None,
    erase: bool = True,
) -> StreamingQuery:
    """Merge each micro-batch, writing only the affected accounts, and erase unsubscribed users if `erase` is set.

    An empty warehouse starts as a copy of `source`.
    """

    def merge_batch(batch: Batch, df: DataFrame) -> dict[str, int]:
        with lower_broadcast_threshold(batch.spark):
            return write_changes(batch, df) | (write_erasure(batch) if erase else {})

    return start_stream(
        "subscriptions",
        changes,
        merge_batch,
        warehouse_dir,
        every,
        source,
        after_commit=finish_erasure,
    )


def stream_subscriptions(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay all changes in arrival order and return the remaining accounts.

    Erasure is disabled, so the result is the same as applying all changes in event-time order.
    """
    source = Tables(spark, data_dir)
    out_dir = new_scratch_path(spark, "warehouse")
    sort_keys = {SUBSCRIPTION_CHANGES: "change_id"}
    replay(
        source,
        sort_keys,
        lambda changes: start_subscriptions(changes, source, out_dir, erase=False),
        deliveries,
    )
    return accounts(Store(spark, out_dir, copy_of=source)).drop("subscriber_id")
