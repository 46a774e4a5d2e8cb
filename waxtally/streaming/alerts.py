"""Streaming evaluation of the hourly alerts.

Sales arrive in id order. Each hour is closed and evaluated once, when the first sale with a later event time
arrives, using only the sales that preceded it. This cutoff depends only on the data, so alerts are independent
of micro-batch boundaries, and a late sale counts only towards the hours still open when it arrived.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from waxtally.functions.times import hour_start
from waxtally.operators import trailing, union_all
from waxtally.operators.joins import lookup_join
from waxtally.plans import star
from waxtally.plans.alerts import rules
from waxtally.plans.alerts.replay import release_flows
from waxtally.plans.alerts.rules import PERIOD_HOURS
from waxtally.scratch import new_scratch_path, stage, stage_with_metrics
from waxtally.session import run_concurrently
from waxtally.sources.schemas import SALES, Table
from waxtally.sources.store import Batch, Store, open_tables
from waxtally.sources.tables import Tables
from waxtally.streaming.replay import DELIVERIES, replay
from waxtally.streaming.runner import start_stream

ALERTS = Table(
    "alerts",
    "as_of timestamp_ntz, alert_kind string, topic string, recent_units bigint, historic_units bigint",
)
# State retained for the hours that are still open: one period of flows.
OPEN_FLOWS = Table(
    "open_flows",
    "alert_kind string, topic string, hour int, entered bigint, fresh bigint, dated bigint",
)
TOPIC_KEY_COLUMNS = ("alert_kind", "topic")
FIRST_OPEN_HOUR = "first_open_hour"


def start_alerts(
    sales: DataFrame, tables: Tables, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each hour's alerts to the alerts table as soon as the hour closes."""
    return start_stream(
        "alerts", sales, partial(_evaluate_closed_hours, tables), out_dir, every
    )


def stream_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay all sales in load order and return the alerts that fired."""
    out_dir = new_scratch_path(spark, "live-alerts")
    tables = open_tables(spark, data_dir)
    replay(
        tables,
        {SALES: "sale_id"},
        lambda sales: start_alerts(sales, tables, out_dir),
        deliveries,
    )
    return Store(spark, out_dir).read(ALERTS)


def _evaluate_closed_hours(
    tables: Tables, batch: Batch, sales: DataFrame
) -> dict[str, int]:
    sales = trailing.with_hours(sales, "sale_date")
    cutoffs, hour_bounds = stage_with_metrics(
        _get_lateness_cutoffs(sales), first=F.min("due_hour"), last=F.max("due_hour")
    )
    if hour_bounds["last"] is None:
        return {}
    first_closed_hour = batch.marks.get(FIRST_OPEN_HOUR, hour_bounds["first"])
    batch.raise_mark(FIRST_OPEN_HOUR, hour_bounds["last"])
    first_open_hour = batch.marks[FIRST_OPEN_HOUR]

    flows_by_release = release_flows(tables, _reassign_late_sales(sales, cutoffs))
    new_flows = rules.by_topic(
        tables, flows_by_release, "hour", measures=trailing.FLOW_COLUMNS
    )
    flows = stage(union_all([batch.read(OPEN_FLOWS), new_flows]))

    closed_hours = range(first_closed_hour, first_open_hour)
    alert_metrics, _ = run_concurrently(
        batch.spark,
        lambda: batch.append(ALERTS, _compute_alerts(tables, flows, closed_hours)),
        lambda: batch.replace(
            OPEN_FLOWS,
            trailing.compact_flows(
                flows, TOPIC_KEY_COLUMNS, first_open_hour, PERIOD_HOURS
            ),
        ),
    )
    return {"hours_decided": len(closed_hours), "alerts": alert_metrics["rows"]}


def _compute_alerts(tables: Tables, flows: DataFrame, hours: range) -> DataFrame:
    leader_candidates = trailing.leader_candidate_windows(
        flows, *TOPIC_KEY_COLUMNS, PERIOD_HOURS, hours
    )
    genres = star.roll_up(
        flows.where(col("alert_kind") == rules.TOP_GENRE),
        "topic",
        "hour",
        measures=trailing.FLOW_COLUMNS,
    )
    genres = trailing.growing_windows(genres, "topic", [PERIOD_HOURS])
    genres = genres.where(col("hour").between(hours.start, hours.stop - 1))
    alert_dfs = [
        rules.leader_alerts(leader_candidates, "hour"),
        rules.growth_alerts(tables, genres, rules.THRESHOLD_PCT),
    ]
    return union_all(alert_dfs).withColumn("as_of", hour_start("hour"))


def _get_lateness_cutoffs(sales: DataFrame) -> DataFrame:
    """Return, for each `due_hour`, the sale ids after which its sales are late.

    `closed_by` is the first sale id of any later hour, and `expired_by` is the first more than one period later. `later`
    lists the first sale of each hour in between. The windows run over one row per hour, regardless of sales volume.
    """

    def later_hours_window(
        min_offset: int, max_offset: int | None = None
    ) -> WindowSpec:
        return Window.orderBy(desc("due_hour")).rangeBetween(
            -max_offset if max_offset else Window.unboundedPreceding, -min_offset
        )

    first_sale_ids = sales.groupBy("due_hour").agg(F.min("sale_id").alias("first_id"))
    return first_sale_ids.select(
        "due_hour",
        F.min("first_id").over(later_hours_window(1)).alias("closed_by"),
        F.min("first_id")
        .over(later_hours_window(PERIOD_HOURS + 1))
        .alias("expired_by"),
        collect_list(struct("due_hour", "first_id"))
        .over(later_hours_window(1, PERIOD_HOURS))
        .alias("later"),
    )


def _reassign_late_sales(sales: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Set each late sale's `seen_hour` to the hour open on its arrival, and drop sales too late for any window."""

    def arrived_after(cutoff_column: str) -> Column:
        return coalesce(col("sale_id") > col(cutoff_column), lit(False))

    sales = lookup_join(sales, cutoffs, "due_hour")
    open_hour = array_max(
        F.filter("later", lambda hour: hour["first_id"] < col("sale_id"))
    )["due_hour"]
    late_sales = sales.where(
        arrived_after("closed_by") & ~arrived_after("expired_by")
    ).withColumn("seen_hour", open_hour)
    return union_all([sales.where(~arrived_after("closed_by")), late_sales])
