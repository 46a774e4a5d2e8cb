"""Incrementally maintain the dashboard's daily totals and leaders.

Late sales can make any entry the leader of a past day, so daily totals are retained for every entry. They are
stored in a table partitioned by day rather than in executor memory, and a micro-batch reads only the affected days.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from waxtally.functions.money import cents_to_dollars
from waxtally.operators import union_all
from waxtally.plans import star
from waxtally.plans.star import LEADER_OF_CHART
from waxtally.plans.trends.rollup import increment_daily_totals
from waxtally.scratch import new_scratch_path
from waxtally.sources.schemas import SALES, Table
from waxtally.sources.store import Batch, Store, open_tables
from waxtally.sources.tables import Tables
from waxtally.streaming.replay import DELIVERIES, replay
from waxtally.streaming.runner import start_stream

ENTRY_TOTALS = Table(
    "entry_totals",
    "sale_day date, chart string, entry_name string, units bigint, cents bigint",
    day="sale_day",
)
DAILY_LEADERS = Table(
    "daily_leaders",
    "sale_day date, transactions bigint, revenue double, "
    + ", ".join(f"{leader} string" for leader in LEADER_OF_CHART.values()),
)
ALL_SALES = "all_sales"


def start_daily_leaders(
    sales: DataFrame, tables: Tables, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the daily leaders table, looking up entry names in `tables`."""
    return start_stream(
        "daily-leaders", sales, partial(_update_daily_leaders, tables), out_dir, every
    )


def stream_daily_leaders(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay all sales and return each day's totals and its top genre, country, artist, album and track."""
    out_dir = new_scratch_path(spark, "daily-leaders")
    tables = open_tables(spark, data_dir)
    replay(
        tables,
        {SALES: "sale_id"},
        lambda sales: start_daily_leaders(sales, tables, out_dir),
        deliveries,
    )
    return Store(spark, out_dir).read(DAILY_LEADERS)


def _update_daily_leaders(tables: Tables, batch: Batch, sales: DataFrame) -> None:
    affected_days = sales.agg(collect_set("sale_day")).first()[0]
    overall_totals = star.aggregate_sales(sales, "sale_day").withColumn(
        "chart", lit(ALL_SALES)
    )
    increment_daily_totals(
        batch,
        ENTRY_TOTALS,
        union_all([star.chart_totals(tables, sales, "sale_day"), overall_totals]),
        affected_days,
    )

    totals = batch.read_parts(ENTRY_TOTALS, affected_days)
    updated_leaders = star.pivot_leaders(
        totals, "sale_day", charts=[ALL_SALES, *LEADER_OF_CHART]
    ).select(
        "sale_day",
        col(f"{ALL_SALES}.units").alias("transactions"),
        cents_to_dollars(f"{ALL_SALES}.cents").alias("revenue"),
        *(
            col(f"{chart}.entry_name").alias(leader)
            for chart, leader in LEADER_OF_CHART.items()
        ),
    )
    unchanged_leaders = batch.read(DAILY_LEADERS).where(
        ~col("sale_day").isin(affected_days)
    )
    batch.replace(DAILY_LEADERS, union_all([unchanged_leaders, updated_leaders]))
