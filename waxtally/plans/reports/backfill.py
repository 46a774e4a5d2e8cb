"""Backfill daily report summaries for many days in a single pass."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, lit

from waxtally.functions.money import cents_to_dollars
from waxtally.functions.numbers import change_pct, zero_if_null
from waxtally.operators import literal_frame
from waxtally.operators.calendar import generate_series
from waxtally.plans import star
from waxtally.scratch import new_scratch_path, stage
from waxtally.sources.schemas import Table
from waxtally.sources.sinks import DailyOutput
from waxtally.sources.store import open_tables
from waxtally.sources.tables import Tables

LEADERS = {
    chart: leader
    for chart, leader in star.LEADER_OF_CHART.items()
    if chart != "countries"
}
SUMMARIES = Table(
    "daily_summaries",
    "report_date date, transactions bigint, revenue double, transactions_change_pct double, "
    "revenue_change_pct double, "
    + ", ".join(
        f"{leader} string, {leader}_revenue double" for leader in LEADERS.values()
    ),
    day="report_date",
)


def daily_summaries(
    tables: Tables, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Return totals, day-over-day changes and chart leaders for each day, including days with no sales.

    Covers the given day or date range, defaulting to all days from the first sale to the last.
    """
    if last_day and not first_day:
        raise ValueError("A range needs its first day")
    last_day = last_day or first_day
    sales = (
        star.sales_on(tables, first_day - timedelta(days=1), last_day)
        if first_day
        else tables.sales
    )
    release_totals = stage(star.aggregate_sales(sales, "release_id", "sale_day"))
    totals = star.roll_up(release_totals, "sale_day")
    previous_totals = totals.select(
        date_add("sale_day", 1).alias("sale_day"),
        col("units").alias("previous_units"),
        col("cents").alias("previous_cents"),
    )
    charts = star.release_charts(
        tables, star.with_releases(tables, release_totals), "sale_day"
    )
    leaders = star.pivot_leaders(charts, "sale_day", charts=LEADERS)

    date_bounds = (
        literal_frame(tables.spark, "sale_day", [first_day, last_day])
        if first_day
        else totals
    )
    days = generate_series(date_bounds, "sale_day")
    for df in (totals, previous_totals, leaders):
        days = days.join(df, "sale_day", "left")
    leader_columns = []
    for chart, leader in LEADERS.items():
        leader_columns.append(
            coalesce(f"{chart}.entry_name", lit(star.NO_NAME)).alias(leader)
        )
        leader_columns.append(
            cents_to_dollars(f"{chart}.cents").alias(f"{leader}_revenue")
        )
    return days.select(
        col("sale_day").alias("report_date"),
        zero_if_null("units").alias("transactions"),
        cents_to_dollars("cents").alias("revenue"),
        zero_if_null("previous_units").alias("previous_transactions"),
        cents_to_dollars("previous_cents").alias("previous_revenue"),
        change_pct(zero_if_null("units"), "previous_units").alias(
            "transactions_change_pct"
        ),
        change_pct(zero_if_null("cents"), "previous_cents").alias("revenue_change_pct"),
        *leader_columns,
    )


def daily_report_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Overwrite the summaries for the backfilled dates only, and return all stored summaries."""
    summaries = DailyOutput(
        spark, out_dir or new_scratch_path(spark, "reports"), SUMMARIES
    )
    summaries.replace_days(
        daily_summaries(open_tables(spark, data_dir), first_day, last_day)
    )
    return summaries.read()
