"""The daily report job: compute a day's sections, store and archive them, and queue them for subscribers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, hour, inline, lit, struct, when

from waxtally import defaults
from waxtally.functions.money import cents_to_dollars
from waxtally.functions.numbers import change_pct, zero_if_null
from waxtally.functions.times import utc_now
from waxtally.operators import union_all
from waxtally.plans import star
from waxtally.plans.reports.archive import (
    archive_report,
    read_archived_report,
    archived_reports,
    report_name,
)
from waxtally.scratch import new_scratch_path
from waxtally.sources.schemas import Table
from waxtally.sources.sinks import DailyOutput
from waxtally.sources.store import open_tables
from waxtally.sources.tables import Tables

REPORTS = Table(
    "reports",
    "report_date date, section string, pos int, entry_name string, amount double",
    day="report_date",
)
OUTBOX = Table(
    "report_outbox",
    "report_date date, subscriber_email string, subject string, body string, report_name string, "
    "transactions bigint, revenue double",
    day="report_date",
)

# Subject and body of the report email.
SUBJECT = "Daily Sales Report"
BODY = "Please find attached the daily sales report."


def comparison_sections(tables: Tables, day: date) -> DataFrame:
    """Build the 'revenue' and 'transactions' sections: current day, previous day and percentage change."""
    is_current = col("sale_day") == day

    def build_section(name: str, measure: str, divisor: int) -> list[Column]:
        current, previous = (
            zero_if_null(F.sum(when(cond, col(measure))))
            for cond in (is_current, ~is_current)
        )
        amounts = {
            "current": current / divisor,
            "previous": previous / divisor,
            "change_pct": change_pct(current, previous),
        }
        return [
            struct(*_report_row(day, lit(name), lit(pos), lit(entry), amount))
            for pos, (entry, amount) in enumerate(amounts.items(), start=1)
        ]

    daily_totals = star.aggregate_sales(
        star.sales_on(tables, day - timedelta(days=1), day), "sale_day"
    )
    rows = array(
        *build_section("revenue", "cents", 100),
        *build_section("transactions", "units", 1),
    )
    return daily_totals.agg(rows.alias("lines")).select(inline("lines"))


def ranking_sections(tables: Tables, day: date) -> DataFrame:
    """Return the top five 'genres', 'artists' and 'countries', and the top 'album' and 'track', by revenue."""
    totals = star.with_placeholder_entries(
        star.chart_totals(tables, star.sales_on(tables, day))
    )
    single_entry_charts = {"albums": "album", "tracks": "track"}
    include_runner_up = col("units").isNotNull() & ~col("chart").isin(
        *single_entry_charts
    )
    entries = (
        star.top_entries(totals)
        .where((col("pos") == 1) | include_runner_up)
        .replace(single_entry_charts, subset="chart")
    )
    name = coalesce("entry_name", lit(star.NO_NAME))
    return entries.select(
        *_report_row(day, col("chart"), col("pos"), name, cents_to_dollars("cents"))
    )


def hours_section(tables: Tables, day: date) -> DataFrame:
    """Return the revenue for each hour with sales; `pos` is the hour of the day."""
    hourly_totals = star.aggregate_sales(
        star.sales_on(tables, day), hour("sale_date").alias("hour")
    )
    return hourly_totals.select(
        *_report_row(
            day,
            lit("hours"),
            col("hour"),
            lit(None).cast("string"),
            cents_to_dollars("cents"),
        )
    )


def archive_folder(out_dir: str) -> str:
    """Return the folder of report files referenced by outbox messages and listed on the download page."""
    return f"{out_dir}/archive"


def store_report(sections: DataFrame, out_dir: str, day: date) -> DataFrame:
    """Write a day's sections to the reports table and the archive, and return the stored rows."""
    reports = DailyOutput(sections.sparkSession, out_dir, REPORTS)
    reports.replace_days(sections)
    stored = reports.read(day)
    archive_report(stored, archive_folder(out_dir), day)
    return stored


def queue_report(tables: Tables, out_dir: str, day: date) -> None:
    """Queue an archived report for each opted-in subscriber not already in that day's outbox."""
    report = read_archived_report(tables.spark, archive_folder(out_dir), day)
    messages = tables.subscribers.where("subscribe_report").select(
        lit(day).alias("report_date"),
        "subscriber_email",
        lit(SUBJECT).alias("subject"),
        lit(BODY).alias("body"),
        lit(report_name(day)).alias("report_name"),
        lit(report["transactions"]).cast("bigint").alias("transactions"),
        lit(report["revenue"]).alias("revenue"),
    )
    DailyOutput(tables.spark, out_dir, OUTBOX).append_missing(
        messages, [day], ["subscriber_email"]
    )


def run_daily_report(
    tables: Tables, out_dir: str, day: date | None = None
) -> DataFrame:
    """Store and queue the report for `day` (default: yesterday), and return the stored rows.

    Reruns are idempotent: they overwrite only that day's report and never queue duplicate messages.
    """
    day = day or utc_now().date() - timedelta(days=1)
    section_builders = (comparison_sections, ranking_sections, hours_section)
    stored = store_report(
        union_all(build(tables, day) for build in section_builders), out_dir, day
    )
    queue_report(tables, out_dir, day)
    return stored


def daily_report_job(
    spark: SparkSession,
    data_dir: str,
    day: date = defaults.REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the report job for a day and return the stored report, one row per section and position."""
    return run_daily_report(
        open_tables(spark, data_dir), out_dir or new_scratch_path(spark, "reports"), day
    )


def daily_report_delivery(
    spark: SparkSession,
    data_dir: str,
    day: date = defaults.REPORT_DAY,
    out_dir: str | None = None,
    attempts: int = 2,
) -> DataFrame:
    """Queue a day's report with simulated scheduler retries, and return the outbox with one row per recipient.

    If no report is stored for the day yet, its totals are stored first.
    """
    tables = open_tables(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "reports")
    reports = DailyOutput(spark, out_dir, REPORTS)
    if not reports.holds(day):
        reports.replace_days(comparison_sections(tables, day))
    archive_report(reports.read(day), archive_folder(out_dir), day)
    for _ in range(attempts):
        queue_report(tables, out_dir, day)
    return DailyOutput(spark, out_dir, OUTBOX).read(day)


def daily_report_publish(
    spark: SparkSession,
    data_dir: str,
    published: tuple[date, date] = defaults.PUBLISHED_DAYS,
    listed: tuple[date, date] = defaults.LISTED_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the job for the `published` range, rerun its last day, and return archived reports in the `listed` range.

    The result has one row per report file, section and position, with the report's `recipients` count.
    """
    tables = open_tables(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "reports")
    first_day, last_day = published
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    for day in days + days[-1:]:
        run_daily_report(tables, out_dir, day)

    recipient_counts = (
        DailyOutput(spark, out_dir, OUTBOX).read().groupBy("report_name").count()
    )
    reports = archived_reports(spark, archive_folder(out_dir), *listed).join(
        recipient_counts, "report_name", "left"
    )
    return reports.select(
        "report_date",
        "report_name",
        inline("sections"),
        zero_if_null("count").alias("recipients"),
    )


def _report_row(
    day: date, section: Column, pos: Column, name: Column, amount: Column
) -> list[Column]:
    """Return the column expressions for one report row."""
    return [
        lit(day).alias("report_date"),
        section.alias("section"),
        pos.alias("pos"),
        name.alias("entry_name"),
        amount.alias("amount"),
    ]
