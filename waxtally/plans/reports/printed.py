"""Format the report's first page as text for a document or email."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, format_string, inline, lit, struct

from waxtally.functions.numbers import format_decimal
from waxtally.plans.reports.backfill import LEADERS, daily_summaries
from waxtally.sources.store import open_tables


def daily_report_text(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return each day's 'summary' and day-over-day 'comparison' lines, in display order."""
    summaries = daily_summaries(open_tables(spark, data_dir), first_day, last_day)
    return summaries.select("report_date", inline(format_report_lines()))


def format_report_lines() -> Column:
    """Format a day's summary as an array of (`section`, `pos`, `line`) structs, omitting null chart leaders."""

    def format_money(name: str) -> Column:
        return concat(lit("$"), format_decimal(name, 2))

    def format_comparison(
        label: str, current: Column, previous: Column, change_col: str
    ) -> Column:
        return format_string(
            f"{label}: %s against %s (%s%%)",
            current,
            previous,
            format_decimal(change_col, 1),
        )

    leader_lines = [
        concat(
            lit(f"{name.replace('_', ' ').title()}: "),
            name,
            format_string(" (%s)", format_money(f"{name}_revenue")),
        )
        for name in LEADERS.values()
    ]
    transactions = col("transactions"), col("previous_transactions")
    sections = {
        "summary": [
            format_string("Total Sales: %s", format_money("revenue")),
            format_string("Total Transactions: %s", "transactions"),
            *leader_lines,
        ],
        "comparison": [
            format_comparison(
                "Total Sales",
                format_money("revenue"),
                format_money("previous_revenue"),
                "revenue_change_pct",
            ),
            format_comparison(
                "Total Transactions", *transactions, "transactions_change_pct"
            ),
        ],
    }
    lines = [
        struct(lit(section).alias("section"), lit(pos).alias("pos"), line.alias("line"))
        for section, section_lines in sections.items()
        for pos, line in enumerate(section_lines, start=1)
    ]
    return F.filter(array(*lines), lambda entry: entry["line"].isNotNull())
