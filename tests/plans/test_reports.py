from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.building import make_sale_rows
from tests.comparing import collect_sorted_rows
from waxtally.functions.times import utc_now
from waxtally.plans.reports.backfill import daily_report_backfill
from waxtally.plans.reports.daily import (
    OUTBOX,
    daily_report_delivery,
    queue_report,
    run_daily_report,
)
from waxtally.sources.tables import Tables

FIRST, SECOND, THIRD = (date(2025, 12, day) for day in (1, 2, 3))
SALES = [
    ("2025-12-01 10:00", 1, 0.1),
    ("2025-12-01 11:00", 1, 0.2),
    ("2025-12-03 00:00", 1, 5.0),
]
LATE_SALES = [("2025-12-01 12:00", 1, 1.0), ("2025-12-03 12:00", 1, 1.0)]
# Fictitious email addresses.
SUBSCRIBERS = [
    (1, "early@post.example", None, True),
    (2, "late@post.example", None, True),
]


def test_report_defaults_to_yesterday_and_handles_empty_input(
    spark, tables_of, out_dir
):
    start_date = utc_now().date()
    report = run_daily_report(Tables(spark, tables_of()), out_dir).collect()
    assert {row.report_date + timedelta(days=1) for row in report} <= {
        start_date,
        utc_now().date(),
    }
    assert [row.amount for row in report] == [0] * 11
    empty_sections = {row.section for row in report if row.entry_name == "N/A"}
    assert empty_sections == {"genres", "artists", "countries", "album", "track"}


def test_queue_report_raises_if_report_is_not_stored(spark, tables_of, out_dir):
    with pytest.raises(FileNotFoundError):
        queue_report(Tables(spark, tables_of(subscribers=SUBSCRIBERS)), out_dir, FIRST)


def test_delivery_succeeds_with_no_subscribers(spark, tables_of):
    assert (
        daily_report_delivery(
            spark, tables_of(sale_facts=make_sale_rows(*SALES)), FIRST
        ).collect()
        == []
    )


def test_partial_backfill_leaves_other_dates_unchanged(spark, tables_of, out_dir):
    daily_report_backfill(spark, tables_of(sale_facts=make_sale_rows(*SALES)), out_dir)
    corrected_dir = tables_of(sale_facts=make_sale_rows(*SALES, *LATE_SALES))
    reports_df = daily_report_backfill(spark, corrected_dir, out_dir, SECOND, THIRD)
    summary_df = reports_df.select("report_date", "revenue", "revenue_change_pct")
    assert collect_sorted_rows(summary_df) == [
        (FIRST, 0.3, 0.0),
        (SECOND, 0.0, -100.0),
        (THIRD, 6.0, 0.0),
    ]
