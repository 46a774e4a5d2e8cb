import pytest

from tests.building import parse_timestamp
from tests.comparing import collect_sorted_rows
from tests.small_market import MARKET_TABLES
from waxtally.cli import main
from waxtally.plans.trends.rollup import stored_totals
from waxtally.plans.warehouse.load import get_loaded_sales
from waxtally.sources.inbox import Inbox
from waxtally.sources.schemas import SUBSCRIPTION_CHANGES
from waxtally.sources.store import Store
from waxtally.sources.tables import Tables


def test_end_to_end_from_export_to_queued_report(spark, tables_of, tmp_path, capsys):
    # Fictitious email address.
    sign_up = (
        1,
        parse_timestamp("2025-12-29"),
        "fan@post.example",
        "insert",
        None,
        True,
        ["90S R&B"],
    )
    export = Tables(spark, tables_of(**MARKET_TABLES, subscription_changes=[sign_up]))
    data = export.root
    warehouse = tmp_path / "warehouse"
    inbox = tmp_path / "inbox"
    out = tmp_path / "out"
    poll_inbox = Inbox(spark, f"{inbox}/feed_polls")

    def run(command: str) -> None:
        main(command.split())

    run(f"bootstrap --data {data} --warehouse {warehouse}")
    run(f"refresh-totals --data {warehouse} --out {out}")
    poll_inbox.deliver(export.feed_polls)
    run(f"load --warehouse {warehouse} --inbox {inbox} --pages {data}")
    poll_inbox.deliver(
        export.feed_polls.selectExpr("poll_id + 10 AS poll_id", "polled_at", "body")
    )
    run(f"stream feed-load --data {data} --inbox {inbox} --out {warehouse}")

    uncompacted = get_loaded_sales(Store(spark, warehouse))
    run(f"compact --warehouse {warehouse}")
    compacted = get_loaded_sales(Store(spark, warehouse))
    assert collect_sorted_rows(compacted) == collect_sorted_rows(uncompacted)
    # One date partition from the export, plus two that both loads appended to.
    assert (len(uncompacted.inputFiles()), len(compacted.inputFiles())) == (5, 3)

    run(f"refresh-totals --data {warehouse} --out {out}")
    daily_totals = (
        stored_totals(Store(spark, out)).where("grain = 'day'").orderBy("sale_day")
    )
    assert [row.units for row in daily_totals.collect()] == [1, 4, 2]

    Inbox(spark, f"{inbox}/subscription_changes", SUBSCRIPTION_CHANGES).deliver(
        export.subscription_changes
    )
    run(f"merge-subscriptions --warehouse {warehouse} --inbox {inbox}")
    run(f"daily-report --data {warehouse} --out {out} --day 2025-12-30")
    assert "Newcomer" in capsys.readouterr().out
    queued = spark.read.parquet(f"{out}/report_outbox").select(
        "subscriber_email", "transactions", "revenue"
    )
    assert collect_sorted_rows(queued) == [("fan@post.example", 2, 14.0)]
    run(f"reports --out {out} 2025-12-01 2025-12-31")
    assert "daily_sales_report_2025-12-30" in capsys.readouterr().out


def test_saves_query_result(spark, tables_of, out_dir):
    main(
        [
            "--save",
            out_dir,
            "query",
            "place_name_list",
            "--data",
            tables_of(place_names=[("Oslo", "city")]),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(out_dir)) == [
        ("oslo", ["city"], 1, False)
    ]


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
    assert "dashboard_trends" in capsys.readouterr().err


def test_rejects_nonexistent_warehouse(spark, out_dir):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        main(["compact", "--warehouse", out_dir])
