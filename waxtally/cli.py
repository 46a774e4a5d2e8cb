"""Command-line interface with one subcommand per scheduled job and one for running any query."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from waxtally.catalog import QUERIES
from waxtally.plans.alerts.hourly import STANDARD_RULES, run_alerts
from waxtally.plans.alerts.rules import AlertRules
from waxtally.plans.dashboard.front_page import overview
from waxtally.plans.dashboard.trends_page import trend_charts
from waxtally.plans.reports.archive import archived_reports
from waxtally.plans.reports.backfill import daily_report_backfill
from waxtally.plans.reports.daily import archive_folder, run_daily_report
from waxtally.plans.schedule.run import Inputs, run_schedule
from waxtally.plans.subscriptions.merge import merge_changes
from waxtally.plans.trends.rollup import merge_sales
from waxtally.plans.warehouse.bootstrap import bootstrap
from waxtally.plans.warehouse.compaction import compact_warehouse
from waxtally.plans.warehouse.genre_variants import merge_genre_variants
from waxtally.plans.warehouse.load import load_backlog, load_landed_files, require_polls
from waxtally.plans.warehouse.repair import REPAIRS, repair_catalogue
from waxtally.scratch import temporary_stages
from waxtally.session import start_session
from waxtally.sources.inbox import Inbox, reopen_days
from waxtally.sources.schemas import (
    FEED_POLLS,
    ITEM_PAGES,
    SALES,
    SUBSCRIPTION_CHANGES,
    Table,
)
from waxtally.sources.store import Store, open_tables
from waxtally.sources.tables import Tables
from waxtally.streaming.alerts import start_alerts
from waxtally.streaming.daily_leaders import start_daily_leaders
from waxtally.streaming.feed_load import start_feed_load
from waxtally.streaming.genre_trending import start_genre_trending
from waxtally.streaming.hourly_sales import start_hourly_sales
from waxtally.streaming.page_match import start_page_match
from waxtally.streaming.sale_dedupe import start_sale_dedupe
from waxtally.streaming.subscriptions import start_subscriptions

# Stream name -> (start function, inbox source tables, whether it needs stored tables).
STREAMS = {
    "feed-load": (start_feed_load, [FEED_POLLS], True),
    "sale-dedupe": (start_sale_dedupe, [FEED_POLLS], False),
    "page-match": (start_page_match, [FEED_POLLS, ITEM_PAGES], False),
    "hourly-sales": (start_hourly_sales, [SALES], False),
    "daily-leaders": (start_daily_leaders, [SALES], True),
    "genre-trending": (start_genre_trending, [SALES], True),
    "alerts": (start_alerts, [SALES], True),
    "subscriptions": (start_subscriptions, [SUBSCRIPTION_CHANGES], True),
}
FOLDER_ARG_HELP = {
    "data": "a warehouse, or a folder with one <table>.parquet for each table",
    "warehouse": "the warehouse to change",
    "inbox": "where new rows land, in one subfolder for each table",
    "pages": "the folder with item_pages.parquet and place_names.parquet",
    "out": "where the job keeps its output",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("waxtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session(f"waxtally {args.command}")
    with temporary_stages(spark):
        result = args.run(spark, args)
        if result is not None and args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(args.show, truncate=False)


def _bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Set up a warehouse from exported tables."""
    bootstrap(Tables(spark, args.data), args.warehouse, args.subscribers)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the polls that have landed, and the waiting sales whose page has."""
    store = _open_warehouse(spark, args)
    pages = Tables(spark, args.pages)
    inbox = _open_inbox(spark, args, FEED_POLLS)
    if args.by_day:
        load_backlog(store, inbox.read(), pages)
    else:
        load_landed_files(store, inbox, pages)
        require_polls(store, inbox)


def _merge_subscriptions(spark: SparkSession, args: Namespace) -> None:
    """Apply the sign-up form's commands, and erase those who unsubscribed."""
    merge_changes(
        _open_warehouse(spark, args),
        _open_inbox(spark, args, SUBSCRIPTION_CHANGES),
        erase=True,
    )


def _schedule(spark: SparkSession, args: Namespace) -> None:
    """Load, merge, queue all alerts and reports that are due, and then erase those who unsubscribed."""
    polls, changes = (
        _open_inbox(spark, args, table) for table in (FEED_POLLS, SUBSCRIPTION_CHANGES)
    )
    inputs = Inputs(polls, changes, Tables(spark, args.pages))
    run_schedule(
        _open_warehouse(spark, args),
        inputs,
        args.out,
        args.until,
        args.since,
        erase=True,
    )


def _reopen_inbox(spark: SparkSession, args: Namespace) -> None:
    """Have the next runs look for new files in the finished days of their inboxes too."""
    reopen_days(_open_warehouse(spark, args))


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clear dangling references and merge releases that are stored twice."""
    store = _open_warehouse(spark, args)
    repair_catalogue(store)
    return store.read(REPAIRS).groupBy("table_name", "reason").count()


def _merge_genres(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge genres that are spellings of one tag."""
    return merge_genre_variants(_open_warehouse(spark, args)).where(
        "genre_id <> survivor_id"
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that frequent loads leave."""
    compact_warehouse(_open_warehouse(spark, args))


def _daily_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a day's report and queue it for subscribers."""
    return run_daily_report(open_tables(spark, args.data), args.out, args.day)


def _list_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the archived reports of a day or a range of days."""
    reports = archived_reports(
        spark, archive_folder(args.out), args.first_day, args.last_day or args.first_day
    )
    return reports.drop("lines", "sections").orderBy("report_date")


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the daily summaries of some days, or of all."""
    return daily_report_backfill(
        spark, args.data, args.out, args.first_day, args.last_day
    )


def _queue_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Queue the alerts on new leaders and growing genres."""
    rules = AlertRules(args.interval_minutes, args.period_minutes, args.threshold_pct)
    return run_alerts(open_tables(spark, args.data), args.out, args.as_of, rules).drop(
        "body"
    )


def _refresh_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge newly loaded sales into the daily totals by country and genre."""
    tables = open_tables(spark, args.data)
    merge_sales(Store(spark, args.out), tables, tables.sales)


def _overview(spark: SparkSession, args: Namespace) -> DataFrame:
    """The dashboard's front page."""
    return overview(open_tables(spark, args.data), args.day)


def _trends(spark: SparkSession, args: Namespace) -> DataFrame:
    """The dashboard's trends page."""
    return trend_charts(open_tables(spark, args.data), args.first_day, args.last_day)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a job continuously."""
    start_stream, source_tables, needs_tables = STREAMS[args.name]
    inputs = [_open_inbox(spark, args, table).stream() for table in source_tables]
    if needs_tables:
        inputs.append(open_tables(spark, args.data))
    start_stream(*inputs, args.out, args.every).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any query with its default parameters."""
    return QUERIES[args.name](spark, args.data)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.warehouse)
    if not store.state.version:
        raise FileNotFoundError(
            f"There is no warehouse in {args.warehouse}; set one up with `bootstrap`"
        )
    return store


def _open_inbox(spark: SparkSession, args: Namespace, table: Table) -> Inbox:
    return Inbox(spark, f"{args.inbox}/{table.name}", table)


def _parse_utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="waxtally", description="Sales-trend analytics for a music marketplace."
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write a result as Parquet instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how much of a result to show",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *folder_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder_arg in folder_args:
            subparser.add_argument(
                f"--{folder_arg}", required=True, help=FOLDER_ARG_HELP[folder_arg]
            )
        return subparser

    parse_date = date.fromisoformat
    setup = add_command("bootstrap", _bootstrap, "data", "warehouse")
    setup.add_argument(
        "--subscribers",
        type=int,
        help="how many to size the address book for; default: as exported",
    )
    load = add_command("load", _load, "warehouse", "inbox", "pages")
    load.add_argument(
        "--by-day", action="store_true", help="commit one batch for each day of polling"
    )
    add_command("merge-subscriptions", _merge_subscriptions, "warehouse", "inbox")
    schedule = add_command("schedule", _schedule, "warehouse", "inbox", "pages", "out")
    schedule.add_argument(
        "--until",
        type=_parse_utc_time,
        help="in UTC unless it has an offset; default: now",
    )
    schedule.add_argument(
        "--since",
        type=_parse_utc_time,
        help="where the very first run starts; default: its last hour",
    )
    add_command("reopen-inbox", _reopen_inbox, "warehouse")
    add_command("repair", _repair, "warehouse")
    add_command("merge-genres", _merge_genres, "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("refresh-totals", _refresh_totals, "data", "out")

    report = add_command("daily-report", _daily_report, "data", "out")
    report.add_argument("--day", type=parse_date, help="default: yesterday")
    list_reports = add_command("reports", _list_reports, "out")
    list_reports.add_argument("first_day", type=parse_date)
    list_reports.add_argument("last_day", type=parse_date, nargs="?")
    backfill = add_command("backfill", _backfill, "data", "out")
    backfill.add_argument("first_day", type=parse_date, nargs="?")
    backfill.add_argument("last_day", type=parse_date, nargs="?")

    alerts = add_command("alerts", _queue_alerts, "data", "out")
    alerts.add_argument(
        "--as-of",
        type=_parse_utc_time,
        help="in UTC unless it has an offset; default: the last whole hour",
    )
    alerts.add_argument(
        "--interval-minutes", type=int, default=STANDARD_RULES.interval_minutes
    )
    alerts.add_argument(
        "--period-minutes", type=int, default=STANDARD_RULES.period_minutes
    )
    alerts.add_argument(
        "--threshold-pct", type=float, default=STANDARD_RULES.threshold_pct
    )

    add_command("overview", _overview, "data").add_argument(
        "--day", type=parse_date, help="default: today"
    )
    trends = add_command("trends", _trends, "data")
    trends.add_argument("first_day", type=parse_date)
    trends.add_argument("last_day", type=parse_date, nargs="?")

    stream = add_command("stream", _run_stream, "data", "inbox", "out")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="such as '10 minutes'; default: catch up and stop"
    )
    add_command("query", _run_query, "data").add_argument(
        "name", choices=sorted(QUERIES), metavar="name"
    )
    return parser
