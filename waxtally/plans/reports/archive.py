"""Report archive for the download page: one small JSON document per day, with the date in its file name."""

import json
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
)

from waxtally.plans.reports.printed import format_report_lines
from waxtally.sources.files import Folder
from waxtally.sources.schemas import Table
from waxtally.sources.tables import create_empty_df

# File name prefix for archived reports; the ISO date follows.
NAME_PREFIX = "daily_sales_report_"
DOCUMENT_SCHEMA = (
    "transactions bigint, revenue double, lines array<struct<section: string, pos: int, line: string>>, "
    "sections array<struct<section: string, pos: int, entry_name: string, amount: double>>"
)
ARCHIVED_REPORTS = Table(
    "archived_reports", f"report_date date, report_name string, {DOCUMENT_SCHEMA}"
)
LEADER_OF_SECTION = {
    "genres": "top_genre",
    "artists": "top_artist",
    "album": "top_album",
    "track": "top_track",
}


def report_name(day: date) -> str:
    return f"{NAME_PREFIX}{day.isoformat()}"


def archive_report(sections: DataFrame, folder: str, day: date) -> None:
    """Write a day's sections and their formatted text lines, overwriting any existing file for that day.

    Spark's writers cannot set file names, so the document (under fifty rows) is written from the driver.
    """

    def get_value(section: str, pos: int, name: str = "amount") -> Column:
        return F.max(when((col("section") == section) & (col("pos") == pos), col(name)))

    summary = {
        "sections": sort_array(
            collect_list(struct("section", "pos", "entry_name", "amount"))
        )
    }
    for measure, dtype in (("revenue", "double"), ("transactions", "bigint")):
        summary[measure], summary[f"previous_{measure}"] = get_value(measure, 1).cast(
            dtype
        ), get_value(measure, 2).cast(dtype)
        summary[f"{measure}_change_pct"] = get_value(measure, 3)
    for section, leader in LEADER_OF_SECTION.items():
        summary[leader], summary[f"{leader}_revenue"] = get_value(
            section, 1, "entry_name"
        ), get_value(section, 1)

    document = to_json(
        struct(
            "transactions", "revenue", format_report_lines().alias("lines"), "sections"
        )
    )
    summary_df = sections.coalesce(1).agg(
        *(expr.alias(name) for name, expr in summary.items())
    )
    Folder(sections.sparkSession, folder).replace_text(
        _file_name(day), summary_df.select(document).first()[0]
    )


def read_archived_report(spark: SparkSession, folder: str, day: date) -> dict:
    """Read one day's report document, raising `FileNotFoundError` if it does not exist."""
    archive = Folder(spark, folder)
    if not archive.holds(_file_name(day)):
        raise FileNotFoundError(f"No report for {day} is stored in {folder}")
    return json.loads(archive.read_text(_file_name(day)))


def archived_reports(
    spark: SparkSession, folder: str, first_day: date, last_day: date
) -> DataFrame:
    """Read the reports whose file name contains a date from `first_day` to `last_day`, inclusive.

    The filter uses only the file name, so Spark pushes it down to the file listing. Out-of-range reports
    and unrelated files are never opened.
    """
    if not Folder(spark, folder).exists():
        return create_empty_df(spark, ARCHIVED_REPORTS)
    pattern = rf"\A({NAME_PREFIX}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}))(?:\.|\z)"
    name, date_str = (
        regexp_extract("_metadata.file_name", pattern, group) for group in (1, 2)
    )
    day = date_str.try_cast("date")
    return (
        spark.read.schema(DOCUMENT_SCHEMA)
        .json(folder, mode="FAILFAST")
        .where(day.between(first_day, last_day))
        .select(day.alias("report_date"), name.alias("report_name"), "*")
    )


def _file_name(day: date) -> str:
    return f"{report_name(day)}.json"
