"""Trends page queries: charts for a selected date or date range."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, substring, when

from waxtally import defaults
from waxtally.functions.money import cents_to_dollars
from waxtally.functions.times import hour_number, hour_start, timestamp_literal
from waxtally.operators import union_all
from waxtally.plans import star
from waxtally.scratch import checkpoint
from waxtally.session import run_concurrently
from waxtally.sources.store import open_tables
from waxtally.sources.tables import Tables


def trend_charts(
    tables: Tables, first_day: date, last_day: date | None = None
) -> DataFrame:
    """Build all of the page's charts for a date or date range, including the midnight that ends the range.

    Besides the three rankings, 'hours' has the units of each clock hour with sales, in chronological order, and
    'release_types' counts the whole catalogue, regardless of the date range.
    """
    last_day = last_day or first_day
    if last_day < first_day:
        raise ValueError(
            f"The range ends on {last_day}, before it starts on {first_day}"
        )
    start, end = (
        datetime.combine(day, time())
        for day in (first_day, last_day + timedelta(days=1))
    )
    sales = star.sales_between(tables, start, end)

    hour_label = substring(
        hour_start("hour").cast("string"), 1, len("YYYY-MM-DD HH:00")
    )
    releases, hourly = run_concurrently(
        tables.spark,
        lambda: star.materialize_release_totals(tables, sales),
        lambda: checkpoint(
            star.aggregate_sales(
                sales, "country_id", hour_number("sale_date").alias("hour")
            )
        ),
    )
    units_per_hour = hourly.groupBy("hour").agg(F.sum("units").alias("count"))
    units_per_hour = units_per_hour.withColumns(
        {"chart": lit("hours"), "entry_name": hour_label}
    )
    type_counts = (
        tables.releases.groupBy(col("release_type").alias("entry_name"))
        .count()
        .dropna()
    )
    type_counts = type_counts.withColumn("chart", lit("release_types"))

    chart_window = Window.partitionBy("chart").orderBy(
        "hour", desc("count"), "entry_name"
    )
    count_charts = union_all([units_per_hour, type_counts]).withColumns(
        {"pos": row_number().over(chart_window), "amount": col("count").cast("double")}
    )
    return union_all([_rankings(tables, releases, hourly), count_charts]).select(
        "chart", "entry_name", "pos", "amount"
    )


def dashboard_trends(
    spark: SparkSession,
    data_dir: str,
    first_day: date = defaults.RANGE_START,
    last_day: date = defaults.REPORT_DAY,
) -> DataFrame:
    """Return the top artists, genres and countries, units per hour and release types for a date range."""
    return trend_charts(open_tables(spark, data_dir), first_day, last_day)


def single_date_trends(
    spark: SparkSession, data_dir: str, day: date = defaults.REPORT_DAY
) -> DataFrame:
    """Return the rankings for one date in two modes: 'day' for the whole day and 'exact' for midnight only.

    The 'exact' mode matches what a direct equality comparison of a sale's timestamp with a date selects.
    """
    tables = open_tables(spark, data_dir)
    modes = when(
        col("sale_date") == timestamp_literal(day), lit(["day", "exact"])
    ).otherwise(lit(["day"]))
    sales = star.sales_on(tables, day).withColumn("date_mode", explode(modes))
    releases = star.materialize_release_totals(tables, sales, "date_mode")
    rankings = _rankings(
        tables,
        releases,
        star.aggregate_sales(sales, "country_id", "date_mode"),
        "date_mode",
    )
    return rankings.select("date_mode", "chart", "pos", "entry_name", "amount")


def _rankings(
    tables: Tables, releases: DataFrame, countries: DataFrame, *keys: str
) -> DataFrame:
    """Return the top artists by units and the top genres and countries by revenue, from totals per id."""
    totals = union_all(
        [
            star.as_chart(
                "artists", star.sum_by_artist(tables, releases, *keys), "artist_name"
            ),
            star.as_chart(
                "genres", star.sum_by_genre(tables, releases, *keys), "genre_name"
            ),
            star.as_chart(
                "countries",
                star.sum_by_name(countries, tables.countries, *keys),
                "country_name",
            ),
        ]
    )
    amount = when(col("chart") == "artists", col("units")).otherwise(
        cents_to_dollars("cents")
    )
    return star.top_entries(totals.withColumn("amount", amount), *keys, by="amount")
