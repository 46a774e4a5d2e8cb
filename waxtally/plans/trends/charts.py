"""Daily sales charts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from waxtally.functions.money import cents_to_dollars
from waxtally.plans import star
from waxtally.sources.store import open_tables


def daily_top_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five genres, artists, countries, albums and tracks, with their previous-day rank."""
    tables = open_tables(spark, data_dir)
    entries = star.top_entries(
        star.chart_totals(tables, tables.sales, "sale_day"), "sale_day"
    )
    previous_day_window = (
        Window.partitionBy("chart", "entry_name")
        .orderBy(unix_date("sale_day"))
        .rangeBetween(-1, -1)
    )
    return entries.select(
        "sale_day",
        "chart",
        "pos",
        "entry_name",
        cents_to_dollars("cents").alias("revenue"),
        "units",
        F.max("pos").over(previous_day_window).alias("previous_pos"),
    )
