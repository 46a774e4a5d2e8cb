"""Sales of new releases by days since release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from waxtally.functions.money import cents_to_dollars
from waxtally.functions.numbers import zero_if_null
from waxtally.plans import star
from waxtally.sources.store import open_tables


def release_launch_curve(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Return sales per release by age in days, for albums and tracks released within the sales history.

    A release is counted only at ages the history covers, so recent releases do not bias the tail of the
    curve downward. Pre-orders are attributed to the release date.
    """
    tables = open_tables(spark, data_dir)
    history_bounds = tables.sales.agg(
        struct(F.min("sale_day").alias("first"), F.max("sale_day").alias("last"))
    )
    launches = (
        tables.releases.where(col("release_type").isNotNull())
        .withColumn("history", history_bounds.scalar())
        .where(col("release_date").between(col("history.first"), col("history.last")))
    )

    max_age = least(datediff("history.last", "release_date"), lit(days - 1))
    release_counts = (
        launches.groupBy("release_type", max_age.alias("oldest_age"))
        .count()
        .withColumn("age_days", explode(sequence(lit(0), "oldest_age")))
        .groupBy("release_type", "age_days")
        .agg(F.sum("count").alias("observed_releases"))
    )
    daily_sales = star.aggregate_sales(tables.sales, "release_id", "sale_day").join(
        launches, "release_id"
    )
    sales_with_age = daily_sales.withColumn(
        "age_days", greatest(datediff("sale_day", "release_date"), lit(0))
    )
    totals_by_age = star.roll_up(sales_with_age, "release_type", "age_days")

    return release_counts.join(
        totals_by_age, ["release_type", "age_days"], "left"
    ).select(
        "release_type",
        "age_days",
        "observed_releases",
        zero_if_null("units").alias("units"),
        cents_to_dollars("cents").alias("revenue"),
        (zero_if_null("units") / col("observed_releases")).alias("units_per_release"),
    )
