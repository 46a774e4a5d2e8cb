"""Sale price quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from waxtally.functions.numbers import zero_if_null
from waxtally.operators.running import RunningAggregate, with_running_aggregates
from waxtally.plans import star
from waxtally.scratch import stage
from waxtally.sources.store import open_tables

PERCENTILES = (50, 90, 99)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, upper percentiles and maximum of sale prices per genre and release type.

    Prices are whole cents and cluster around a few list prices, so a histogram summarises any number of sales
    in a few thousand rows per genre. Unlike `percentile_approx`, it can be pre-aggregated before the genre
    join, and it has no rank error.
    """
    tables = open_tables(spark, data_dir)
    releases = star.release_totals(tables, tables.sales, "sale_price").where(
        col("release_type").isNotNull()
    )
    histogram = star.sum_by_genre(
        tables, releases, "release_type", "sale_price", measures=["units"]
    )

    group_keys = ["genre_name", "release_type"]
    units = col("units")
    running_sums = {
        "cheaper": RunningAggregate(F.sum, units),
        "dearer": RunningAggregate(F.sum, units, ahead=True),
    }
    cumulative = with_running_aggregates(
        stage(histogram), group_keys, ["sale_price"], **running_sums
    )
    cumulative_units = zero_if_null("cheaper") + units

    def quantile(percent: int) -> Column:
        reaches_percentile = (
            cumulative_units * 100
            >= (cumulative_units + zero_if_null("dearer")) * percent
        )
        return F.min(when(reaches_percentile, col("sale_price"))).alias(f"p{percent}")

    return cumulative.groupBy(*group_keys).agg(
        F.sum(units).alias("units"),
        F.max("sale_price").alias("max_price"),
        *map(quantile, PERCENTILES),
    )
