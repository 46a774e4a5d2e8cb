"""Approximate weekly best-selling releases (heavy hitters)."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, count, inline, lit

from waxtally.functions.times import week_start
from waxtally.sources.store import open_tables

# The error of a frequent-items sketch with n counters is at most SKETCH_ERROR_FACTOR / n of the total count.
SKETCH_ERROR_FACTOR = 3.5


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return the releases with at least `min_share` of a week's units; some just below it may also be included.

    Each task emits one frequent-items sketch per week, which avoids counting and shuffling the long tail.
    Estimation error is at most `min_share / 10` of the week's units.
    """
    tables = open_tables(spark, data_dir)
    max_error = min_share / 10
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    num_counters = math.ceil(SKETCH_ERROR_FACTOR / max_error)
    weekly_top_k = (
        tables.sales.where(col("release_id").isNotNull())
        .groupBy(week_start("sale_day").alias("week_start"))
        .agg(
            count("*").alias("week_units"),
            call_function(
                "approx_top_k", "release_id", lit(top_k), lit(num_counters)
            ).alias("best"),
        )
    )
    return (
        weekly_top_k.select(
            "week_start",
            "week_units",
            inline("best").alias("release_id", "estimated_units"),
        )
        .where(col("estimated_units") >= (min_share - max_error) * col("week_units"))
        .join(tables.releases, "release_id", "left")
        .select(
            "week_start", "release_id", "release_name", "week_units", "estimated_units"
        )
    )
