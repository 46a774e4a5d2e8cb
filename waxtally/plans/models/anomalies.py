"""Detect surges and likely outages in hourly sales volume.

Sales are scanned once; all later steps operate on one row per hour.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    when,
)

from waxtally.functions.times import hour_number, hour_start
from waxtally.operators.calendar import generate_series
from waxtally.scratch import checkpoint
from waxtally.sources.store import open_tables

HOURS_PER_WEEK = 168
# When typical volume is at least BUSY_UNITS, zero sales or a spike above SURGE_FACTOR times typical is never noise.
BUSY_UNITS, SURGE_FACTOR = 20, 4
MIN_DEVIATIONS = 4


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and expected units per hour, with a `verdict` of 'surge', 'drop' or 'normal'.

    The expected value is the median for that weekday and hour, scaled to that week's sales level.
    Medians keep the baseline robust to the anomalies themselves.
    """
    hourly_sales = (
        open_tables(spark, data_dir)
        .sales.groupBy(hour_number("sale_date").alias("hour"))
        .count()
    )
    hourly_sales = checkpoint(hourly_sales.withColumnRenamed("count", "units"))
    hours = (
        generate_series(hourly_sales, "hour")
        .join(hourly_sales, "hour", "left")
        .fillna(0)
    )
    units = col("units")
    typical = col("typical_units")
    expected = col("expected_units")

    hour_of_week_window = Window.partitionBy(pmod("hour", lit(HOURS_PER_WEEK)))
    week_window = Window.partitionBy(floor(col("hour") / HOURS_PER_WEEK))
    # The weighted median is the scale factor that minimizes absolute error over the week.
    week_scale = percentile(
        try_divide(units, typical), 0.5, (2 * typical).cast("bigint")
    ).over(week_window)
    # The Anscombe transform gives Poisson counts approximately unit variance, regardless of their mean.
    deviation = 2 * (sqrt(units + 3 / 8) - sqrt(expected + 3 / 8))
    hours = checkpoint(
        hours.withColumn(
            "typical_units", percentile(units, 0.5).over(hour_of_week_window)
        )
        .withColumn(
            "expected_units", typical * least(greatest(week_scale, lit(0.5)), lit(2.0))
        )
        .withColumn("deviation", F.abs(deviation))
    )

    # Real sales are overdispersed, so the threshold also scales with the 90th percentile of the deviations.
    threshold = hours.agg(
        greatest(2 * percentile("deviation", 0.9), lit(MIN_DEVIATIONS))
    ).scalar()
    is_extreme = (typical >= BUSY_UNITS) & (
        (units == 0) | (units > SURGE_FACTOR * typical)
    )
    direction = when(units > expected, "surge").otherwise("drop")
    verdict = when(is_extreme | (col("deviation") > threshold), direction).otherwise(
        "normal"
    )
    return hours.select(
        hour_start("hour").alias("sale_hour"),
        units,
        typical,
        expected,
        verdict.alias("verdict"),
    )
