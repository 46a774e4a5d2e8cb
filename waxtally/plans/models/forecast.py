"""Forecast next week's daily sales per genre.

Each genre is forecast as a share of the total market. The market model is an exponential trend with day-of-week
seasonality, fitted by least squares to log daily units and then rescaled to match the last week. A genre's share is an
exponentially weighted average that favors recent days. Days with no sales are treated as outages and excluded.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
)

from waxtally import defaults
from waxtally.functions.numbers import zero_if_null
from waxtally.plans import star
from waxtally.plans.models.quality import publish
from waxtally.scratch import stage
from waxtally.sources.store import open_tables

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 5


def genre_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = defaults.LAST_WEEK_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the forecast for the week starting at `cut_off`, with actuals and a previous-week baseline."""
    tables = open_tables(spark, data_dir)
    sales = tables.sales.where(col("sale_day") < cut_off + timedelta(days=HORIZON_DAYS))
    day_offset = datediff("sale_day", lit(cut_off)).alias("day")
    daily = stage(
        star.sum_by_genre(
            tables,
            star.release_totals(tables, sales, day_offset),
            "day",
            measures=["units"],
        )
    )

    baseline = daily.select(
        "genre_name", (col("day") + 7).alias("day"), col("units").alias("baseline")
    )
    compared = (
        forecast(daily.where(col("day") < 0))
        .join(daily, ["genre_name", "day"], "left")
        .join(baseline, ["genre_name", "day"], "left")
        .select(
            "genre_name",
            date_add(lit(cut_off), "day").alias("sale_day"),
            zero_if_null("units").alias("actual_units"),
            zero_if_null("baseline").alias("baseline_units"),
            "forecast_units",
        )
    )
    return publish("genre_forecasts", compared, _absolute_errors, out_dir)


def forecast(history: DataFrame) -> DataFrame:
    """Predict `forecast_units` for each `day` starting at 0, from historical `units` per `genre_name`."""
    daily_totals = star.roll_up(history, "day", measures=["units"])
    fitted_units = _fit_market(daily_totals)
    scale = (
        daily_totals.orderBy(desc("day"))
        .limit(7)
        .agg(F.sum("units") / F.sum(fitted_units))
        .scalar()
    )

    # The lower bound prevents the weights from underflowing to zero when the history ended years ago.
    weighted_units = F.sum(
        greatest(F.pow(2, col("day") / HALF_LIFE_DAYS), lit(1e-100)) * col("units")
    )
    genres = history.groupBy("genre_name").agg(weighted_units.alias("weighted_units"))
    share = col("weighted_units") / daily_totals.agg(weighted_units).scalar()

    genre_days = genres.withColumn(
        "day", explode(sequence(lit(0), lit(HORIZON_DAYS - 1)))
    )
    return genre_days.select(
        "genre_name",
        "day",
        F.round(share * scale * fitted_units, 4).alias("forecast_units"),
    )


def _fit_market(daily_totals: DataFrame) -> Column:
    """Fit total units across all genres and return the model as an expression of `day`."""
    log_totals = daily_totals.withColumn("log_units", log("units"))
    weekday_stats = (
        log_totals.groupBy(pmod("day", lit(7)).alias("weekday"))
        .agg(
            avg("day").alias("mean_day"),
            avg("log_units").alias("mean_log"),
            regr_sxx("log_units", "day").alias("sxx"),
            regr_sxy("log_units", "day").alias("sxy"),
        )
        .collect()
    )
    slope = sum(row.sxy for row in weekday_stats) / (
        sum(row.sxx for row in weekday_stats) or 1
    )
    intercepts = {
        row.weekday: row.mean_log - slope * row.mean_day for row in weekday_stats
    }
    mean_intercept = sum(intercepts.values()) / (len(intercepts) or 1)
    seasonality = lit([intercepts.get(weekday, mean_intercept) for weekday in range(7)])
    return exp(seasonality[pmod("day", lit(7))] + slope * col("day"))


def _absolute_errors(compared: DataFrame) -> dict[str, float]:
    errors = (
        F.sum(F.abs(col(f"{method}_units") - col("actual_units"))).alias(
            f"{method}_error"
        )
        for method in ("forecast", "baseline")
    )
    return compared.agg(*errors).first().asDict()
