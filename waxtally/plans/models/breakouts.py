"""Predict which artists are about to double their sales.

A logistic regression is trained on features from two weeks earlier, so its labels are known by the
cut-off. The features are an artist's sales volume, their sales momentum, and the share of sales from
new releases, which tend to decline.
"""

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from waxtally import defaults
from waxtally.plans import star
from waxtally.plans.models.quality import publish
from waxtally.scratch import stage
from waxtally.sources.store import open_tables

WINDOW_DAYS = 14
MIN_UNITS = 5
FRESH_DAYS = 21
# Additive smoothing: damp momentum as if the artist had this many extra sales, spread evenly over the window.
SMOOTHING_UNITS = 5


def breakout_artist_prediction(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = defaults.LAST_FORTNIGHT_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Score each artist's probability of doubling sales in the two weeks from `cut_off` versus the previous two."""
    tables = open_tables(spark, data_dir)
    sales = star.sales_on(
        tables,
        cut_off - timedelta(days=3 * WINDOW_DAYS),
        cut_off + timedelta(days=WINDOW_DAYS - 1),
    )
    releases = star.release_totals(
        tables, sales, datediff("sale_day", lit(cut_off)).alias("day")
    )
    releases = releases.withColumn("released", datediff("release_date", lit(cut_off)))

    released_before_cut_off = col("released") < 0
    measures = {
        "recent_units": _units(-WINDOW_DAYS, 0),
        "next_units": _units(0, WINDOW_DAYS),
        "then_recent": _units(-2 * WINDOW_DAYS, -WINDOW_DAYS, released_before_cut_off),
        **_feature_inputs("then", -WINDOW_DAYS),
        **_feature_inputs("now", 0),
    }
    artists = stage(
        star.sum_by_artist(
            tables, releases.withColumns(measures), measures=list(measures)
        )
    )

    training_data = artists.where(col("then_recent") >= MIN_UNITS).select(
        array_to_vector(array(*_features("then"))).alias("features"),
        (col("now_units") >= 2 * col("then_recent")).cast("double").alias("label"),
    )
    scored = artists.where(col("recent_units") >= MIN_UNITS).select(
        "artist_name",
        "recent_units",
        "next_units",
        (col("next_units") >= 2 * col("recent_units")).alias("broke_out"),
        F.round(_fit_breakout_probability(training_data, _features("now")), 6).alias(
            "score"
        ),
    )
    return publish("breakout_scores", scored, _ranking_metrics, out_dir)


def _units(first_day: int, end_day: int, condition: Column | bool = True) -> Column:
    return when(
        col("day").between(first_day, end_day - 1) & condition, col("units")
    ).otherwise(0)


def _feature_inputs(prefix: str, as_of_day: int) -> dict[str, Column]:
    """Return the columns to sum per artist, using only sales and releases before `as_of_day`."""
    is_released = col("released") < as_of_day
    units = _units(as_of_day - WINDOW_DAYS, as_of_day, is_released)
    long_units = _units(as_of_day - 2 * WINDOW_DAYS, as_of_day, is_released)
    days_ago = as_of_day - col("day") - 0.5
    return {
        f"{prefix}_units": units,
        f"{prefix}_long_units": long_units,
        f"{prefix}_lean": units * (WINDOW_DAYS / 2 - days_ago),
        f"{prefix}_long_lean": long_units * (WINDOW_DAYS - days_ago),
        f"{prefix}_fresh_units": when(
            col("released") >= as_of_day - FRESH_DAYS, units
        ).otherwise(0),
    }


def _features(prefix: str) -> list[Column]:
    units = col(f"{prefix}_units")
    long_units = col(f"{prefix}_long_units")
    return [
        log1p(units),
        col(f"{prefix}_lean") / (units + SMOOTHING_UNITS),
        col(f"{prefix}_long_lean") / (long_units + SMOOTHING_UNITS),
        col(f"{prefix}_fresh_units") / (units + 1),
    ]


def _fit_breakout_probability(
    training_data: DataFrame, features: list[Column]
) -> Column:
    """Fit the model and return its probability expression, or the base rate if only one class is present."""
    base_rate = training_data.agg(avg("label")).first()[0] or 0.0
    if base_rate in (0, 1):
        return lit(base_rate)
    model = GeneralizedLinearRegression(family="binomial", regParam=0.05, tol=1e-3).fit(
        training_data
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def _ranking_metrics(scored: DataFrame) -> dict[str, float | None]:
    num_artists, num_breakouts = scored.agg(count("*"), count_if("broke_out")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    labelled = scored.withColumn("label", col("broke_out").cast("double"))
    auc = evaluator.evaluate(labelled) if 0 < num_breakouts < num_artists else None
    return {"artists": num_artists, "breakouts": num_breakouts, "area_under_roc": auc}
