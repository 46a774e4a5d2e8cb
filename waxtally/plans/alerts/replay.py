"""Replay the hourly alert runs over the full history in a single pass over the sales.

Runs occur at every hour boundary after the first sale, up to the first hour boundary after the last sale.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, explode, lit

from waxtally.functions.numbers import zero_if_null
from waxtally.functions.times import hour_start
from waxtally.operators import literal_frame
from waxtally.operators.trailing import (
    FLOW_COLUMNS,
    leader_candidate_windows,
    growing_windows,
    hourly_flows,
    with_hours,
)
from waxtally.plans import star
from waxtally.plans.alerts import rules
from waxtally.scratch import stage
from waxtally.sources.store import open_tables
from waxtally.sources.tables import Tables


def release_flows(tables: Tables, sales: DataFrame) -> DataFrame:
    """Return the hourly flows of each stored release. `sales` must have the columns added by `with_hours`."""
    return star.with_releases(tables, hourly_flows(sales, "release_id"))


def leader_change_replay(
    spark: SparkSession, data_dir: str, period_hours: int = rules.PERIOD_HOURS
) -> DataFrame:
    """Return the top artist and top genre of both windows at every hour, and whether their alert fired."""
    tables = open_tables(spark, data_dir)
    sales = with_hours(tables.sales, "sale_date")
    flows = stage(
        rules.by_topic(
            tables, release_flows(tables, sales), "hour", measures=FLOW_COLUMNS
        )
    )
    first_hour, last_hour = sales.agg(F.min("next_hour"), F.max("next_hour")).first()
    hours = range(0) if first_hour is None else range(first_hour, last_hour + 1)
    leaders = rules.leaders(
        leader_candidate_windows(flows, "alert_kind", "topic", period_hours, hours),
        "hour",
    )

    runs = spark.range(hours.start, hours.stop).toDF("hour")
    alert_grid = runs.withColumn("alert_kind", explode(lit(list(rules.LEADER_KINDS))))
    return alert_grid.join(leaders, ["hour", "alert_kind"], "left").select(
        hour_start("hour").alias("as_of"),
        "alert_kind",
        col("recent.topic").alias("recent_leader"),
        zero_if_null("recent.recent_units").alias("recent_units"),
        col("historic.topic").alias("historic_leader"),
        zero_if_null("historic.historic_units").alias("historic_units"),
        coalesce("fired", lit(False)).alias("fired"),
    )


def genre_growth_replay(
    spark: SparkSession,
    data_dir: str,
    period_hours: int = rules.PERIOD_HOURS,
    threshold_pct: float = rules.THRESHOLD_PCT,
) -> DataFrame:
    """Return every growth alert that hourly runs would have fired."""
    return _growth_alerts(
        open_tables(spark, data_dir), [period_hours], threshold_pct
    ).select(
        hour_start("hour").alias("as_of"),
        col("topic").alias("genre_name"),
        *rules.WINDOW_UNITS,
        "growth_pct",
        "followers",
    )


def alert_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = (24, 48, 96),
    thresholds: Sequence[int] = (10, 20, 50, 100),
) -> DataFrame:
    """Count the growth alerts and messages that each comparison period and threshold would have produced."""
    exploded_thresholds = explode(lit(list(thresholds)))
    alert_counts = (
        _growth_alerts(open_tables(spark, data_dir), periods, min(thresholds))
        .withColumn("threshold_pct", exploded_thresholds)
        .where(col("growth_pct") > col("threshold_pct"))
        .groupBy("period_hours", "threshold_pct")
        .agg(
            count("*").alias("alerts"),
            count_distinct("topic").alias("alerted_genres"),
            count_distinct("hour").alias("alert_hours"),
            F.sum("followers").alias("messages"),
        )
    )
    param_grid = literal_frame(spark, "period_hours", periods).withColumn(
        "threshold_pct", exploded_thresholds
    )
    return param_grid.join(
        alert_counts, ["period_hours", "threshold_pct"], "left"
    ).fillna(0)


def _growth_alerts(
    tables: Tables, periods: Sequence[int], threshold_pct: float
) -> DataFrame:
    releases = release_flows(tables, with_hours(tables.sales, "sale_date"))
    flows = star.sum_by_genre(
        tables, releases, "hour", measures=FLOW_COLUMNS
    ).withColumnRenamed("genre_name", "topic")
    return rules.growth_alerts(
        tables, growing_windows(flows, "topic", periods), threshold_pct
    )
