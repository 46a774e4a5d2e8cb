"""Maintain a live leaderboard of each genre's trailing sales and last-hour growth.

The state is one count per genre and hour in the trailing window. The leaderboard's as-of time only moves forward,
so hours that leave the window are permanently evicted and the state stays bounded.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from waxtally.functions.numbers import zero_if_null
from waxtally.functions.times import hour_start
from waxtally.operators import union_all
from waxtally.operators.running import with_row_number
from waxtally.operators.trailing import with_hours
from waxtally.plans import star
from waxtally.plans.alerts import rules
from waxtally.scratch import new_scratch_path
from waxtally.sources.schemas import SALES, Table
from waxtally.sources.store import Batch, Store, open_tables
from waxtally.sources.tables import Tables
from waxtally.streaming.replay import DELIVERIES, replay
from waxtally.streaming.runner import start_stream

GENRE_HOURS = Table(
    "genre_hours", "genre_name string, next_hour int, due_hour int, units bigint"
)
LEADERBOARD = Table(
    "genre_board",
    "genre_name string, as_of timestamp_ntz, pos int, recent_units bigint, historic_units bigint, "
    "growth_pct double",
)
LEADERBOARD_HOUR = "board_hour"


def start_genre_trending(
    sales: DataFrame, tables: Tables, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Refresh the leaderboard after each micro-batch, as of the first whole hour after the latest sale seen."""
    return start_stream(
        "genre-trending", sales, partial(_refresh_leaderboard, tables), out_dir, every
    )


def stream_genre_trending(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay all sales and return the final leaderboard, with genres ranked by recent units sold."""
    out_dir = new_scratch_path(spark, "genre-trending")
    tables = open_tables(spark, data_dir)
    replay(
        tables,
        {SALES: "sale_id"},
        lambda sales: start_genre_trending(sales, tables, out_dir),
        deliveries,
    )
    return Store(spark, out_dir).read(LEADERBOARD)


def _refresh_leaderboard(tables: Tables, batch: Batch, sales: DataFrame) -> None:
    sales = with_hours(sales, "sale_date")
    batch.raise_mark(LEADERBOARD_HOUR, sales.agg(F.max("next_hour")).first()[0])
    if LEADERBOARD_HOUR not in batch.marks:
        return
    as_of_hour = batch.marks[LEADERBOARD_HOUR]
    in_window = col("next_hour") > as_of_hour - rules.PERIOD_HOURS

    hour_columns = ("next_hour", "due_hour")
    new_counts = star.sum_by_genre(
        tables,
        star.release_totals(tables, sales.where(in_window), *hour_columns),
        *hour_columns
    )
    counts = union_all([batch.read(GENRE_HOURS).where(in_window), new_counts])
    batch.replace(
        GENRE_HOURS,
        star.roll_up(counts, "genre_name", *hour_columns, measures=["units"]),
    )

    window_totals = (
        batch.read(GENRE_HOURS)
        .groupBy("genre_name")
        .agg(
            F.sum("units").alias("recent_units"),
            zero_if_null(F.sum(when(col("due_hour") < as_of_hour, col("units")))).alias(
                "historic_units"
            ),
        )
    )
    ranked = with_row_number(
        window_totals.withColumn("behind", -col("recent_units")),
        ["behind", "genre_name"],
    )
    batch.replace(
        LEADERBOARD,
        ranked.withColumns(
            {"as_of": hour_start(lit(as_of_hour)), "growth_pct": rules.growth()}
        ),
    )
