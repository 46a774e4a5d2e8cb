"""Incrementally maintain units sold and revenue per hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from waxtally.functions.money import cents_to_dollars
from waxtally.functions.times import hour_number, hour_start
from waxtally.operators import union_all
from waxtally.operators.ranking import latest_per_key
from waxtally.plans import star
from waxtally.scratch import new_scratch_path
from waxtally.session import setting
from waxtally.sources.schemas import SALES, Table
from waxtally.sources.store import Batch, Store, open_tables
from waxtally.streaming.replay import DELIVERIES, replay
from waxtally.streaming.runner import start_stream

HOURLY_SALES = Table(
    "hourly_sales", "sale_hour timestamp_ntz, units bigint, revenue double"
)
# Few partitions are needed: the state is one row per hour, and sales are pre-aggregated before the shuffle.
STATE_PARTITIONS = 2


def start_hourly_sales(
    sales: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate sales per hour in Spark's state store and upsert the hours changed by each micro-batch."""
    hourly_totals = star.aggregate_sales(
        sales, hour_number("sale_date").alias("hour")
    ).select(
        hour_start("hour").alias("sale_hour"),
        "units",
        cents_to_dollars("cents").alias("revenue"),
    )
    with setting(sales.sparkSession, "spark.sql.shuffle.partitions", STATE_PARTITIONS):
        return start_stream(
            "hourly-sales", hourly_totals, _upsert_hourly_sales, out_dir, every
        )


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay all sales and return the hourly sales table."""
    out_dir = new_scratch_path(spark, "hourly-sales")
    tables = open_tables(spark, data_dir)
    replay(
        tables,
        {SALES: "sale_id"},
        lambda sales: start_hourly_sales(sales, out_dir),
        deliveries,
    )
    return Store(spark, out_dir).read(HOURLY_SALES)


def _upsert_hourly_sales(batch: Batch, changed: DataFrame) -> None:
    versions = [batch.read(HOURLY_SALES), changed]
    versioned_totals = union_all(
        df.withColumn("version", lit(version)) for version, df in enumerate(versions)
    )
    batch.replace(
        HOURLY_SALES, latest_per_key(versioned_totals, ["sale_hour"], "version")
    )
