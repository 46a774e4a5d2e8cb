"""Bootstrap a warehouse from a database export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from waxtally.functions.money import cents, cents_to_dollars
from waxtally.operators.joins import lookup_join
from waxtally.plans.subscriptions.settling import write_baseline_subscribers
from waxtally.scratch import new_scratch_path
from waxtally.session import run_concurrently
from waxtally.sources.schemas import STAR_TABLES, SUBSCRIBERS, Table
from waxtally.sources.store import Batch, Store
from waxtally.sources.tables import Tables


class BootstrapError(ValueError):
    """Raised when an exported table does not match its declared schema, or its copy has a different row count."""


def bootstrap(
    source: Tables, warehouse_dir: str, subscribers: int | None = None
) -> Store:
    """Overwrite a warehouse with the eight star schema tables, partitioning sales by day.

    Nothing is committed unless every table passes schema and row count validation. `subscribers` is the expected
    future subscriber count, used to size the address book; it defaults to the count in the export.
    """
    store = Store(source.spark, warehouse_dir)
    batch = store.begin("bootstrap")
    batch.start_afresh()
    counts = run_concurrently(
        source.spark,
        *(
            partial(_copy_table, source, batch, table, subscribers)
            for table in STAR_TABLES
        ),
    )
    batch.commit(
        **{table.name: count for table, count in zip(STAR_TABLES, counts, strict=True)}
    )
    return store


def daily_reconciliation(tables: Tables) -> DataFrame:
    """Return each day's sale count, revenue and id range, plus counts of sales with no matching country or release."""
    countries = tables.countries.select("country_id", lit(True).alias("has_country"))
    releases = tables.releases.select("release_id", lit(True).alias("has_release"))
    per_release = (
        lookup_join(tables.sales, countries, "country_id", "left")
        .groupBy("sale_day", "release_id")
        .agg(
            F.count("*").alias("units"),
            F.sum(cents("sale_price")).alias("cents"),
            F.min("sale_id").alias("first_sale_id"),
            F.max("sale_id").alias("last_sale_id"),
            count_if(isnull("has_country")).alias("without_country"),
        )
    )
    return (
        per_release.join(releases, "release_id", "left")
        .groupBy("sale_day")
        .agg(
            F.sum("units").alias("units"),
            cents_to_dollars(F.sum("cents")).alias("revenue"),
            F.min("first_sale_id").alias("first_sale_id"),
            F.max("last_sale_id").alias("last_sale_id"),
            F.sum("without_country").alias("without_country"),
            F.sum(when(col("has_release"), 0).otherwise(col("units"))).alias(
                "without_release"
            ),
        )
    )


def star_bootstrap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bootstrap a warehouse from the source tables and return its daily reconciliation."""
    return daily_reconciliation(
        bootstrap(
            Tables(spark, data_dir), out_dir or new_scratch_path(spark, "warehouse")
        )
    )


def _copy_table(
    source: Tables, batch: Batch, table: Table, subscribers: int | None
) -> int:
    source_types = dict(source.spark.read.parquet(source.path(table)).dtypes)
    for field in table.schema:
        expected_type = field.dataType.simpleString()
        actual_type = source_types.get(field.name, "missing")
        if actual_type != expected_type:
            raise BootstrapError(
                f"{table.name}.{field.name} must be {expected_type} but is {actual_type}"
            )

    if table is SUBSCRIBERS:
        write_baseline_subscribers(batch, source.subscribers, subscribers)
    else:
        batch.replace(table, source.read(table))
    expected_count = source.read(table).count()
    written_count = batch.read(table).count()
    if written_count != expected_count:
        raise BootstrapError(
            f"{table.name} has {expected_count} rows, but its copy has {written_count}"
        )
    return written_count
