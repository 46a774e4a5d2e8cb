"""Daily totals by country and genre, maintained incrementally so dashboard filters never scan the sales table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
)

from waxtally import defaults
from waxtally.functions.lists import empty_array_if_null
from waxtally.functions.money import cents, cents_to_dollars
from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join
from waxtally.plans import star
from waxtally.scratch import new_scratch_path, stage_with_metrics
from waxtally.sources.schemas import Table
from waxtally.sources.store import Batch, Store, open_tables
from waxtally.sources.tables import Tables

TOTALS = Table(
    "trend_totals",
    "sale_day date, country_name string, genre_name string, units bigint, cents bigint",
    day="sale_day",
)
MERGE_WATERMARK_KEY = "merged_sale_id"


def increment_daily_totals(
    batch: Batch, table: Table, increments: DataFrame, days: Sequence[date]
) -> None:
    """Add `units` and `cents` to a totals table, reading and rewriting only the partitions for `days`."""
    keys = [name for name in table.columns if name not in star.MEASURES]
    batch.replace_parts(
        table,
        star.roll_up(union_all([batch.read_parts(table, days), increments]), *keys),
    )


def merge_sales(store: Store, tables: Tables, sales: DataFrame) -> None:
    """Merge new sales into the totals. Late-arriving sales update the day on which they occurred.

    Sale ids increase in load order, so the highest merged id serves as a watermark. It is committed atomically with
    the totals, which makes the merge idempotent.
    """
    if MERGE_WATERMARK_KEY in store.marks:
        sales = sales.where(col("sale_id") > store.marks[MERGE_WATERMARK_KEY])
    if sales.isEmpty():
        return
    increments, metrics = stage_with_metrics(
        _aggregate_by_country_id(tables, sales),
        last=F.max("last_id"),
        days=collect_set("sale_day"),
    )
    country_rollup_key = explode(array_distinct(array("country_name", lit(None))))
    with_countries = lookup_join(
        increments, tables.countries, "country_id", "left"
    ).withColumn("country_name", country_rollup_key)
    batch = store.begin(f"sales up to {metrics['last']}")
    increment_daily_totals(batch, TOTALS, with_countries, metrics["days"])
    batch.marks[MERGE_WATERMARK_KEY] = metrics["last"]
    batch.commit()


def stored_totals(store: Store) -> DataFrame:
    """Read the totals and label each row with its `grain`: 'day', 'country', 'genre' or 'country_genre'."""
    by_country = col("country_name").isNotNull()
    by_genre = col("genre_name").isNotNull()
    grain = (
        when(by_country & by_genre, "country_genre")
        .when(by_country, "country")
        .when(by_genre, "genre")
    )
    return store.read(TOTALS).select(
        "sale_day",
        grain.otherwise("day").alias("grain"),
        "country_name",
        "genre_name",
        "units",
        cents_to_dollars("cents").alias("revenue"),
    )


def trend_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = defaults.LAST_WEEK_START,
    out_dir: str | None = None,
    num_refreshes: int = 2,
) -> DataFrame:
    """Build totals from the sales loaded before the first sale on or after `cutoff_date`, then refresh and return them."""
    tables = open_tables(spark, data_dir)
    store = Store(spark, out_dir or new_scratch_path(spark, "trend-totals"))
    first_new_id = (
        tables.sales.where(col("sale_day") >= cutoff_date)
        .agg(F.min("sale_id"))
        .first()[0]
    )
    if first_new_id is not None:
        merge_sales(store, tables, tables.sales.where(col("sale_id") < first_new_id))
    for _ in range(num_refreshes):
        merge_sales(store, tables, tables.sales)
    return stored_totals(store)


def _aggregate_by_country_id(tables: Tables, sales: DataFrame) -> DataFrame:
    """Aggregate sales by day, country id and genre in a single scan. A null genre marks the subtotal over all sales.

    Pre-aggregating by release, country and day would barely reduce the row count. Raw sales are therefore shuffled only
    for the join, where adaptive query execution splits skewed releases, and are aggregated directly after it.
    """
    genre_rollup_key = explode(array_append(empty_array_if_null("genres"), lit(None)))
    genres = star.genre_lists(tables).join(tables.releases, "release_id", "left_semi")
    with_genres = sales.join(genres, "release_id", "left").withColumn(
        "genre_name", genre_rollup_key
    )
    return with_genres.groupBy("sale_day", "country_id", "genre_name").agg(
        count("*").alias("units"),
        F.sum(cents("sale_price")).alias("cents"),
        F.max("sale_id").alias("last_id"),
    )
