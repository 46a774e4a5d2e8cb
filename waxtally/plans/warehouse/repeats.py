"""The impact of duplicates on reported sales, since the loader does not deduplicate events across overlapping polls."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when

from waxtally.functions.money import cents, cents_to_dollars
from waxtally.functions.numbers import change_pct
from waxtally.plans.warehouse.load import SALES_WITH_LINEAGE, load_polls
from waxtally.scratch import new_scratch_path
from waxtally.sources.store import Store, open_tables


def compute_daily_duplicates(store: Store) -> DataFrame:
    """Return each day's reported `units` and `revenue`, the amounts due to duplicates, and the percentage overstated.

    A loaded sale is *repeated* if an earlier poll, or an earlier event in the same poll, has the same feed time, URL,
    country, price and title. It is counted on the day of its own poll. Legacy sales that predate the loader have no
    `event_key`; such a sale is *copied* if it duplicates another on time, price, country and release.
    """
    has_event_key = col("event_key").isNotNull()
    fallback_key = when(
        ~has_event_key, struct("sale_date", "country_id", "release_id")
    ).alias("content")
    purchases = (
        store.read(SALES_WITH_LINEAGE)
        .groupBy("event_key", fallback_key, "sale_price", "sale_day")
        .count()
    )
    # After aggregation, each purchase has one row per day, however many duplicates it has.
    purchase_window = Window.partitionBy("event_key", "content", "sale_price").orderBy(
        "sale_day"
    )
    is_first_day = row_number().over(purchase_window) == 1
    purchases = purchases.withColumn(
        "surplus", col("count") - is_first_day.cast("bigint")
    )

    def sum_cents(units: Column) -> Column:
        return F.sum(units * cents("sale_price"))

    def build_totals(prefix: str, units: Column) -> tuple[Column, Column]:
        return F.sum(units).alias(f"{prefix}units"), cents_to_dollars(
            sum_cents(units)
        ).alias(f"{prefix}revenue")

    row_count = col("count")
    duplicate_count = col("surplus")
    return purchases.groupBy("sale_day").agg(
        *build_totals("", row_count),
        *build_totals("repeated_", when(has_event_key, duplicate_count).otherwise(0)),
        *build_totals("copied_", when(has_event_key, 0).otherwise(duplicate_count)),
        change_pct(sum_cents(row_count), sum_cents(row_count - duplicate_count)).alias(
            "overstated_pct"
        ),
    )


def repeated_sale_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_daily_duplicates` on a warehouse. For plain tables, first load their feed into a copy of them."""
    tables = open_tables(spark, data_dir)
    if isinstance(tables, Store):
        return compute_daily_duplicates(tables)
    store = Store(spark, new_scratch_path(spark, "warehouse"), copy_of=tables)
    load_polls(store, tables.feed_polls, tables, "all polls")
    return compute_daily_duplicates(store)
