"""Read the marketplace's tables from a folder with one `<name>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession

from waxtally.sources import schemas
from waxtally.sources.schemas import Table


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer knows to be empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in table.schema
    )
    return table.with_day(spark.range(1).selectExpr(*null_exprs).where("false"))


class Tables:
    """The tables in one folder, each read with its declared schema.

    `sales` always has a `sale_day` column. Filtering on it prunes partitions if sales are partitioned by day;
    otherwise the filter is pushed down to the scan as a range on `sale_date`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return table.with_day(
            self.spark.read.schema(table.ddl).parquet(self.path(table))
        )

    sales = property(lambda self: self.read(schemas.SALES))
    releases = property(lambda self: self.read(schemas.RELEASES))
    artists = property(lambda self: self.read(schemas.ARTISTS))
    genres = property(lambda self: self.read(schemas.GENRES))
    countries = property(lambda self: self.read(schemas.COUNTRIES))
    release_genres = property(lambda self: self.read(schemas.RELEASE_GENRES))
    subscribers = property(lambda self: self.read(schemas.SUBSCRIBERS))
    subscriber_genres = property(lambda self: self.read(schemas.SUBSCRIBER_GENRES))
    feed_polls = property(lambda self: self.read(schemas.FEED_POLLS))
    item_pages = property(lambda self: self.read(schemas.ITEM_PAGES))
    place_names = property(lambda self: self.read(schemas.PLACE_NAMES))
    subscription_changes = property(
        lambda self: self.read(schemas.SUBSCRIPTION_CHANGES)
    )
