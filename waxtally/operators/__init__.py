"""Domain-agnostic DataFrame operators that are robust to key skew."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_frame(spark: SparkSession, column_name: str, values: Iterable) -> DataFrame:
    """Build a single-column DataFrame from a few literals. Unlike `createDataFrame`, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column_name)
    )
