"""Surrogate key generation without a global sort or a counter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, lit, pmod, row_number, xxhash64

from waxtally.operators.joins import num_shuffle_partitions

# Buckets are hash-partitioned, so each partition needs several to keep the tasks balanced.
ID_BUCKETS_PER_PARTITION = 16


def with_new_ids(
    df: DataFrame,
    id_col: str,
    keys: Sequence[str],
    after: int,
    known: str | None = None,
) -> DataFrame:
    """Assign each row a unique id greater than `after`, unless it already has one in the column `known`.

    Rows are hashed into n buckets, and bucket i assigns offsets i, i + n, i + 2n and so on. Buckets fill evenly, so
    few ids are skipped. Rows must be unique on `keys` so that a retried task assigns the same ids.
    """
    num_buckets = ID_BUCKETS_PER_PARTITION * num_shuffle_partitions(df)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    # Nulls sort first, so the rows that need an id get the lowest row numbers.
    existing_id_cols = [known] if known else []
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*existing_id_cols, *keys))
        .cast("bigint")
        - 1
    )
    return df.withColumn(
        id_col,
        coalesce(*existing_id_cols, row_index * num_buckets + bucket + (after + 1)),
    )
