"""Top-k selection per group, without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, max_by, row_number, struct


def top_k(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1 in `pos`. If `with_ties`, tied rows share a dense rank.

    Spark runs a filter on a row number as a limit on both sides of the shuffle (`WindowGroupLimit`), so each
    task shuffles at most `k` rows per group, regardless of group size.
    """
    rank = dense_rank() if with_ties else row_number()
    ranked = df.withColumn(
        "pos", rank.over(Window.partitionBy(*partition_cols).orderBy(*order))
    )
    return ranked.where(col("pos") <= k)


def first_by(value_col: str, order: Column) -> Column:
    """Aggregate to the value with the smallest `order`. Unlike `min_by`, this breaks ties by the smaller value."""
    return F.min(struct(order, value_col))[value_col]


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest `version_col` for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), version_col).alias("_newest")
    )
    return latest.select(*keys, "_newest.*")
