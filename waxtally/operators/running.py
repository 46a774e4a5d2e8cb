"""Running totals, maxima and last values over ordered groups of any size.

A window sorts each group in one task. Here, large inputs are range-partitioned by the sort order instead.
Each range is aggregated independently, seeded with a summary of the preceding ranges, so a group can span
as many tasks as it needs.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    struct,
    when,
)

from waxtally.operators import union_all
from waxtally.operators.joins import is_broadcastable
from waxtally.scratch import checkpoint


class RunningAggregate(NamedTuple):
    """`F.sum`, `F.min` or `F.max` of a value over the preceding rows, or the following rows if `ahead` is set.

    The current row is excluded, and the result is null when the window frame is empty.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    ahead: bool = False


def last_non_null(value: Column, order: Sequence[str]) -> RunningAggregate:
    """Build an aggregate for the last non-null value before each row, as a struct of its order columns and `value`."""
    return RunningAggregate(
        F.max, when(value.isNotNull(), struct(*order, value.alias("value")))
    )


def with_running_aggregates(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate. `order` must uniquely identify each row within its group."""
    inputs = rows.withColumns({name: agg.value for name, agg in aggregates.items()})
    if is_broadcastable(rows):
        return _apply_window_aggregates(inputs, partition_cols, order, aggregates)

    # Range boundaries are sampled, so checkpoint to make sure that both branches read the same partitioning.
    partitioned = checkpoint(
        inputs.repartitionByRange(*partition_cols, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    summaries = partitioned.groupBy(*partition_cols, "_range").agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    cumulative = _apply_window_aggregates(
        summaries, partition_cols, ["_range"], aggregates
    )

    # Add the aggregates of the other ranges as a seed row at the start or end of each range.
    parts = [partitioned.withColumn("_edge", lit(0))]
    for boundary, ahead in ((-1, False), (1, True)):
        if names := [name for name, agg in aggregates.items() if agg.ahead == ahead]:
            seeds = cumulative.select(
                *partition_cols, "_range", *names, lit(boundary).alias("_edge")
            )
            parts.append(seeds.dropna(how="all", subset=names))
    aggregated = _apply_window_aggregates(
        union_all(parts), [*partition_cols, "_range"], ["_edge", *order], aggregates
    )
    return aggregated.where(col("_edge") == 0).drop("_range", "_edge")


def with_row_number(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a global row number, starting at 1, as `pos`."""
    counted = with_running_aggregates(
        rows, [], order, pos=RunningAggregate(F.sum, lit(1).cast("bigint"))
    )
    return counted.withColumn("pos", (coalesce("pos", lit(0)) + 1).cast("int"))


def _apply_window_aggregates(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_window(ahead: bool) -> WindowSpec:
        direction = desc if ahead else asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    return rows.withColumns(
        {
            name: agg.aggregate(name).over(build_window(agg.ahead))
            for name, agg in aggregates.items()
        }
    )
