"""Trailing window counts, computed for all hour boundaries at once.

At hour H, the recent window runs from H - period to H and the historic one from H - period to H - 1, all
bounds inclusive. A sliding `window()` would replicate each row once per hour of the period. Here, a window's count
is its cumulative inflow minus its cumulative outflow: two running sums, regardless of the period's length.

*Flows* are these counts per key and `hour`. They are additive, so they can be rolled up to other keys:

- `entered`: the rows first counted at this hour.
- `fresh`: the entered rows with an event time within the last hour, which are not yet in the historic window.
- `dated`: the rows with an event time in the previous clock hour. They leave the window one period later.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from waxtally.functions.numbers import zero_if_null
from waxtally.functions.times import hour_number, next_hour_number
from waxtally.operators import union_all
from waxtally.operators.joins import lookup_join
from waxtally.scratch import checkpoint, stage

FLOW_COLUMNS = ("entered", "fresh", "dated")


def with_hours(df: DataFrame, time_col: str) -> DataFrame:
    """Add the first hour boundary after each row's time as `next_hour`, and the first at or after it as `due_hour`.

    `seen_hour`, the first hour at which the row is visible, defaults to `due_hour`; increase it for late-arriving rows.
    """
    hour_cols = {
        "next_hour": hour_number(time_col) + 1,
        "due_hour": next_hour_number(time_col),
    }
    return df.withColumns(hour_cols).withColumn("seen_hour", col("due_hour"))


def hourly_flows(df: DataFrame, *keys: str, units: Column | int = 1) -> DataFrame:
    """Aggregate the output of `with_hours` into flows, weighting each row by `units`.

    A row's `seen_hour` must not be later than the hour at which it leaves the window.
    """
    seen_hour = col("seen_hour")
    hour = col("hour")
    hours = when(seen_hour == col("next_hour"), array(seen_hour)).otherwise(
        array(seen_hour, "next_hour")
    )
    conditions = {
        "entered": hour == seen_hour,
        "fresh": (hour == seen_hour) & (hour == col("due_hour")),
        "dated": hour == col("next_hour"),
    }
    flows = (
        F.sum(when(condition, units).otherwise(0)).alias(flow)
        for flow, condition in conditions.items()
    )
    return df.withColumn("hour", explode(hours)).groupBy(*keys, "hour").agg(*flows)


def growing_windows(flows: DataFrame, key: str, periods: Sequence[int]) -> DataFrame:
    """Return `recent_units` and `historic_units` for each key, `period_hours` and `hour` where the two differ.

    The flows must have one row per key and hour.
    """
    recent = array(
        *(
            struct(
                lit(period).alias("period_hours"),
                _recent_units([key], period).alias("recent_units"),
            )
            for period in periods
        )
    )
    windows = (
        flows.withColumn("recent", recent)
        .where(col("fresh") > 0)
        .select("*", inline("recent"))
    )
    return windows.select(
        key, "hour", "period_hours", "recent_units", _historic_units()
    )


def leader_candidate_windows(
    flows: DataFrame, group_col: str, key: str, period: int, hours: range
) -> DataFrame:
    """Return `recent_units` and `historic_units` for each `hour` in `hours` and each key that could lead its group.

    Long-tail keys are pruned before exploding to one row per hour. Leaders, including ties, are always kept.
    """
    if period < 2:
        raise ValueError(
            "The period must be longer than the one hour that it is compared with"
        )
    block_size = period // 2
    candidates = _leader_candidates(flows, group_col, key, period, block_size)
    block = col("block")
    candidates = stage(
        candidates.where(
            block.between(hours.start // block_size, (hours.stop - 1) // block_size)
        )
    )

    exploded_hours = explode(
        sequence(block * block_size, (block + 1) * block_size - 1)
    ).alias("hour")
    candidate_hours = candidates.select(
        group_col, key, exploded_hours, lit(True).alias("asked")
    )
    cutoffs = candidates.groupBy(group_col, key).agg(
        ((F.max(block) + 1) * block_size).alias("asked_before")
    )
    candidate_flows = lookup_join(flows, cutoffs, [group_col, key]).where(
        col("hour") < col("asked_before")
    )
    same_hour = Window.partitionBy(group_col, key).orderBy("hour").rangeBetween(0, 0)
    return (
        union_all([candidate_flows, candidate_hours])
        .withColumns(
            {
                "recent_units": _recent_units([group_col, key], period),
                "fresh": F.sum("fresh").over(same_hour),
            }
        )
        .where(
            col("asked")
            & col("hour").between(hours.start, hours.stop - 1)
            & (col("recent_units") > 0)
        )
        .select(group_col, key, "hour", "recent_units", _historic_units())
    )


def compact_flows(
    flows: DataFrame, keys: Sequence[str], first_hour: int, period: int
) -> DataFrame:
    """Compact flows to one period of history before `first_hour`, preserving window counts from that hour onward."""
    cutoff_hour = first_hour - period - 1
    grouped = flows.groupBy(*keys, greatest("hour", lit(cutoff_hour)).alias("hour"))
    is_expired = (col("hour") == cutoff_hour) & (col("entered") == col("dated"))
    return grouped.agg(*(F.sum(flow).alias(flow) for flow in FLOW_COLUMNS)).where(
        ~is_expired
    )


def _leader_candidates(
    flows: DataFrame, group_col: str, key: str, period: int, block_size: int
) -> DataFrame:
    """Return the keys that could lead during each `block` of `block_size` hours, which is at most half a period.

    Throughout a block, a key's count is at least its `fresh` total from the previous block. A block's windows span
    `num_blocks` blocks, so a key can only match the highest such lower bound if at least 1 / `num_blocks` of that
    amount entered in one of them.
    """
    num_blocks = math.ceil(period / block_size) + 1
    block = col("block")
    per_block = flows.groupBy(
        group_col, key, floor(col("hour") / block_size).cast("int").alias("block")
    )
    blocks = checkpoint(
        per_block.agg(F.sum("entered").alias("entered"), F.sum("fresh").alias("fresh"))
    )
    lower_bounds = stage(
        blocks.groupBy(group_col, (block + 1).alias("block")).agg(
            F.max("fresh").alias("to_beat")
        )
    )
    exploded = blocks.withColumn(
        "block", explode(sequence(block, block + num_blocks - 1))
    )
    joined = lookup_join(exploded, lower_bounds, [group_col, "block"], "left")
    return (
        joined.where(col("entered") * num_blocks >= zero_if_null("to_beat"))
        .select(group_col, key, "block")
        .distinct()
    )


def _recent_units(keys: Sequence[str], period: int) -> Column:
    """Compute the recent window's count as cumulative inflow minus cumulative outflow.

    A key has about one row per hour of history, regardless of sales volume, so its rows fit in one task.
    """
    window = Window.partitionBy(*keys).orderBy("hour")
    inflow = F.sum("entered").over(window.rangeBetween(Window.unboundedPreceding, 0))
    outflow = F.sum("dated").over(
        window.rangeBetween(Window.unboundedPreceding, -period)
    )
    return inflow - zero_if_null(outflow)


def _historic_units() -> Column:
    return (col("recent_units") - zero_if_null("fresh")).alias("historic_units")
