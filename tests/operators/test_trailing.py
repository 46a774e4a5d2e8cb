import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from waxtally.operators.trailing import (
    leader_candidate_windows,
    compact_flows,
    growing_windows,
    hourly_flows,
)

PERIOD = 6


@pytest.fixture(scope="module")
def rows():
    """Return (key, next_hour, due_hour, seen_hour) rows with two hot keys, a long tail and many late arrivals."""
    rng = random.Random(5)
    rows = []
    for _ in range(800):
        next_hour = rng.randrange(-20, 40)
        due_hour = next_hour - rng.randrange(2)
        rows.append(
            (
                rng.choice([0, 1, rng.randrange(90)]),
                next_hour,
                due_hour,
                due_hour + rng.choice([0, 0, 0, 1, PERIOD]),
            )
        )
    return rows


@pytest.fixture(scope="module")
def flows(spark, rows):
    return hourly_flows(
        spark.createDataFrame(
            rows, "key int, next_hour int, due_hour int, seen_hour int"
        ),
        "key",
    )


@pytest.fixture(scope="module")
def all_windows(rows) -> dict[tuple, tuple]:
    windows = {}
    for key, next_hour, due_hour, seen_hour in rows:
        for hour in range(seen_hour, next_hour + PERIOD):
            recent, historic = windows.get((key, hour), (0, 0))
            windows[key, hour] = (recent + 1, historic + (due_hour < hour))
    return windows


def collect_by_key_and_hour(windows_df) -> dict[tuple, tuple]:
    return {
        (row.key, row.hour): (row.recent_units, row.historic_units)
        for row in windows_df.collect()
    }


def test_growing_windows_returns_windows_where_recent_exceeds_historic(
    flows, all_windows
):
    expected = {
        key_hour: units
        for key_hour, units in all_windows.items()
        if units[0] > units[1]
    }
    assert collect_by_key_and_hour(growing_windows(flows, "key", [PERIOD])) == expected


def test_candidate_windows_include_all_leaders_and_prune_long_tail(flows, all_windows):
    candidates = collect_by_key_and_hour(
        leader_candidate_windows(
            flows.withColumn("all", lit(1)), "all", "key", PERIOD, range(-99, 99)
        )
    )
    assert candidates.items() <= all_windows.items()
    assert len(candidates) < len(all_windows) / 2
    for (key, hour), units in all_windows.items():
        same_hour_units = [
            other
            for (_, other_hour), other in all_windows.items()
            if other_hour == hour
        ]
        if any(
            0 < units[window] == max(other[window] for other in same_hour_units)
            for window in (0, 1)
        ):
            assert (key, hour) in candidates


def test_compacting_old_flows_preserves_later_windows(flows):
    compacted_df = compact_flows(flows, ["key"], 20, PERIOD)
    assert compacted_df.agg(F.min("hour")).first()[0] == 20 - PERIOD - 1
    before_df, after_df = (
        growing_windows(df, "key", [PERIOD]).where("hour >= 20")
        for df in (flows, compacted_df)
    )
    assert collect_by_key_and_hour(after_df) == collect_by_key_and_hour(before_df)
