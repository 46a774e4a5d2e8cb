import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import sort_rows, collect_sorted_rows
from waxtally.operators.running import (
    RunningAggregate,
    last_non_null,
    with_row_number,
    with_running_aggregates,
)
from waxtally.scratch import stage


@pytest.mark.parametrize("large", [False, True])
def test_running_aggregates_match_brute_force_per_group(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(3)
    keys = ["hot", "hot", "a", "b", None]
    rows = [
        (rng.choice(keys), step, rng.choice([None] * 9 + [step])) for step in range(400)
    ]
    value = col("value")
    result_df = with_running_aggregates(
        stage(spark.createDataFrame(rows, "key string, step int, value bigint")),
        ["key"],
        ["step"],
        total=RunningAggregate(F.sum, value),
        following=RunningAggregate(F.min, value, ahead=True),
        last=last_non_null(-value, ["step"]),
    )

    expected = []
    for key, step, _ in rows:
        values = [
            row_value
            for row_key, _, row_value in rows
            if row_key == key and row_value is not None
        ]
        preceding = [v for v in values if v < step]
        following = [v for v in values if v > step]
        total, last = (sum(preceding), -preceding[-1]) if preceding else (None, None)
        expected.append((step, total, min(following, default=None), last))
    assert collect_sorted_rows(
        result_df.select("step", "total", "following", "last.value")
    ) == sort_rows(expected)


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df = with_row_number(spark.range(1000).repartition(5), ["id"])
    assert sorted(map(tuple, numbered_df.collect())) == [
        (i, i + 1) for i in range(1000)
    ]
