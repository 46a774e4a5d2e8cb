import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    spark_partition_id,
    when,
)

from tests.comparing import explain_plan, collect_sorted_rows
from waxtally.operators.ids import with_new_ids
from waxtally.operators.joins import (
    FEWEST_FILTER_WORDS,
    lookup_join,
    prefilter_by_keys,
    lower_broadcast_threshold,
)
from waxtally.operators.ranking import top_k
from waxtally.session import setting


@pytest.fixture
def skewed(spark):
    """Return 240,000 rows: a third have key 1, a sixth have a null key, and the rest are evenly distributed."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 1).when(row_id % 6 != 1, row_id % 500)
    return spark.range(240_000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def labels(spark):
    return spark.range(400).select(col("id").alias("key"), F.hex("id").alias("label"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, labels, how):
    salted_df = lookup_join(skewed, labels, "key", how)
    expected_df = skewed.join(labels, "key", how)
    assert "_salt" in explain_plan(salted_df)
    assert (
        salted_df.exceptAll(expected_df).isEmpty()
        and salted_df.count() == expected_df.count()
    )


def test_hot_keys_spread_across_partitions_with_mismatched_key_types(
    as_if_large, skewed, labels
):
    joined_df = lookup_join(
        skewed, labels.withColumn("key", col("key").cast("int")), "key", "left"
    )
    with_partition_df = joined_df.withColumn("task", spark_partition_id())
    partitions_per_key = dict(
        with_partition_df.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert min(partitions_per_key[1], partitions_per_key[None]) >= 4
    assert partitions_per_key[2] == 1
    assert joined_df.where("key = 1 AND label IS NULL").isEmpty()


def test_hot_key_from_single_input_partition_spreads_across_partitions(
    as_if_large, skewed, labels
):
    joined_df = lookup_join(skewed.repartition(16, "key"), labels, "key").withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = [
        row["count"]
        for row in joined_df.groupBy("key", "task").count().collect()
        if row.key == 1
    ]
    assert len(rows_per_partition) >= 4 and max(rows_per_partition) < 0.5 * sum(
        rows_per_partition
    )


def test_broadcasts_only_small_tables(spark, skewed, labels):
    assert "SortMergeJoin" not in explain_plan(lookup_join(skewed, labels, "key"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1000):
        assert "SortMergeJoin" in explain_plan(lookup_join(skewed, labels, "key"))


def test_prefilters_large_table_for_any_batch_size(spark, skewed, labels):
    assert prefilter_by_keys(labels, skewed.select("key")) is labels
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 1000):
        assert prefilter_by_keys(labels, spark.range(3).toDF("key")).count() == 3
        keys_df = skewed.where("key % 2 = 0").select(col("key").cast("int"))
        assert collect_sorted_rows(
            prefilter_by_keys(labels, keys_df)
        ) == collect_sorted_rows(labels.where("key % 2 = 0"))


def test_low_broadcast_threshold_shrinks_filter_without_false_negatives(
    spark, monkeypatch
):
    broadcast_row_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    with lower_broadcast_threshold(spark):
        filtered_df = prefilter_by_keys(
            spark.range(600_000), spark.range(0, 600_000, 2)
        )
    assert max(broadcast_row_counts) <= FEWEST_FILTER_WORDS
    assert (
        filtered_df.where("id % 2 = 0").count() == 300_000
        and filtered_df.count() < 330_000
    )


def test_top_k_limits_each_group_before_shuffle(skewed):
    top_df = top_k(skewed, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in explain_plan(top_df)
    assert collect_sorted_rows(top_df.where("key = 1")) == [
        (239_994, 1, 2),
        (239_997, 1, 1),
    ]


def test_new_ids_are_unique_nearly_dense_and_independent_of_partitioning(skewed):
    ids_df, repartitioned_ids_df = (
        with_new_ids(df, "new_id", ["id"], after=10**12)
        for df in (skewed, skewed.repartition(3))
    )
    distinct_count, min_id, max_id = ids_df.agg(
        count_distinct("new_id"), F.min("new_id"), F.max("new_id")
    ).first()
    assert distinct_count == 240_000
    assert 10**12 < min_id < max_id < 10**12 + 280_000
    assert ids_df.exceptAll(repartitioned_ids_df).isEmpty()
