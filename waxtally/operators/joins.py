"""Lookup joins that choose a join strategy based on the size of the lookup table."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, FractionalType, StructType

from waxtally.scratch import checkpoint, checkpoint_with_metrics
from waxtally.session import MAX_PUSHDOWN_KEYS, setting

# At most this many keys are salted. Any other key accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SPLIT = 5000
SKEW_SAMPLE_FRACTION = 0.02
# A Bloom filter of this many 64-bit words has a false positive rate of about 5% with ten million keys.
FILTER_WORDS = 1 << 20
# A low broadcast threshold shrinks the filter. Each word adds about `BYTES_PER_WORD` bytes to the broadcast.
FEWEST_FILTER_WORDS, BYTES_PER_WORD = 1 << 16, 10
# Large enough for a small dimension table such as genres, but not for a large batch.
SMALL_BROADCAST_BYTES = 512 << 10


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`.

    Estimates come from file sizes and grow with every join, so a doubtful frame counts as large.
    """
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_threshold(df.sparkSession)
    )


def lower_broadcast_threshold(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the session's broadcast threshold for a step that joins the same batch dozens of times.

    Each broadcast goes through the driver again, so such a step should shuffle all but the smallest tables.
    """
    return setting(
        spark,
        "spark.sql.autoBroadcastJoinThreshold",
        min(_broadcast_threshold(spark), SMALL_BROADCAST_BYTES),
    )


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join rows that cannot be pre-aggregated to a table, broadcasting it if small and otherwise salting hot keys.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. Hot keys are detected in `probe`, a sample of `df` that only
    affects partitioning; every row is joined. If `df` is expensive to parse, build `probe` from `sample_for_skew` of
    its source. Without `probe`, a `df` that needs a shuffle is checkpointed and reused for the sample and the join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(table):
        return df.join(broadcast(table), keys, how)
    if probe is None and _needs_shuffle(df):
        df = checkpoint(df)
    hot_keys, metrics = checkpoint_with_metrics(
        _find_hot_keys(sample_for_skew(df) if probe is None else probe, keys),
        keys=count("*"),
    )
    return (
        _salted_join(df, table, keys, how, hot_keys)
        if metrics["keys"]
        else df.join(table, keys, how)
    )


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys."""
    return df.sample(SKEW_SAMPLE_FRACTION, seed=0)


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter a large table to a batch's keys before any shuffle.

    The columns of `keys_df` form the join key. This is only an optimization: the keys of a large batch are broadcast
    as a Bloom filter, which is sized from the broadcast threshold and allows false positives.
    """
    if is_broadcastable(table):
        return table
    if is_broadcastable(keys_df):
        return table.join(broadcast(keys_df.distinct()), keys_df.columns, "left_semi")
    key_hash = _key_hash(keys_df.columns, table)
    one = lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, F.hash(key_hash, lit(i))) for i in range(3)
    )
    num_words = min(
        max(
            _broadcast_threshold(table.sparkSession) // BYTES_PER_WORD,
            FEWEST_FILTER_WORDS,
        ),
        FILTER_WORDS,
    )
    word_index = pmod(key_hash, lit(num_words))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(broadcast(bloom_filter), might_contain, "left_semi")


def push_down_key_filter(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a table whose files are sorted by the single key column of `keys_df`. Unmatched rows may remain.

    The keys of a small batch are pushed down to the scan, which skips row groups and pages that contain none of them.
    Larger key sets fall back to `prefilter_by_keys`.
    """
    if not is_broadcastable(table):
        keys = [
            key for (key,) in keys_df.distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()
        ]
        if len(keys) <= MAX_PUSHDOWN_KEYS:
            return table.where(col(*keys_df.columns).isin(keys))
    return prefilter_by_keys(table, keys_df)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _needs_shuffle(df: DataFrame) -> bool:
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def _key_hash(keys: Sequence[str], reference_df: DataFrame) -> Column:
    return xxhash64(
        *(col(key).try_cast(reference_df.schema[key].dataType) for key in keys)
    )


def _deterministic_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield the atomic fields that are stable across task retries, unlike fractional sums and array ordering."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _deterministic_fields(field.dataType, f"{prefix}`{field.name}`.")
        elif isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, FractionalType
        ):
            yield f"{prefix}`{field.name}`"


def _find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes of the keys that are too frequent for one task, with the number of splits that each needs."""
    num_splits = least(
        ceil(count("*") / SKEW_SAMPLE_FRACTION / ROWS_PER_SPLIT),
        lit(num_shuffle_partitions(sample)),
    )
    counts = sample.groupBy(xxhash64(*keys).alias("_hot_key")).agg(
        num_splits.alias("_splits"), count("*").alias("rows")
    )
    return (
        counts.where(col("_splits") > 1)
        .orderBy(desc("rows"))
        .limit(MAX_HOT_KEYS)
        .drop("rows")
    )


def _salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Run a shuffle join that splits each hot key across several tasks and replicates its lookup rows to each.

    The salt hashes the row's own fields, so a key is split even if one input partition holds all of its rows. It also
    hashes the partition id, so duplicate rows are split too.
    """

    def with_split_counts(side: DataFrame) -> DataFrame:
        return side.join(
            broadcast(hot_keys), _key_hash(keys, df) == col("_hot_key"), "left"
        )

    num_splits = coalesce("_splits", lit(1))
    salt = when(
        num_splits > 1,
        pmod(
            F.hash(spark_partition_id(), *_deterministic_fields(df.schema)), num_splits
        ),
    )
    salted = with_split_counts(df).select(*df.columns, salt.otherwise(0).alias("_salt"))
    replicated = with_split_counts(table).select(
        *table.columns, explode(sequence(lit(0), num_splits - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
