"""Count the tokens in a corpus, and sum token weights per document using a lookup table of any size.

The few frequent tokens would be hot keys in a join, so their weights are broadcast and summed map-side. Only rare
tokens are shuffled and joined. Together, the two paths cover every token.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2, monotonically_increasing_id
from pyspark.sql.types import ArrayType, DoubleType, StructType

from waxtally.llm.batches import Ragged, limit_arrow_batches, split_batches
from waxtally.llm.expressions import empty_if_null
from waxtally.scratch import stage

BROADCAST_TOKENS = 600_000
# Above this many buffered counts, a task merges them and flushes the buffer if it is still over half full.
HELD_COUNTS = 1_000_000
# Every byte of text can become a token, and each token takes about 50 bytes of working memory.
SLICE_BYTES = 1 << 20


class Tokenizer(NamedTuple):
    """A function that splits texts into tokens, and the SQL type of those tokens."""

    split: Callable[[pa.Array], Ragged]
    token_type: str


class TokenWeights(NamedTuple):
    """A materialised `table` of each corpus `token`, its frequency (`uses`) and per-occurrence weights (`amounts`)."""

    tokenizer: Tokenizer
    table: DataFrame
    amounts: Sequence[str]


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, training_filter: Column
) -> DataFrame:
    """Return each `token` with its frequency in all rows (`uses`) and in rows matching `training_filter` (`count`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in split_batches(batches, SLICE_BYTES):
            for is_training in (True, False):
                texts = batch["text"].filter(pc.equal(batch["trains"], is_training))
                token, uses = pc.value_counts(tokenizer.split(texts).values).flatten()
                buffer.append(
                    pa.table(
                        {
                            "token": token,
                            "uses": uses,
                            "count": pc.multiply(uses, int(is_training)),
                        }
                    )
                )
            if sum(map(len, buffer)) > HELD_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > HELD_COUNTS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(
        empty_if_null("text").alias("text"),
        training_filter.eqNullSafe(True).alias("trains"),
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"token {tokenizer.token_type}, uses bigint, count bigint"
    )
    return partial_counts.groupBy("token").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_token_weights(docs: DataFrame, *weight_tables: TokenWeights) -> DataFrame:
    """For each row of `docs`, return its `doc_id` and the sum of each weight column over the tokens in its text."""
    texts = docs.select("doc_id", empty_if_null("text").alias("text"))
    schema = StructType([texts.schema["doc_id"]])
    for i, weights in enumerate(weight_tables):
        for name in weights.amounts:
            schema.add(name, DoubleType())
        schema.add(f"rare_{i}", ArrayType(weights.table.schema["token"].dataType))
    split_fns = [weights.tokenizer.split for weights in weight_tables]
    frequent_tokens = docs.sparkSession.sparkContext.broadcast(
        [_most_frequent_tokens(weights) for weights in weight_tables]
    )

    def sum_frequent_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES):
            columns = [batch["doc_id"]]
            for split, table in zip(split_fns, frequent_tokens.value, strict=True):
                columns += _sums_and_unmatched_tokens(split(batch["text"]), table)
            yield pa.record_batch(columns, names=schema.names)

    # Staging makes the generated row ids stable. They distinguish rows that share a `doc_id`.
    partial_sums = stage(
        texts.mapInArrow(sum_frequent_weights, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    weight_columns = [name for weights in weight_tables for name in weights.amounts]
    combined = partial_sums.select("row", "doc_id", *weight_columns)
    for i, weights in enumerate(weight_tables):
        rare_weights = partial_sums.select(
            "row", explode(f"rare_{i}").alias("token")
        ).join(weights.table, "token")
        combined = combined.unionByName(
            rare_weights.select("row", *weights.amounts), allowMissingColumns=True
        )
    totals = (F.sum(name).alias(name) for name in weight_columns)
    return (
        combined.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *totals)
        .drop("row")
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by("token", use_threads=False)
        .aggregate([("uses", "sum"), ("count", "sum")])
    )
    pa.default_memory_pool().release_unused()
    return pa.table(
        {"token": sums["token"], "uses": sums["uses_sum"], "count": sums["count_sum"]}
    )


def _most_frequent_tokens(weights: TokenWeights) -> pa.Table:
    """Collect up to BROADCAST_TOKENS of the most frequent tokens, using a histogram of at most 256 buckets."""
    frequency_bucket = floor(4 * log2("uses"))
    remaining = BROADCAST_TOKENS
    min_bucket = float("inf")
    for bucket, num_tokens in sorted(
        weights.table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (remaining := remaining - num_tokens) < 0:
            break
        min_bucket = bucket
    weight_columns = (col(name).cast("double") for name in weights.amounts)
    return (
        weights.table.where(frequency_bucket >= min_bucket)
        .select("token", *weight_columns)
        .toArrow()
        .combine_chunks()
    )


def _sums_and_unmatched_tokens(tokens: Ragged, table: pa.Table) -> list[pa.Array]:
    """Return per-row sums of each weight over the tokens found in `table`, followed by each row's unmatched tokens."""
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    dictionary_indices = (
        pc.index_in(table["token"], encoded.dictionary).fill_null(-1).to_numpy()
    )

    def map_to_occurrences(table_values: np.ndarray) -> np.ndarray:
        # Table tokens absent from this batch have index -1, so they all write to the extra last slot.
        dictionary_values = np.zeros(len(encoded.dictionary) + 1, table_values.dtype)
        dictionary_values[dictionary_indices] = table_values
        return dictionary_values[codes]

    sums = [
        pa.array(tokens.sums(map_to_occurrences(column.to_numpy())))
        for column in table.columns[1:]
    ]
    return [*sums, tokens.where(~map_to_occurrences(np.ones(len(table), bool))).lists()]
