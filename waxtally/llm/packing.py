"""Pack documents into training sequences with little padding, splitting only those longer than one sequence.

`tokenize_and_chunk` produces token chunks, `assign_to_sequences` assigns each to a sequence, and `assemble_sequences`
builds the sequences. The linear program only needs the histogram of chunk lengths. Each resulting pattern is allocated
a range of ranks in each length class, so a chunk's sequence can be computed directly from its rank.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from waxtally.llm.batches import limit_arrow_batches, split_batches
from waxtally.llm.cutting_stock import CuttingPattern, plan_patterns
from waxtally.llm.expressions import empty_if_null
from waxtally.llm.word_encoder import WordEncoder
from waxtally.operators.joins import num_shuffle_partitions
from waxtally.scratch import stage

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
ID_BYTES = 4
# Lengths are rounded up into at most this many classes, adding half a class width of padding per chunk on average.
LENGTH_CLASSES = 512
LANES_PER_PARTITION = 4
PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "ids")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split into chunks of at most `sequence_length` tokens.

    Each chunk has its `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens, and its `ids` as
    little-endian unsigned 32-bit integers. Null or empty text yields one chunk containing `eos_id`. Every row is a
    document, even if its id is null or duplicated. Other columns are ignored, and empty input produces no chunks.
    """
    limit_arrow_batches(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(broadcast_tokenizer.value)
        for batch in split_batches(batches):
            encoded = encoder.encode(batch["text"])
            chunks = []
            for row, tokens in enumerate(
                np.split(encoded.values.astype("<u4"), encoded.offsets()[1:-1])
            ):
                ids = tokens.tobytes() + eos_bytes
                num_tokens = len(tokens) + 1
                for start in range(0, num_tokens, sequence_length):
                    length = min(sequence_length, num_tokens - start)
                    chunks.append(
                        (
                            row,
                            start,
                            length,
                            num_tokens,
                            ids[ID_BYTES * start : ID_BYTES * (start + length)],
                        )
                    )
            row_indices, *columns = map(pa.array, zip(*chunks, strict=True))
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), *columns], names=PIECE_COLUMNS
            )

    texts_df = docs.select(
        col("doc_id").cast("bigint"), empty_if_null("text").alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def assign_to_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk (`doc_id`, `start`, `length`) a zero-based `sequence_id` and an `offset` in that sequence.

    Chunks in a sequence are contiguous and ordered longest first. Duplicate chunks each get their own position.
    Existing `sequence_id` and `offset` columns are replaced; others, such as `ids`, are preserved. Assignments do not
    depend on input order or partitioning, unless `doc_id` contains nulls.
    """
    class_width = -(-sequence_length // LENGTH_CLASSES)
    capacity = sequence_length // class_width
    chunk = struct(
        *(chunks[f"`{name}`"] for name in chunks.drop("sequence_id", "offset").columns)
    )
    size = least(ceil(col("length") / class_width), lit(capacity))
    validated_size = when(col("length").between(1, sequence_length), size).otherwise(
        raise_error("A piece does not fit")
    )
    doc_key = coalesce("doc_id", monotonically_increasing_id())
    bucket = pmod(
        xxhash64(doc_key, "start"),
        lit(LANES_PER_PARTITION * num_shuffle_partitions(chunks)),
    )
    bucketed_df = stage(
        chunks.select(
            chunk.alias("piece"), validated_size.alias("size"), bucket.alias("lane")
        )
    )

    bucket_counts_df = bucketed_df.groupBy("size", "lane").count()
    demand = dict(bucketed_df.groupBy("size").count().collect())
    slots_df = _build_pattern_slots(
        chunks.sparkSession, plan_patterns(demand, capacity)
    )

    # To avoid skew, rank each length class within hash buckets (`lane`), offset by the row count of earlier buckets.
    size_window = Window.partitionBy("size").orderBy("lane")
    bucket_offsets_df = bucket_counts_df.select(
        "size",
        "lane",
        (F.sum("count").over(size_window) - col("count")).alias("lane_start"),
    )
    bucket_window = Window.partitionBy("size", "lane").orderBy(
        "piece.doc_id", "piece.start", "piece.length"
    )
    rank = col("lane_start") + row_number().over(bucket_window) - 1
    ranked_df = bucketed_df.join(bucket_offsets_df, ["size", "lane"]).withColumn(
        "rank", rank
    )

    relative_rank = col("rank") - col("first_rank")
    matched_df = ranked_df.join(broadcast(slots_df), "size").where(
        (relative_rank >= 0) & (relative_rank < col("ranks"))
    )
    assigned_df = matched_df.withColumn(
        "sequence_id",
        col("first_sequence") + call_function("div", relative_rank, col("each")),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("piece.length"), "rank"
    )
    offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
    return assigned_df.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    assigned_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return each `sequence_id` with its `ids`, its `n_tokens` before padding, and its chunks' `doc_ids` and `offsets`.

    Sequences are padded to `sequence_length`, except those with a power-of-two length, which can be batched as is.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        rpad(
            ids, ID_BYTES * padded_length, lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _build_pattern_slots(
    spark: SparkSession, patterns: list[CuttingPattern]
) -> DataFrame:
    """Return the rank range allocated to each pattern and size. There are at most a few patterns per length class."""
    columns = ("size", "first_rank", "ranks", "each", "first_sequence")
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern in patterns:
        for size, chunks_per_bin in pattern.pieces.items():
            slots.append(
                (
                    size,
                    next_rank[size],
                    chunks_per_bin * pattern.bins,
                    chunks_per_bin,
                    next_sequence_id,
                )
            )
            next_rank[size] += chunks_per_bin * pattern.bins
        next_sequence_id += pattern.bins
    return spark.createDataFrame(
        pa.table(
            list(np.array(slots, np.int64).reshape(-1, len(columns)).T), names=columns
        )
    )
