"""Exact substring deduplication: find and remove long passages that occur more than once in a corpus.

A suffix array of the whole corpus would not fit on one machine, so texts are split into `segments` and partitioned by
anchor, which co-locates all copies of a window:

1. Count anchors. A segment with a singleton anchor cannot repeat, so it is dropped before the shuffle.
2. Shuffle the remaining segments by anchor. Build an enhanced suffix array for each shard, whose interval tree yields
   the maximal repeats and all their occurrences. This step compares bytes, not hashes.
3. Handle *hot* anchors, which have too many segments for one suffix array. Their segments are deduplicated and
   processed as a separate small corpus, with whole windows as anchors, and the results are joined back to every copy.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    collect_set,
    explode,
    isnull,
    least,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from waxtally.llm.batches import Ragged, byte_lengths, concat_ranges, split_batches
from waxtally.llm.expressions import empty_if_null
from waxtally.llm.segments import SegmentConfig, Segments, segment_texts
from waxtally.llm.side_tables import SideTable
from waxtally.llm.suffix_array import (
    all_members,
    build_suffix_array,
    maximal_intervals,
    outermost_members,
)
from waxtally.operators.joins import lookup_join
from waxtally.scratch import stage

MIN_BYTES = 200
# Chunk size for hashing texts and shard size for sorting suffixes, both chosen to fit in the CPU cache.
STRETCH_BYTES, SHARD_BYTES = 1 << 15, 1 << 14
# An anchor is hot above this segment count or this much suffix memory. These thresholds do not affect results.
ANCHOR_SEGMENTS, ANCHOR_BYTES = 2500, 96 << 20
FILTER_SLOTS = 1 << 22

# Texts are keyed by id and content hash. The hash distinguishes rows with duplicate or null ids.
NODE_FIELD = "node struct<id: bigint, hash: bigint>"
OCCURRENCE_SCHEMA = f"repeat_id bigint, {NODE_FIELD}, start int, length int"
REMOVAL_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def find_repeats(docs_df: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return every occurrence (`doc_id`, `start`, `length`, in UTF-8 bytes) of each repeat of at least `min_bytes`.

    Occurrences of the same string share a `repeat_id`. Repeats are maximal within segments, so a passage longer than a
    segment is reported as a chain of overlapping repeats. Edge cases are handled as in `remove_repeats`.
    """
    occurrences_df = _find_occurrences(
        _select_text_bytes(docs_df), _initial_segment_config(min_bytes), all_members
    )
    return occurrences_df.select(
        "repeat_id", col("node.id").alias("doc_id"), "start", "length"
    )


def remove_repeats(
    docs_df: DataFrame, min_bytes: int = MIN_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Remove from each `text` every substring of `min_bytes` that also occurs at another position in the corpus.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes. All occurrences are removed,
    including those that overlap within one text. With `whole_characters`, partially covered characters are retained,
    so `kept` is valid UTF-8.

    Each input row produces one output row. Null texts are treated as empty, texts shorter than `min_bytes` are
    unchanged, and duplicate rows count as repeats of each other. Rows with duplicate or null ids are separate
    documents. Empty input produces empty output, and other columns are ignored.
    """

    def remove_covered_spans(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches, column="data"):
            texts = rows["data"].to_pylist()
            spans = [
                _merge_spans(packed_spans)
                for packed_spans in rows["covered"].to_numpy(zero_copy_only=False)
            ]
            if whole_characters:
                spans = list(map(_align_to_char_boundaries, texts, spans))
            yield pa.record_batch(
                {
                    "doc_id": rows["node"].field("id"),
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "spans": pa.array(
                        spans,
                        pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                    ),
                    "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
                }
            )

    # The repeat search also joins the texts on `node`, so Spark reuses one shuffle for both joins.
    texts = _select_text_bytes(docs_df)
    packed_span = shiftleft(col("start").cast("bigint"), 32) + col("length")
    occurrences_df = _find_occurrences(
        texts, _initial_segment_config(min_bytes), outermost_members
    )
    covered_df = occurrences_df.groupBy("node").agg(
        collect_set(packed_span).alias("covered")
    )
    return texts.join(covered_df, "node", "left").mapInArrow(
        remove_covered_spans, REMOVAL_RESULT_SCHEMA
    )


def _select_text_bytes(docs_df: DataFrame) -> DataFrame:
    text_bytes = empty_if_null("text").cast("binary")
    node_key = struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64(text_bytes).alias("hash")
    )
    return docs_df.select(node_key.alias("node"), text_bytes.alias("data"))


def _initial_segment_config(min_bytes: int) -> SegmentConfig:
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long")
    return SegmentConfig(min_bytes, 1 << (min_bytes // 6).bit_length())


def _find_occurrences(
    texts: DataFrame, config: SegmentConfig, select_members: Callable
) -> DataFrame:
    """Return the repeat occurrences in texts (`node`, `data`) chosen by `select_members`, as OCCURRENCE_SCHEMA rows."""
    hot_threshold = min(
        max(ANCHOR_BYTES // (config.reach * (config.reach + config.window)), 4),
        ANCHOR_SEGMENTS,
    )
    singletons_df, hot_anchors = _count_anchors(texts, config, hot_threshold)
    segments = _extract_segments(
        texts.join(singletons_df, "node", "left"), config, _non_singleton_mask
    )
    if not hot_anchors.length:
        return _scan_shards(segments, config.window, select_members)

    non_hot_df = _scan_shards(
        hot_anchors.joined_to(segments, "anchor", "left_anti"),
        config.window,
        select_members,
    )
    return non_hot_df.unionByName(
        _scan_deduplicated_segments(
            _extract_hot_segments(texts, config, hot_anchors),
            config.window,
            select_members,
        )
    )


def _count_anchors(
    texts: DataFrame, config: SegmentConfig, hot_threshold: int
) -> tuple[DataFrame, SideTable]:
    """Return singleton segment offsets (`lonely`) per `node`, and each `anchor` whose count exceeds `hot_threshold`.

    The aggregation preserves a singleton anchor's position, which avoids joining the counts back on a skewed key.
    """

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, segments in _segment_batches(batches, config):
            columns = {
                "anchor": segments.anchor,
                "start": segments.start.astype(np.int32),
                "times": segments.twice + 1,
            }
            yield pa.record_batch({"node": rows["node"].take(segments.text), **columns})

    anchors_df = texts.mapInArrow(
        extract_anchors, f"{NODE_FIELD}, anchor bigint, start int, times bigint"
    ).select("node.*", "*")
    position_aggs = (F.min(name).alias(name) for name in ("id", "hash", "start"))
    counts_df = anchors_df.groupBy("anchor").agg(
        F.sum("times").alias("times"), *position_aggs
    )

    is_singleton = col("times") == 1
    node_key = when(is_singleton, struct("id", "hash"))
    anchor_key = when(~is_singleton, col("anchor"))
    singleton_or_hot = counts_df.where(
        is_singleton | (col("times") > hot_threshold)
    ).groupBy(node_key.alias("node"), anchor_key.alias("anchor"))
    singleton_or_hot = stage(
        singleton_or_hot.agg(sort_array(collect_list("start")).alias("lonely"))
    )
    return singleton_or_hot.where(isnull("anchor")).drop("anchor"), SideTable.of(
        singleton_or_hot.select("anchor").dropna()
    )


def _non_singleton_mask(rows: pa.RecordBatch, found: Segments) -> np.ndarray:
    singleton_keys = (pc.list_parent_indices(rows["lonely"]).to_numpy() << 32) + rows[
        "lonely"
    ].flatten().to_numpy()
    return ~np.isin((found.text << 32) + found.start, singleton_keys)


def _extract_segments(
    texts: DataFrame, config: SegmentConfig, mask_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Return the segments selected by `mask_fn`, with their bytes in `data`."""

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, segments in _segment_batches(batches, config):
            text_bytes, mask = _to_ragged_bytes(rows["data"]), mask_fn(rows, segments)
            starts = text_bytes.offsets()[segments.text] + segments.start
            buffer, ends = (
                text_bytes.values.tobytes(),
                (starts + segments.size)[mask].tolist(),
            )
            data = [
                buffer[start:end]
                for start, end in zip(starts[mask].tolist(), ends, strict=True)
            ]
            yield pa.record_batch(
                {
                    "node": rows["node"].take(segments.text[mask]),
                    "anchor": segments.anchor[mask],
                    "start": segments.start[mask].astype(np.int32),
                    "data": pa.array(data, pa.binary()),
                }
            )

    return texts.mapInArrow(
        extract_partition, f"{NODE_FIELD}, anchor bigint, start int, data binary"
    )


def _extract_hot_segments(
    texts: DataFrame, config: SegmentConfig, hot_anchors: SideTable
) -> DataFrame:
    """Return the segments with hot anchors, extracted map-side and prefiltered with a fixed-size bitmap."""
    slots = (
        hot_anchors.rows.select(pmod("anchor", lit(FILTER_SLOTS)))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    bitmap_bc = texts.sparkSession.sparkContext.broadcast(
        np.bincount(slots, minlength=FILTER_SLOTS) > 0
    )
    candidates_df = _extract_segments(
        texts, config, lambda _, found: bitmap_bc.value[found.anchor % FILTER_SLOTS]
    )
    return stage(hot_anchors.joined_to(candidates_df, "anchor", "left_semi", hot=False))


def _scan_shards(
    segments: DataFrame, window: int, select_members: Callable
) -> DataFrame:
    """Return the occurrences of maximal repeats as OCCURRENCE_SCHEMA rows. No segment may have a hot anchor."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_anchor(batches):
            anchors = rows["anchor"].to_numpy()
            group_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            shard_ids = (
                _to_ragged_bytes(rows["data"]).offsets()[group_starts] // SHARD_BYTES
            )
            boundaries = [*group_starts[np.diff(shard_ids, prepend=-1) > 0], len(rows)]
            yield pa.concat_batches(
                [
                    _find_shard_repeats(rows[start:end], window, select_members)
                    for start, end in pairwise(boundaries)
                ]
            )

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(scan_partition, OCCURRENCE_SCHEMA)
    )


def _find_shard_repeats(
    shard: pa.RecordBatch, window: int, select_members: Callable
) -> pa.RecordBatch:
    """Find repeats with a suffix array over the shard's distinct segments, then expand the results to every copy."""
    encoded = shard["data"].dictionary_encode()
    strings = _to_ragged_bytes(encoded.dictionary)
    string_ids = encoded.indices.to_numpy()
    copy_counts = np.bincount(string_ids)
    suffixes = build_suffix_array(strings, copy_counts > 1, window)
    intervals = np.array(list(maximal_intervals(suffixes, window)), np.int64).reshape(
        -1, 3
    )

    lengths, first_suffix, _ = intervals.T
    starts = (
        strings.offsets()[suffixes.string[first_suffix]] + suffixes.offset[first_suffix]
    )
    repeat_ids = [
        xxhash.xxh3_64_intdigest(strings.values[start : start + size])
        for start, size in zip(starts, lengths, strict=True)
    ]
    interval_idx, suffix_idx = select_members(suffixes, intervals)
    num_copies = copy_counts[suffixes.string[suffix_idx]]
    row_idx = np.argsort(string_ids)[
        concat_ranges(
            (np.cumsum(copy_counts) - copy_counts)[suffixes.string[suffix_idx]],
            num_copies,
        )
    ]
    interval_idx = np.repeat(interval_idx, num_copies)
    suffix_idx = np.repeat(suffix_idx, num_copies)
    return pa.record_batch(
        {
            "repeat_id": np.array(repeat_ids, np.uint64).view(np.int64)[interval_idx],
            "node": shard["node"].take(row_idx),
            "start": (
                shard["start"].to_numpy()[row_idx] + suffixes.offset[suffix_idx]
            ).astype(np.int32),
            "length": lengths[interval_idx].astype(np.int32),
        }
    )


def _scan_deduplicated_segments(
    segments: DataFrame, window: int, select_members: Callable
) -> DataFrame:
    """Return OCCURRENCE_SCHEMA rows for staged segments, scanning at most two copies of each distinct segment."""
    hash_cols = xxhash64(lit(1), "data").alias("id"), xxhash64("data").alias("hash")
    capped_copies = explode(
        array_repeat("data", least(col("count"), lit(2)).cast("int"))
    )
    deduplicated_df = (
        segments.groupBy("data")
        .count()
        .select(struct(*hash_cols).alias("node"), capped_copies.alias("data"))
    )
    repeats_df = _find_occurrences(
        stage(deduplicated_df), SegmentConfig(window, window), select_members
    ).distinct()
    repeats_df = stage(
        repeats_df.select("repeat_id", "node.*", col("start").alias("offset"), "length")
    )
    joined_df = lookup_join(
        segments.select("node", "start", *hash_cols), repeats_df, ["id", "hash"]
    )
    return joined_df.select(
        "repeat_id", "node", (col("start") + col("offset")).alias("start"), "length"
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], config: SegmentConfig
) -> Iterator[tuple[pa.RecordBatch, Segments]]:
    """Yield (rows, segments) for texts at least one window long. Long texts are processed in overlapping chunks."""
    for batch in split_batches(batches, column="data"):
        if not len(rows := batch.filter(byte_lengths(batch["data"]) >= config.window)):
            continue
        texts = _to_ragged_bytes(rows["data"])
        chunk_counts = (texts.sizes - config.window) // STRETCH_BYTES + 1
        text_idx = np.repeat(np.arange(len(rows)), chunk_counts)
        starts = STRETCH_BYTES * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        sizes = np.minimum(
            texts.sizes[text_idx] - starts, STRETCH_BYTES + config.window - 1
        )
        offsets, results = texts.offsets()[text_idx] + starts, []
        for chunk_ids in np.split(
            np.arange(len(text_idx)),
            np.flatnonzero(np.diff(np.cumsum(sizes) // STRETCH_BYTES)) + 1,
        ):
            values = np.concatenate(
                [texts.values[offsets[i] : offsets[i] + sizes[i]] for i in chunk_ids]
            )
            segments = segment_texts(Ragged(values, sizes[chunk_ids]), config)
            results.append(
                segments._replace(
                    text=text_idx[chunk_ids][segments.text],
                    start=starts[chunk_ids][segments.text] + segments.start,
                )
            )
        yield rows, Segments(*map(np.concatenate, zip(*results, strict=True)))


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `anchor` so that no anchor spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchors = rows["anchor"].to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        pending = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending


def _to_ragged_bytes(strings: pa.Array) -> Ragged:
    return Ragged(
        np.frombuffer(b"".join(strings.to_numpy(zero_copy_only=False)), np.uint8),
        byte_lengths(strings),
    )


def _merge_spans(packed_spans: np.ndarray | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans, each packed as `(start << 32) + length`, into (start, end) pairs."""
    if packed_spans is None:
        return []
    starts, lengths = np.divmod(np.sort(packed_spans), 1 << 32)
    ends = np.maximum.accumulate(starts + lengths)
    is_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, is_gap)].tolist(),
            ends[np.append(is_gap, True)].tolist(),
            strict=True,
        )
    )


def _align_to_char_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    def seek_boundary(pos: int, step: int) -> int:
        while 0 < pos < len(text) and text[pos] & 0xC0 == 0x80:
            pos += step
        return pos

    aligned = (
        (seek_boundary(start, 1), seek_boundary(end, -1)) for start, end in spans
    )
    return [(start, end) for start, end in aligned if start < end]


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    return b"".join(
        text[prev_span[1] : next_span[0]]
        for prev_span, next_span in pairwise([(0, 0), *spans, (len(text), 0)])
    )
