"""Vectorised helpers for processing Arrow batches of text in Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 << 20
SLICE_BYTES = 2 << 20
# Per-row overhead added to each text's size, which also caps the number of rows per slice.
ROW_BYTES = 1024


class Ragged(NamedTuple):
    """A ragged array, stored as flattened `values` and per-row `sizes`."""

    values: np.ndarray | pa.Array
    sizes: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def offsets(self) -> np.ndarray:
        """Return the start offset of each row, followed by the end offset of the last row."""
        return np.concatenate([[0], np.cumsum(self.sizes, dtype=np.int64)])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row, given one weight per flattened value."""
        totals = np.zeros(len(self.sizes), np.result_type(weights.dtype, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets()[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving all rows."""
        values = (
            self.values[mask]
            if isinstance(self.values, np.ndarray)
            else self.values.filter(mask)
        )
        return Ragged(values, self.sums(mask))

    def lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets(), pa.int32()), self.values
        )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to a few megabytes, unless a limit is already configured.

    Spark's default text batches are ten times larger, and both the executor and the Python worker hold several
    off-heap copies of each batch.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    return Ragged(matrix.reshape(-1), np.full(len(matrix), matrix.shape[1])).lists()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `target_bytes`, so that memory usage scales with that target or the longest text."""
    slice_ids = (
        np.cumsum(byte_lengths(texts) + ROW_BYTES, dtype=np.int64) // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about `target_bytes` of data in `column`."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], target_bytes)
    )
    # Workers are reused across tasks, and their allocators would otherwise retain their peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def drop_empty_strings(lists: pa.ListArray) -> Ragged:
    """Remove empty strings from each list."""
    strings = Ragged(lists.flatten(), pc.list_value_length(lists).to_numpy())
    return strings.where(byte_lengths(strings.values) > 0)


def split_words(texts: pa.Array) -> Ragged:
    """Split each text into non-empty words on ASCII whitespace."""
    return drop_empty_strings(pc.ascii_split_whitespace(texts))


def encode_words(words: Ragged, encoder: Callable[[pa.Array], pa.ListArray]) -> Ragged:
    """Encode each word as a list of numbers, evaluating `encoder` only on the distinct words."""
    dict_array = words.values.dictionary_encode()
    encoded = encoder(dict_array.dictionary).take(dict_array.indices)
    return Ragged(
        encoded.flatten().to_numpy(),
        words.sums(pc.list_value_length(encoded).to_numpy()),
    )


def hash_words(words: Ragged) -> Ragged:
    """Replace each word with a 64-bit hash that is stable across processes."""
    dict_array = words.values.dictionary_encode()
    unique_words = dict_array.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return Ragged(hashes[dict_array.indices.to_numpy()], words.sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def unique_per_row(numbers: Ragged) -> Ragged:
    """Deduplicate the numbers in each row and return them in ascending order."""
    values = numbers.values.copy()
    offsets = numbers.offsets()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return Ragged(values, numbers.sizes).where(is_first[:-1])
