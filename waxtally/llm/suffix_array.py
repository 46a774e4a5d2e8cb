"""Find maximal repeats in one shard of byte strings using an enhanced suffix array (Abouelhoda et al., 2004)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from waxtally.llm.batches import Ragged, concat_ranges

# Sentinel for a suffix with no preceding byte, or for a group of suffixes whose preceding bytes differ (left-diverse).
DIVERSE = -1


class SuffixArray(NamedTuple):
    """Suffixes in byte order, each with its `string`, `offset`, preceding byte (`before`) and duplicate flag (`is_twin`).

    `common` is the longest common prefix (LCP) array: `common[i]` is the length of the prefix shared by suffixes i and
    i - 1. It ends with an extra 0.
    """

    string: np.ndarray
    offset: np.ndarray
    before: np.ndarray
    is_twin: np.ndarray
    common: np.ndarray


def build_suffix_array(
    strings: Ragged, has_duplicate: np.ndarray, min_length: int
) -> SuffixArray:
    """Sort the suffixes of at least `min_length` bytes. Every string must be at least that long.

    A string flagged in `has_duplicate` represents several identical strings. Only the first suffix of the duplicate is
    included: every later one has the same preceding byte as its counterpart, so it cannot make a repeat maximal.
    """
    counts = strings.sizes - min_length + 1
    width = int(strings.sizes.max()) + 1
    duplicates = np.flatnonzero(has_duplicate)
    string_ids = np.append(np.repeat(np.arange(len(counts)), counts), duplicates)
    offsets = np.append(
        concat_ranges(np.zeros_like(counts), counts), np.zeros_like(duplicates)
    )
    lengths = strings.sizes[string_ids] - offsets

    padded = np.zeros((len(counts), width + counts.max()), np.uint8)
    padded[np.arange(padded.shape[1]) < strings.sizes[:, None]] = strings.values
    suffixes = sliding_window_view(padded, width, axis=1)
    # Padding is indistinguishable from zero bytes, so break ties by length.
    order = np.lexsort((lengths, suffixes[string_ids, offsets].view(f"S{width}")[:, 0]))
    string_ids = string_ids[order]
    offsets = offsets[order]
    lengths = lengths[order]

    sorted_suffixes = suffixes[string_ids, offsets]
    mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    prev_bytes = np.where(
        offsets > 0, padded[string_ids, offsets - 1].astype(np.int16), DIVERSE
    )
    return SuffixArray(
        string_ids,
        offsets,
        prev_bytes,
        order >= counts.sum(),
        np.r_[0, mismatches.argmax(axis=1), 0],
    )


def maximal_intervals(
    suffixes: SuffixArray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, first suffix index, suffix count) for each maximal repeat of at least `min_length` bytes.

    Suffixes that share a prefix form an LCP interval. The intervals nest as a tree, which is traversed bottom-up with
    a stack. Every interval's prefix is right-maximal. It is a maximal repeat if the interval is also left-diverse,
    a property that propagates from child to parent.
    """
    lcp = np.where(suffixes.common >= min_length, suffixes.common, 0)
    members = np.flatnonzero(lcp[:-1] | lcp[1:])
    leaves = zip(
        members.tolist(),
        suffixes.before[members].tolist(),
        lcp[members + 1].tolist(),
        strict=True,
    )

    stack = []
    length = 0
    first = 0
    prev_byte = DIVERSE
    for last, child_prev_byte, next_length in leaves:
        child_first = last
        while next_length < length:
            if child_prev_byte != prev_byte:
                child_prev_byte = DIVERSE
            if child_prev_byte == DIVERSE:
                yield length, first, last - first + 1
            child_first = first
            length, first, prev_byte = stack.pop()
        if next_length > length:
            stack.append((length, first, prev_byte))
            length = next_length
            first = child_first
            prev_byte = child_prev_byte
        elif child_prev_byte != prev_byte:
            prev_byte = DIVERSE


def all_members(
    suffixes: SuffixArray, intervals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval index and suffix index of every occurrence of every repeat."""
    _, starts, counts = intervals.T
    interval_ids = np.repeat(np.arange(len(counts)), counts)
    suffix_ids = concat_ranges(starts, counts)
    return (
        interval_ids[~suffixes.is_twin[suffix_ids]],
        suffix_ids[~suffixes.is_twin[suffix_ids]],
    )


def outermost_members(
    suffixes: SuffixArray, intervals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrences from `all_members` that are not contained in another occurrence.

    They cover the same bytes, and there are few of them even in periodic text.
    """
    deepest = np.full(len(suffixes.string), -1)
    for interval_id, (_, first, count) in reversed(list(enumerate(intervals.tolist()))):
        deepest[first : first + count] = interval_id
    suffix_ids = np.flatnonzero(deepest >= 0)
    starts = (suffixes.string[suffix_ids] << 32) + suffixes.offset[suffix_ids]
    suffix_ids = suffix_ids[starts.argsort()]
    starts = np.sort(starts)
    running_max_end = np.maximum.accumulate(starts + intervals[deepest[suffix_ids], 0])
    suffix_ids = suffix_ids[np.diff(running_max_end, prepend=-1) > 0]
    return deepest[suffix_ids], suffix_ids
