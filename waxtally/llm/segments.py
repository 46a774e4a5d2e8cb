"""Content-defined segmentation, so that identical passages in different texts can be shuffled to the same task.

A *window* is any substring of `window` bytes. Its *anchor* is its minimizer: the smallest hash among its substrings of
`anchor` bytes (Roberts et al., 2004). Identical windows have the same anchor. A *segment* covers consecutive windows
that share an anchor, so each window belongs to exactly one segment, and segments overlap.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from waxtally.llm.batches import Ragged, splitmix64, concat_ranges


class SegmentConfig(NamedTuple):
    """Window and anchor lengths in bytes. Longer anchors produce more segments, but fewer that share an anchor."""

    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """The number of anchor positions per window, which is also the maximum number of windows per segment."""
        return self.window - self.anchor + 1


class Segments(NamedTuple):
    """Each segment's `text` index, `start` offset, `size` and `anchor`, and whether that may occur in it `twice`."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    twice: np.ndarray


def segment_texts(texts: Ragged, config: SegmentConfig) -> Segments:
    """Split texts, given as bytes, into segments in input order. Every text must be at least one window long."""
    max_windows = config.reach
    offsets = texts.offsets()
    hashes = _rolling_reduce(
        texts.values.astype(np.uint64),
        config.anchor,
        lambda left, right: splitmix64(left) + right,
    )
    hashes = splitmix64(hashes)
    anchors = _rolling_reduce(hashes, max_windows, np.minimum)

    # Split windows that cross a text boundary into separate runs, then drop them.
    valid_ends = offsets[1:] - config.window + 1
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets[:-1], valid_ends]
        )
    )
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < valid_ends[text_idx]
    text_idx, starts, ends = (
        text_idx[is_valid],
        boundaries[:-1][is_valid],
        boundaries[1:][is_valid],
    )

    # Split runs that exceed the maximum segment length, which only happens in periodic text.
    segment_counts = -((starts - ends) // max_windows)
    text_idx, starts, ends = (
        np.repeat(array, segment_counts) for array in (text_idx, starts, ends)
    )
    starts = starts + max_windows * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    sizes = np.minimum(ends - starts, max_windows) + config.window - 1

    nearby_hashes = sliding_window_view(
        np.pad(hashes, (0, max_windows)), 2 * max_windows - 1
    )[starts]
    anchor_may_repeat = (nearby_hashes == anchors[starts, None]).sum(axis=1) > 1
    return Segments(
        text_idx,
        starts - offsets[text_idx],
        sizes,
        anchors[starts].view(np.int64),
        anchor_may_repeat,
    )


def _rolling_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `length` values by repeated doubling. The last two ranges combined may overlap."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
