"""Shingling, fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017), and exact Jaccard comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waxtally.llm.batches import (
    Ragged,
    unique_per_row,
    hash_words,
    splitmix64,
    split_words,
)

BAND_WIDTH = 7
MAX_FALSE_NEGATIVE_RATE = 1e-6
# The round number is stored above this many hash bits, so values from earlier rounds always compare lower in a bin.
VALUE_BITS = np.uint64(44)
EMPTY_BIN = np.iinfo(np.uint64).max
MAX_MATRIX_CELLS = 4_000_000


def required_band_count(threshold_pct: int) -> int:
    """Return the number of LSH bands needed to keep the miss rate at the threshold within MAX_FALSE_NEGATIVE_RATE."""
    if not 50 <= threshold_pct <= 100:
        raise ValueError("The threshold must be between 50 and 100 percent")
    return (
        1
        if threshold_pct == 100
        else math.ceil(
            math.log(MAX_FALSE_NEGATIVE_RATE)
            / math.log1p(-((threshold_pct / 100) ** BAND_WIDTH))
        )
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the distinct 64-bit hashes of each text's word shingles, after lowercasing ASCII letters.

    A non-empty text with fewer than `shingle_words` words produces a single shingle.
    """
    words = hash_words(split_words(pc.ascii_lower(texts)))
    num_words = len(words.values)
    offsets = words.offsets()
    remaining = np.repeat(offsets[1:], words.sizes) - np.arange(num_words)
    padded = np.pad(words.values, (0, shingle_words))
    shingles = np.zeros(num_words, np.uint64)
    for shift in range(shingle_words):
        shingles = splitmix64(
            shingles ^ (padded[shift : shift + num_words] * (remaining > shift))
        )
    is_valid = remaining >= shingle_words
    is_valid[offsets[:-1][words.sizes > 0]] = True
    return unique_per_row(Ragged(shingles, words.sizes).where(is_valid))


def minhash_signatures(sets: Ragged, num_bins: int) -> np.ndarray:
    """Return a `num_bins`-value signature per set. Two sets match in a bin with probability equal to their Jaccard index.

    Each round hashes every element to a bin and a value, and each bin keeps the minimum value from its earliest
    round. A signature is complete once all bins are filled, which takes about n + num_bins * ln(num_bins) hashes. The
    last `num_bins` rounds target one bin each, so a non-empty set has no empty bins. Rounds run in batches of
    increasing size; extra rounds cannot change a completed signature.
    """
    signatures = np.full((len(sets.sizes), num_bins), EMPTY_BIN)
    elements = sets.values
    rows = sets.rows()
    next_round = 0
    while len(elements):
        rounds = np.arange(
            next_round,
            next_round := min(next_round + 1 + next_round // 2, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = splitmix64(elements ^ splitmix64(rounds))
        bin_idx = ((hashes >> VALUE_BITS) * np.uint64(num_bins)) >> (64 - VALUE_BITS)
        if next_round > num_bins:
            bin_idx = np.where(rounds < num_bins, bin_idx, rounds % np.uint64(num_bins))
        hashes &= (np.uint64(1) << VALUE_BITS) - np.uint64(1)
        hashes |= rounds << VALUE_BITS
        np.minimum.at(
            signatures.reshape(-1),
            (bin_idx.view(np.int64) + rows * num_bins).reshape(-1),
            hashes.reshape(-1),
        )
        has_empty_bins = (signatures.max(axis=1) == EMPTY_BIN)[rows]
        elements = elements[has_empty_bins]
        rows = rows[has_empty_bins]
    return signatures


def band_keys(sets: Ragged, num_bands: int) -> np.ndarray:
    """Return one LSH bucket key per band of each set's signature."""
    banded = minhash_signatures(sets, num_bands * BAND_WIDTH).reshape(
        len(sets.sizes), BAND_WIDTH, num_bands
    )
    keys = np.arange(num_bands, dtype=np.uint64)
    for band_row in range(BAND_WIDTH):
        keys = splitmix64(keys) ^ banded[:, band_row]
    return keys.view(np.int64)


def find_similar_pairs(
    sets: Ragged, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs i < j with exact Jaccard similarity of at least `threshold_pct`, using matrix multiplication."""
    _, shingle_ids, doc_freq = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    rows = sets.rows()[is_shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    num_sets = len(sets.sizes)
    num_shared = np.count_nonzero(doc_freq > 1)
    block_size = max(MAX_MATRIX_CELLS // num_sets, 1)
    intersection = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, num_shared, block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        incidence = np.zeros(
            (num_sets, min(block_size, num_shared - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sets.sizes[:, None] + sets.sizes - intersection
    return np.nonzero(
        np.triu((100 * intersection >= threshold_pct * union) & (intersection > 0), 1)
    )
