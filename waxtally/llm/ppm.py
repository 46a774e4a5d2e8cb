"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion (Moffat, 1990).

The context trie is stored as a table of its leaves. Each leaf is an n-gram: a byte and the `order` preceding bytes,
packed into one integer with the most recent byte least significant. Texts are left-padded, so every internal node's
counts are sums of leaf counts. Below depth two the trie splits into subtrees that are processed independently: at
order 4 each has at most 256^3 leaves regardless of corpus size. The top two levels are a table of 256^2 bigram counts.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from waxtally.llm.batches import Ragged, byte_lengths
from waxtally.llm.token_sums import Tokenizer

ORDER = 4
ALPHABET_SIZE = 256
# This byte never occurs in valid UTF-8, so it is safe to use as left padding and as the end-of-text marker.
BOUNDARY_BYTE = b"\xff"


def ngram_tokenizer(order: int) -> Tokenizer:
    """Return a tokenizer that lowercases ASCII letters and emits one n-gram per byte, plus one for end of text."""
    if not 2 <= order <= 6:
        raise ValueError("The order must be between 2 and 6")
    return Tokenizer(partial(_extract_ngrams, order=order), "bigint")


def score_ngrams(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Compute the log10 probability (`score`) of each n-gram (`token`, `uses`, `count`) from the trie of counts."""
    bigrams = (
        ngrams_df.groupBy((col("token") % ALPHABET_SIZE**2).alias("pair"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    bigram_counts = np.zeros(ALPHABET_SIZE**2)
    bigram_counts[bigrams["pair"].to_numpy()] = bigrams["count"].to_numpy()
    bigram_counts_bc = ngrams_df.sparkSession.sparkContext.broadcast(
        bigram_counts.reshape(ALPHABET_SIZE, ALPHABET_SIZE)
    )

    def score_subtree(subtree: pa.Table) -> pa.Table:
        scores = _log_probabilities(
            subtree["token"].to_numpy(),
            subtree["count"].to_numpy(),
            bigram_counts_bc.value,
            order,
        )
        return subtree.select(["token", "uses"]).append_column(
            "score", pa.array(scores)
        )

    keyed_df = ngrams_df.withColumn(
        "subtree", shiftright("token", 8) % ALPHABET_SIZE**2
    )
    return keyed_df.groupBy("subtree").applyInArrow(
        score_subtree, "token bigint, uses bigint, score double"
    )


def _extract_ngrams(texts: pa.Array, order: int) -> Ragged:
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    stream = (BOUNDARY_BYTE * 7).join([b"", *lowercased, b""])
    windows = np.ndarray(max(len(stream) - 7, 0), ">i8", stream, strides=(1,))
    padded = Ragged(
        windows & (ALPHABET_SIZE ** (order + 1) - 1), byte_lengths(texts) + 7
    )
    # Only the first of the seven boundary bytes after each text is predicted.
    is_predicted = np.ones(len(windows), bool)
    is_predicted[padded.offsets()[1:, None] - np.arange(1, 7)] = False
    return Ragged(pa.array(padded.values[is_predicted]), padded.sizes - 6)


class _TrieLevel(NamedTuple):
    """Context statistics for each n-gram at one trie depth.

    `seen` is the count of the n-gram's symbol in its context, and `kinds` is the number of distinct symbols there.
    `total` sums the context's counts, excluding symbols observed in the next higher-order context.
    """

    seen: np.ndarray
    kinds: np.ndarray | int
    total: np.ndarray | float


def _log_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, bigram_counts: np.ndarray, order: int
) -> np.ndarray:
    """Return log10 probabilities for one subtree's n-grams, escaping to shorter contexts until each symbol is found.

    A context's symbols are a superset of those of every longer context, so only the symbols of the next higher-order
    context need to be excluded. A context with no new symbols incurs no escape cost.
    """
    scores = np.zeros(len(ngrams))
    is_unmatched = np.ones(len(ngrams), bool)
    num_excluded = np.zeros(len(ngrams))
    for level in _iter_trie_levels(ngrams, counts, bigram_counts, order):
        escapes = level.kinds - num_excluded
        is_coded = is_unmatched & (escapes > 0)
        scores[is_coded] += np.log10(
            np.where(level.seen > 0, level.seen, escapes)[is_coded]
            / (level.total + escapes)[is_coded]
        )
        is_unmatched &= level.seen == 0
        num_excluded += escapes
    return scores - is_unmatched * np.log10(np.maximum(ALPHABET_SIZE - num_excluded, 1))


def _iter_trie_levels(
    ngrams: np.ndarray, counts: np.ndarray, bigram_counts: np.ndarray, order: int
) -> Iterator[_TrieLevel]:
    def sum_over_group(group_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, weights)[group_ids]

    # Mark one representative n-gram for each symbol observed in the higher-order context.
    higher_context_ids = np.zeros(len(ngrams), int)
    is_representative = np.zeros(len(ngrams), bool)
    for depth in range(order, 1, -1):
        nodes, first_idx, node_ids = np.unique(
            ngrams % ALPHABET_SIZE ** (depth + 1),
            return_index=True,
            return_inverse=True,
        )
        context_ids = np.unique(nodes // ALPHABET_SIZE, return_inverse=True)[1][
            node_ids
        ]
        symbol_counts = sum_over_group(node_ids, counts)
        total = sum_over_group(context_ids, counts) - sum_over_group(
            higher_context_ids, symbol_counts * is_representative
        )
        higher_context_ids = context_ids
        is_representative = (np.bincount(first_idx, minlength=len(ngrams)) > 0) & (
            symbol_counts > 0
        )
        yield _TrieLevel(
            symbol_counts, sum_over_group(context_ids, is_representative), total
        )

    symbols = ngrams % ALPHABET_SIZE
    order1_counts = bigram_counts[ngrams[0] // ALPHABET_SIZE % ALPHABET_SIZE]
    order0_counts = bigram_counts.sum(axis=0)
    total = order1_counts.sum() - sum_over_group(
        higher_context_ids, order1_counts[symbols] * is_representative
    )
    yield _TrieLevel(order1_counts[symbols], np.count_nonzero(order1_counts), total)
    yield _TrieLevel(
        order0_counts[symbols],
        np.count_nonzero(order0_counts),
        order0_counts[order1_counts == 0].sum(),
    )
