"""Exact SentencePiece token counts, without running the merges on most of the text.

A pre-token is a run of spaces plus the characters up to the next space. Before any text is read, the vocabulary is
checked to verify that no piece spans two pre-tokens, so their counts are additive, and to find the pieces that encode
to a single token on their own. Pre-tokens matching such a piece count as 1 without being encoded. The rest are
deduplicated and encoded once per batch.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from waxtally.llm.batches import Ragged, slice_by_bytes
from waxtally.llm.expressions import empty_if_null

SPACE_MARK = "▁"
BATCH_BYTES = 12 << 20
MERGE_BATCH_SIZE = 20_000


def with_token_counts(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Add `n_tokens`, the model's token count for the full `text`, excluding BOS and EOS tokens.

    Null or empty text has 0 tokens. Rows are counted independently, so duplicates are preserved and empty input yields
    empty output. An existing `n_tokens` column is replaced; other columns are preserved. Raises `ValueError` if the
    fast path cannot be verified for the model.
    """
    model = Path(model_file).read_bytes()
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model, find_single_token_pieces(SentencePieceProcessor(model_proto=model)))
    )

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        proto, pieces = model_broadcast.value
        processor = SentencePieceProcessor(model_proto=proto)
        single_tokens = pa.array(pieces, pa.large_binary())
        for texts in batches:
            counts = [
                _count_tokens_per_text(texts[chunk], processor, single_tokens)
                for chunk in slice_by_bytes(texts, BATCH_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", count_tokens(empty_if_null("text")))


def find_single_token_pieces(processor: SentencePieceProcessor) -> list[bytes]:
    """Return the pre-tokens that encode to exactly one token.

    Being in the vocabulary is not sufficient: the merges must also produce the piece.
    """
    pieces = [
        processor.id_to_piece(i).replace(SPACE_MARK, " ")
        for i in range(processor.get_piece_size())
    ]
    # Spaces, a tab, a ligature, a full-width capital and a combining accent: every normalisation rule changes one.
    probe = " a  \tﬁＡé "
    if processor.normalize(probe).replace(SPACE_MARK, " ") != f" {probe}":
        raise ValueError(
            "The model must put a space before a text and leave it unchanged otherwise"
        )
    if " " not in pieces or any(" " in piece.lstrip(" ") for piece in pieces):
        raise ValueError(
            "The model must have a piece for the space, and none that reaches across words"
        )
    # The encoder adds the leading space back itself. A single space has nothing to merge with.
    return [
        piece.encode()
        for i, piece in enumerate(pieces)
        if piece == " "
        or (piece.startswith(" ") and processor.encode(piece[1:]) == [i])
    ]


def _count_tokens_per_text(
    texts: pa.Array, processor: SentencePieceProcessor, single_tokens: pa.Array
) -> np.ndarray:
    pre_tokens = _pre_tokens(texts)
    encoded = pre_tokens.values.dictionary_encode()
    counts = np.ones(len(encoded.dictionary), np.int32)
    unmatched = np.flatnonzero(
        ~pc.is_in(encoded.dictionary, single_tokens).to_numpy(zero_copy_only=False)
    )
    for start in range(0, len(unmatched), MERGE_BATCH_SIZE):
        batch_indices = unmatched[start : start + MERGE_BATCH_SIZE]
        strings = [
            string[1:]
            for string in encoded.dictionary.take(batch_indices).to_numpy(
                zero_copy_only=False
            )
        ]
        counts[batch_indices] = list(map(len, processor.encode(strings, num_threads=1)))
    return pre_tokens.sums(counts[encoded.indices.to_numpy()])


def _pre_tokens(texts: pa.Array) -> Ragged:
    space_mark = SPACE_MARK.encode()
    prefixed = [
        text and b" " + text.replace(space_mark, b" ")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    stream = b"".join(prefixed)
    text_starts = np.cumsum([0, *map(len, prefixed)])
    is_space = np.frombuffer(stream, np.uint8) == ord(" ")
    is_start = np.zeros(len(stream) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(stream)]
    strings = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return Ragged(strings, np.diff(np.searchsorted(starts, text_starts)))
