import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from waxtally.llm import word_encoder
from waxtally.llm.corpus import tokenizer_file
from waxtally.llm.cutting_stock import (
    solve_knapsack,
    solve_lp_relaxation,
    plan_patterns,
)
from waxtally.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_to_sequences,
)
from waxtally.llm.queries import packed_pieces
from waxtally.scratch import stage

TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_matches_tokenizer_across_cache_evictions(ids_of, monkeypatch):
    monkeypatch.setattr(word_encoder, "REMEMBERED_WORDS", 500)
    encoder = word_encoder.WordEncoder(tokenizer_file(TOKENIZER_FILE).read_text())
    rng = random.Random(4)
    fragments = [
        *"  \n\x0b\x1c\x85 ~'sJ̌́Σİ1.😀你",
        "The",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(100)
        ] + [generate_text(rng, 400)]
        assert encoder.encode(pa.array(texts)).lists().to_pylist() == list(
            map(ids_of, texts)
        )


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        word_encoder.WordEncoder(tokenizer_file("byte_bpe_50k.json").read_text())


def test_knapsack_matches_brute_force():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 4, 7, 9])
    patterns = np.array(
        [counts for counts in product(range(7), repeat=4) if sizes @ counts <= 20]
    )
    for prices in rng.uniform(-0.3, 1, (30, 4)):
        counts, value = solve_knapsack(sizes, prices, 20)
        assert (
            sizes @ counts <= 20
            and value == pytest.approx(prices @ counts) == (patterns @ prices).max()
        )


def test_lp_relaxation_reaches_known_optimum():
    """Use the example from Chvátal's "Linear Programming": 452.25 rolls, or 453 in the integer solution."""
    demand = {14: 211, 31: 395, 36: 610, 45: 97}
    _, bin_counts = solve_lp_relaxation(
        np.array(list(demand)), np.array(list(demand.values())), 100
    )
    assert bin_counts.sum() == pytest.approx(452.25)
    assert sum(pattern.bins for pattern in plan_patterns(demand, 100)) == 453


@pytest.mark.parametrize("most", [2, 1000, 10**11])
def test_plan_meets_demand_exactly_with_nearly_full_bins(most):
    rng = random.Random(most)
    demand = {size: rng.randrange(1, most) for size in (*range(1, 40), 64)}
    plan = plan_patterns(demand, 64)
    packed_counts = Counter()
    for pattern in plan:
        assert sum(size * count for size, count in pattern.pieces.items()) <= 64
        packed_counts.update(
            {size: count * pattern.bins for size, count in pattern.pieces.items()}
        )
    assert packed_counts == demand
    assert (
        sum(pattern.bins for pattern in plan)
        <= 1.002 * sum(size * n for size, n in demand.items()) / 64 + 2
    )


def test_sequences_round_trip_every_document(spark, as_if_large, ids_of):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
        *["one"] * 100,
    ]
    doc_ids = [*range(len(texts) - 100), None, *[3] * 99]
    chunks = tokenize_and_chunk(
        documents(spark, texts, doc_ids), tokenizer_file(TOKENIZER_FILE), 64
    )
    assigned = stage(assign_to_sequences(with_conflicting_columns(chunks), 64))

    actual = Counter()
    for sequence in assemble_sequences(assigned, 64, pad_id=7).collect():
        tokens = np.frombuffer(sequence.ids, "<u4").tolist()
        assert tokens[sequence.n_tokens :] == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        )
        for doc_id, bounds in zip(
            sequence.doc_ids,
            pairwise([*sequence.offsets, sequence.n_tokens]),
            strict=True,
        ):
            actual[doc_id, *tokens[slice(*bounds)]] += 1
    tokenized = [
        (doc_id, [*ids_of(text), 2])
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    assert actual == Counter(
        (doc_id, *ids[i : i + 64])
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 64)
    )


def test_assignments_are_independent_of_input_partitioning(spark):
    chunks = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS start", "1 + id * id % 40 AS length"
    )
    assert sorted(assign_to_sequences(chunks, 64).collect()) == sorted(
        assign_to_sequences(chunks.repartition(5), 64).collect()
    )


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        assign_to_sequences(
            tokenize_and_chunk(documents(spark, []), tokenizer_file(TOKENIZER_FILE))
        )
    ).isEmpty()


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir, ids_of):
    tokenized = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 2], "<u4")
        for doc in stored(sample_dir, "documents")
    }
    sequence_lengths = Counter()
    covered = defaultdict(list)
    for chunk in packed_pieces(spark, sample_dir).orderBy("offset").collect():
        tokens = tokenized[chunk.doc_id]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(tokens[chunk.start :][: chunk.length]),
            len(tokens),
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        covered[chunk.doc_id] += range(chunk.start, chunk.start + chunk.length)
    assert all(
        sorted(covered[doc_id]) == list(range(len(tokens)))
        for doc_id, tokens in tokenized.items()
    )
    assert set(sequence_lengths) == set(range(len(sequence_lengths)))
    assert (
        max(sequence_lengths.values())
        <= 4096
        < sequence_lengths.total() / len(sequence_lengths) / 0.99
    )
