import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import sort_rows, explain_plan, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, stored
from waxtally.llm import repeats
from waxtally.llm.batches import Ragged
from waxtally.llm.queries import repeated_passage_removal
from waxtally.llm.repeats import find_repeats, remove_repeats
from waxtally.llm.suffix_array import build_suffix_array, maximal_intervals


def reference_remove_repeats(texts: list[str | None], min_bytes: int) -> list[tuple]:
    """Return the byte length, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_bytes]
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                mask[start : start + min_bytes] = b"x" * min_bytes
        remaining = bytes(
            byte
            for byte, is_repeated in zip(data, mask, strict=True)
            if not is_repeated
        )
        results.append(
            (len(data), [match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


def assert_matches_reference(
    spark, texts: list, min_bytes: int, ids: list | None = None
) -> None:
    rows = remove_repeats(documents(spark, texts, ids), min_bytes).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    expected = zip(
        ids or range(len(texts)),
        reference_remove_repeats(texts, min_bytes),
        strict=True,
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *result) for doc_id, result in expected
    )


@pytest.mark.parametrize("seed", range(30))
def test_interval_scan_finds_exactly_the_maximal_repeats(seed):
    rng = random.Random(seed)
    min_length = 1 + seed % 4
    strings = list(
        {
            bytes(rng.choices(b"\x00a\xff", k=rng.randrange(min_length, 25))): None
            for _ in range(6)
        }
    )
    has_duplicate = [rng.random() < 0.3 for _ in strings]

    occurrences = defaultdict(set)
    left = defaultdict(set)
    right = defaultdict(set)
    for i, data in enumerate(strings):
        for copy in range(1 + has_duplicate[i]):
            for start in range(len(data)):
                for end in range(start + min_length, len(data) + 1):
                    occurrences[data[start:end]].add((i, start))
                    left[data[start:end]].add(data[start - 1] if start else (i, copy))
                    right[data[start:end]].add(
                        data[end] if end < len(data) else (i, copy)
                    )
    expected = [
        (substring, sorted(positions))
        for substring, positions in occurrences.items()
        if len(left[substring]) > 1 and len(right[substring]) > 1
    ]

    ragged = Ragged(
        np.frombuffer(b"".join(strings), np.uint8), np.array(list(map(len, strings)))
    )
    suffixes = build_suffix_array(ragged, np.array(has_duplicate), min_length)
    actual = []
    for length, first, count in maximal_intervals(suffixes, min_length):
        positions = sorted(
            {
                (suffixes.string[i], suffixes.offset[i])
                for i in range(first, first + count)
            }
        )
        actual.append((strings[positions[0][0]][positions[0][1] :][:length], positions))
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("size", [1, 7, 12])
def test_random_small_alphabet_texts_match_reference(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "STRETCH_BYTES", 100)
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab\x00é", k=rng.randrange(400))) for _ in range(150)]
    assert_matches_reference(spark, texts, size)


def test_handles_threshold_lengths_overlaps_and_edge_case_rows(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 200).replace("ö", "o")
    repeated = generate_text(rng, 60)
    duplicate_text = generate_text(rng, 60)
    texts = [
        f"1{passage[:199]}1",
        f"2{passage[:199]}2",
        f"3{passage[300:500]}3",
        f"4{passage[300:500]}",
    ]
    # The first two texts would only repeat the third if a match could cross a document boundary.
    texts += [passage[600:750], passage[750:900], passage[600:900]]
    texts += [
        "y" * 200,
        "z" * 201,
        "ab" * 101,
        f"{repeated}|{generate_text(rng, 9000)}/{repeated}",
        *EDGE_CASE_TEXTS,
    ]
    edge_case_rows = [
        (90, duplicate_text),
        (90, duplicate_text),
        (90, generate_text(rng, 60)),
        (None, f"{repeated}!"),
        (None, generate_text(rng, 60)),
    ]
    extra_ids, extra_texts = zip(*edge_case_rows, strict=True)
    assert_matches_reference(
        spark, [*texts, *extra_texts], 200, [*range(len(texts)), *extra_ids]
    )
    assert remove_repeats(documents(spark, [])).collect() == []


def test_skewed_anchors_miss_no_repeats(spark, either_plan, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 0)
    rng = random.Random(5)
    line = generate_text(rng, 30)[:150]
    passage = generate_text(rng, 60)
    duplicate_text = generate_text(rng, 100)
    texts = [
        f"{generate_text(rng, 40)} {shared} {generate_text(rng, 40)}"
        for shared in [line, passage] * 40
    ] + [duplicate_text] * 40
    # Two documents share the common line plus just enough adjacent bytes to reach the minimum repeat length.
    texts += [f"{delimiter}{line}{'#' * 49}?{delimiter}" for delimiter in "()"]
    assert_matches_reference(spark, texts, 200)


def test_find_repeats_returns_all_occurrences(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 120)
    texts = [
        f"{generate_text(rng, 50)} {passage[rng.randrange(200) :][:400]} {generate_text(rng, 9)}"
        for _ in range(12)
    ]
    encoded = [text.encode() for text in texts]
    groups = defaultdict(list)
    for row in find_repeats(documents(spark, texts)).collect():
        groups[row.repeat_id, encoded[row.doc_id][row.start :][: row.length]].append(
            (row.doc_id, row.start)
        )

    assert max(map(len, groups.values())) == 12 and len(groups) == len(
        dict(groups.keys())
    )
    for (_, substring), occurrences in groups.items():
        assert len(substring) >= 200 and len(occurrences) > 1
        assert sorted(occurrences) == [
            (i, data.index(substring))
            for i, data in enumerate(encoded)
            if substring in data
        ]


def test_whole_characters_option_respects_utf8_boundaries(spark):
    # In UTF-8, "é" shares its last byte with "©" and its first byte with "è".
    result = remove_repeats(
        documents(spark, ["1éabcdé2", "3©abcdè4"]), min_bytes=6, whole_characters=True
    )
    assert collect_sorted_rows(result.selectExpr("string(kept)")) == [
        ("1éé2",),
        ("3©è4",),
    ]


def test_query_matches_reference_and_shuffles_texts_once(
    spark, as_if_large, sample_dir
):
    docs = stored(sample_dir, "documents")
    reference = reference_remove_repeats([doc["text"] for doc in docs], 200)
    expected = [
        (
            doc["doc_id"],
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (n_bytes, spans, remaining) in zip(docs, reference, strict=True)
    ]
    result = repeated_passage_removal(spark, sample_dir)
    assert collect_sorted_rows(result) == sort_rows(expected)
    assert re.search(r"ReusedExchange \[node#\d+, data#", explain_plan(result))
