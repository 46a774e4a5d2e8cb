"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import random
import re

import pytest

from tests.comparing import explain_plan, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, stored
from waxtally.llm.pii import find_personal_data, mask_personal_data
from waxtally.llm.queries import personal_data_spans


def luhn(match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(d << (i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_linear_time_patterns_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"0125. -+()@a_😀\n",
        "255",
        "256",
        "0007",
        "1.2.",
        "a@b.c",
        "4111 1111",
        "11111111",
        "+1 555",
        " order ",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS[:-2],
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.99999999999999",
        "9 4111111111111111",
    ]
    kinds = set()
    for row in find_personal_data(documents(spark, texts)).collect():
        actual = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in REFERENCE_RULES
        ]
        assert actual == reference_spans(row.text)
        kinds.update(kind for kind, *_ in actual)
    assert kinds == set(REFERENCE_RULES)


def test_masking_depends_on_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": "pay <IBAN> NOW",
        "DE89370400440532013000.": "<IBAN>.",
        "pay GB83 WEST 1234 5698 7654 32": None,
        "Amex: 3782 822463 10005": "Amex: <SHORT_CARD>",
        "parcel 3782 822463 10005": None,
        "card for order 3782 822463 10005": None,
        "card 4111 1111 1111 1112": None,
        "4111 1111 1111 1111 12/27": "<EMBEDDED_CARD> 12/27",
        "+1 (202) 555-0143 4111111111111111": "<EMBEDDED_PHONE> <EMBEDDED_CARD>",
        "2001 2002 2003 2004 2005 2006": None,
        "078-05-1120 is my SSN": "<SSN> is my SSN",
        "part 078-05-1120": None,
        "ssn 666-05-1120": None,
        "Call (202) 555-0143 today": "Call <LOCAL_PHONE> today",
        "rows 202 555 0143": None,
        "﻿😀 a@b.example﻿ and +1 202.555.0.143 é": "﻿😀 <EMAIL>﻿ and <PHONE> é",
        "4111111111111111@10.0.0.1 10.0.0.2": "<CARD> <IP>",
    }
    masked = (
        mask_personal_data(documents(spark, list(cases))).orderBy("doc_id").collect()
    )
    assert [row.text for row in masked] == [
        after or before for before, after in cases.items()
    ]


def test_context_words_adjust_score(spark):
    result = find_personal_data(
        documents(spark, ["version 1.2.3.4", "1.2.3.4", "1.2.3.4, the Server"])
    )
    assert [
        row.spans[0].score for row in result.orderBy("doc_id").collect()
    ] == pytest.approx([0.5, 0.65, 0.95])


def test_handles_edge_case_rows_and_long_repetitive_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 300_000 + "@",
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
        "one",
    ]
    ids = [*range(len(texts) - 2), None, 3]
    masked = mask_personal_data(documents(spark, texts, ids))
    expected = [*texts[:-3], "<EMAIL>", "é <EMAIL> " * 20_000, "one"]
    assert sorted(
        collect_sorted_rows(masked.select("doc_id", "text")), key=str
    ) == sorted(zip(ids, expected, strict=True), key=str)
    assert mask_personal_data(documents(spark, [])).isEmpty()


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, sample_dir):
    result = personal_data_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", explain_plan(result))
    expected = {}
    for doc in stored(sample_dir, "documents"):
        spans = reference_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected[doc["doc_id"]] = (
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
            digest,
        )
    assert {row.doc_id: row[1:6] for row in result.collect()} == expected
