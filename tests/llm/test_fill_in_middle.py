import hashlib
import random
import re

import pytest

from tests.comparing import assert_matches_spec, explain_plan
from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from waxtally.llm.fill_in_middle import (
    CODE_POINTS,
    LINES,
    WORDS,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from waxtally.llm.queries import infilling_examples

SPLITTERS = {
    CODE_POINTS: list,
    WORDS: re.compile(r"\s*\S+\s*|\s+", re.ASCII).findall,
    LINES: re.compile(r"[^\n]*\n|[^\n]+").findall,
}
# Sentinel fragments, regex replacement metacharacters, assorted line breaks and non-BMP characters.
EDGE_CASE_FRAGMENTS = [
    "<",
    "P",
    "S",
    "M",
    ">",
    "$1",
    "\\",
    "\n",
    "\r\n",
    " ",
    "\x85",
    "😀",
    "é",
    " ",
    "\x00",
]


def reference_fill_in_middle(
    doc_id: int | None, text: str, config: InfillingConfig
) -> tuple:
    units = SPLITTERS[config.unit](text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or any(token in text for token in config.sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    p, m, s = map(
        str.__add__,
        config.sentinels,
        map("".join, (units[:start], units[start:end], units[end:])),
    )
    form, output = (
        ("spm", s + p + m)
        if draws[3] % 100 < config.suffix_first_percent
        else ("psm", p + s + m)
    )
    return len(units), form, start, end - start, output


@pytest.mark.parametrize(
    "rules",
    [
        InfillingConfig(),
        InfillingConfig(WORDS, 100, 50, seed=7),
        InfillingConfig(LINES, sentinels=("1$p|", "[\\m]", "😀 s")),
    ],
    ids=["code points", "words", "lines"],
)
def test_examples_match_reference_and_round_trip(spark, rules):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size))
        for size in [1, 2, 3, 8, 63, 64, 65, 128, 900] * 40
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "holds <M> already",
        "a 😀\n" * 300_000,
        "again",
        "again",
        "no id",
    ]
    ids = [*range(-5, len(texts) - 8), 2**63 - 1, 2**63 - 1, None]
    rows = (
        fill_in_middle(documents(spark, texts, ids), rules)
        .withColumn("restored", restore_text(rules))
        .collect()
    )

    assert len(rows) == len(texts) and {row.form for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    for row in rows:
        actual = row.n_units, row.form, row.prefix_units, row.middle_units, row.output
        assert actual == reference_fill_in_middle(row.doc_id, row.text or "", rules)
        assert row.restored == (row.text or "") and row["odd.name"] == "clash"


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("<P>", "", "<S>"), ("<P>", "|m|", "<S>")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinel"):
        InfillingConfig(sentinels=sentinels)


def test_query_matches_sql_spec_without_python_udfs_or_shuffle(spark, sample_dir):
    examples_df = infilling_examples(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", explain_plan(examples_df))
    assert_matches_spec(examples_df, sample_dir, "infilling_examples")
