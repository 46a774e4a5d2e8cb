import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, repeat, when, xxhash64

from tests.comparing import explain_plan, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from waxtally.llm.mixing import TemperatureWeights, mix, rake
from waxtally.llm.queries import calibrated_mixture
from waxtally.llm.side_tables import SideTable
from waxtally.llm.topics import with_topics


def compute_shares(rows: list, column: str, weight_column: str) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * row[weight_column]
    return {value: total / totals.total() for value, total in totals.items()}


def test_raking_matches_both_marginals_and_preserves_odds_ratio(spark, either_plan):
    """The table 20, 10, 10, 20 is the only one with all marginals equal to 30 and the input's odds ratio of 4."""
    cells = [("a", "x", 400), ("a", "y", 100), ("b", "x", 50), ("b", "y", 50)]
    table = SideTable.of(spark.createDataFrame(cells, ["source", "lang", "tokens"]))
    raked = rake(
        table,
        {"source": {"a": 1, "b": 1}, "lang": TemperatureWeights(0)},
        token_share=0.1,
    )
    assert [row[2] * row[3] for row in collect_sorted_rows(raked)] == pytest.approx(
        [20, 10, 10, 20], rel=1e-3
    )


def run_raking(
    spark,
    tokens: np.ndarray,
    weights: list[list[float]],
    token_share: float | None = None,
) -> list:
    cells = spark.createDataFrame(
        [(*map(str, index), int(n)) for index, n in np.ndenumerate(tokens) if n]
    )
    cells = cells.withColumnRenamed(cells.columns[-1], "tokens")
    targets = {
        name: dict(enumerate(axis_weights))
        for name, axis_weights in zip(cells.columns, weights, strict=False)
    }
    return collect_sorted_rows(rake(SideTable.of(cells), targets, token_share))


def test_sampling_rates_match_reference_raking(spark, monkeypatch):
    monkeypatch.setattr("waxtally.llm.mixing.TOLERANCE", 1e-6)
    tokens = np.random.default_rng(1).integers(1, 900, (4, 3, 2))
    weights = [[4, 3, 2, 3], [1, 1, 1], [3, 2]]
    rates = np.ones(tokens.shape)
    for axis in [0, 1, 2] * 500:
        marginal = (tokens * np.minimum(rates, 1)).sum(
            axis=tuple({0, 1, 2} - {axis}), keepdims=True
        )
        rates *= (
            0.6
            * tokens.sum()
            * np.reshape(weights[axis], marginal.shape)
            / sum(weights[axis])
            / marginal
        )
    actual = [row[4] for row in run_raking(spark, tokens, weights, 0.6)]
    assert rates.max() > 1 and actual == pytest.approx(
        np.minimum(rates, 1).flatten(), abs=1e-5
    )


def test_default_token_budget_is_largest_that_meets_targets(spark):
    """Each marginal alone allows 400 tokens, but at least 40% must come from the first cell, so the maximum is 260."""
    rows = run_raking(spark, np.array([[104, 176], [176, 900]]), [[7, 3], [7, 3]])
    assert (
        235 < sum(row[2] * row[3] for row in rows) < 260
        and max(abs(x) for row in rows for x in row[4:]) < 1e-3
    )
    assert [
        row[3]
        for row in run_raking(spark, np.array([[30, 10], [10, 30]]), [[1, 1], [1, 1]])
    ] == [1] * 4


def test_conflicting_targets_report_residuals_and_log_warning(spark, caplog):
    rows = run_raking(spark, np.array([[50, 0], [0, 50]]), [[9, 1], [1, 1]])
    assert [x for row in rows for x in row[3:]] == pytest.approx(
        [5 / 9, -0.4, 0, 5 / 9, 0.4, 0], abs=1e-6
    )
    assert "misses its targets by 80.0%" in caplog.text


def test_rows_with_null_ids_are_sampled_independently(spark):
    docs = documents(spark, [f"text {i}" for i in range(1000)], [None] * 1000)
    assert (
        450
        < mix(docs, {"topic": TemperatureWeights(1)}, 0.5).where("sampled").count()
        < 550
    )


def test_precomputed_token_counts_override_word_counts(spark):
    sizes = [("long", 100)] * 4 + [
        ("short", 97),
        ("short", None),
        ("short", 0),
        ("short", -5),
    ]
    rows = [(i, "the same words", *size) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, n_tokens int"
    )
    mixed = (
        mix(docs, {"source": TemperatureWeights(0)}, counted_in="n_tokens")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in mixed] == [100] * 4 + [97, 1, 1, 1]
    assert [row.probability for row in mixed] == pytest.approx([0.25] * 4 + [1] * 4)


def test_recovers_synthetic_topics_regardless_of_length_and_case(spark):
    rng = random.Random(2)
    terms = [
        ["".join(rng.choices("abcdefgh", k=7)) for _ in range(30)] for _ in range(8)
    ]
    true_topics = [i % 11 % 8 for i in range(660)]
    keywords = [
        rng.choices(terms[topic], k=rng.randrange(20, 200)) for topic in true_topics
    ]
    texts = [
        " ".join([generate_text(rng, 4 * len(words)), *words]) for words in keywords
    ]
    docs = documents(spark, [*texts, *map(str.upper, texts[:50])]).withColumn(
        "lang", lit("xx")
    )
    predicted = [row.topic for row in with_topics(docs).orderBy("doc_id").collect()]
    pairs = Counter(zip(true_topics, predicted, strict=False)).most_common(8)
    assert (
        predicted[660:] == predicted[:50]
        and len({topic for (_, topic), _ in pairs}) == 8
    )
    assert sum(count for _, count in pairs) > 0.95 * 660


def test_sample_meets_targets_on_three_columns_despite_source_skew(spark):
    def choose_by_hash(salt: int, *values: str):
        return lit(list(values))[pmod(xxhash64("doc_id", lit(salt)), lit(len(values)))]

    docs = (
        spark.range(60_000)
        .toDF("doc_id")
        .withColumn("source", choose_by_hash(1, *"aaaabbcd"))
    )
    lang = when(
        col("source") == "a", choose_by_hash(2, "en", "en", "en", "fr")
    ).otherwise(choose_by_hash(2, "en", "fr"))
    text = repeat(lit("w "), (col("doc_id") % 9).cast("int"))
    docs = docs.withColumns(
        {"lang": lang, "topic": choose_by_hash(3, "law", "law", "art"), "text": text}
    )
    targets = {
        "source": {"a": 0.4, "b": 0.4, "c": 0.2, "d": 0},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {"law": 0.6, "art": 0.4},
    }
    requested_targets = targets | {"source": {"a": 2, "b": 2, "c": 1, "absent": 9}}
    mixed = mix(with_conflicting_columns(docs), requested_targets, token_share=0.3)
    rows = mixed.select(*targets, "n_tokens", "probability", "sampled").collect()
    for column, expected in targets.items():
        assert compute_shares(rows, column, "probability") == pytest.approx(
            expected, abs=1e-3
        )
        assert compute_shares(rows, column, "sampled") == pytest.approx(
            expected, abs=0.015
        )
    assert sum(row.n_tokens * row.sampled for row in rows) == pytest.approx(
        0.3 * 5 * 60_000, rel=0.03
    )


def test_handles_edge_case_rows_and_undersized_source(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1], "no id"]
    docs = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 8, None])
    docs = docs.withColumns(
        dict.fromkeys(["source", "lang"], when(col("doc_id") == 8, "long"))
    )
    mixed = mix(
        with_topics(docs), {"source": TemperatureWeights(0)}, token_share=0.5
    ).collect()
    assert len(mixed) == len(texts) and all(
        0 <= row.topic < 8 and row["odd.name"] == "clash" for row in mixed
    )
    assert all(
        row.probability == 1 and row.sampled for row in mixed if row.source is None
    )
    first, duplicate = (row for row in mixed if row.source)
    assert first == duplicate and first.probability == pytest.approx(0.25, abs=0.001)
    assert mix(with_topics(docs.limit(0))).isEmpty()


def test_query_applies_temperature_weights_without_python_udfs(spark, sample_dir):
    result = calibrated_mixture(spark, sample_dir)
    assert not re.search("Python|Arrow", explain_plan(result))
    rows = result.withColumn("natural", lit(1)).collect()
    for column, exponent in (("source", 0.5), ("lang", 0.7), ("topic", 0.5)):
        weights = Counter(
            {
                value: share**exponent
                for value, share in compute_shares(rows, column, "natural").items()
            }
        )
        expected = {
            value: weight / weights.total() for value, weight in weights.items()
        }
        assert compute_shares(rows, column, "probability") == pytest.approx(
            expected, abs=1e-3
        )


def test_query_matches_mixing_full_rows(spark, tmp_path):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 60) for _ in range(200))]
    docs = documents(spark, texts, [i if i % 3 else None for i in range(len(texts))])
    docs = docs.withColumns({"lang": lit("xx"), "source": lit("web")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = calibrated_mixture(spark, str(tmp_path))
    columns = "doc_id", "topic", "n_tokens", "probability", "sampled"
    assert Counter(result.select(*columns).collect()) == Counter(
        mix(with_topics(docs)).select(*columns).collect()
    )
