import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    split_words,
)
from waxtally.llm import token_sums
from waxtally.llm.language_model import score_documents, score_with_model, train_model
from waxtally.llm.ppm import score_ngrams
from waxtally.llm.queries import language_model_scores


def count_ngrams(text: str | None, order: int) -> Counter:
    padded = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return Counter(
        (padded[i - order : i], padded[i]) for i in range(order, len(padded))
    )


def reference_ppm(train_texts: list[str | None], order: int):
    trie = defaultdict(Counter)
    for text in train_texts:
        for (context, symbol), freq in count_ngrams(text, order).items():
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += freq

    def probability(context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            if candidates := {
                s: count
                for s, count in trie[context[backoff:]].items()
                if s not in excluded
            }:
                mass = sum(candidates.values()) + len(candidates)
                if symbol in candidates:
                    return escape_prob * candidates[symbol] / mass
                escape_prob, excluded = escape_prob * len(
                    candidates
                ) / mass, excluded | set(candidates)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        freq * math.log10(probability(*ngram))
        for ngram, freq in count_ngrams(text, order).items()
    )


def baseline(train_texts: list[str | None]):
    counts = Counter(
        token for text in train_texts for token in (*split_words(text), None)
    )
    total = counts.total()

    def compute_metrics(text: str | None) -> tuple:
        token_counts = [counts[token] for token in (*split_words(text), None)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(score),
        )

    return compute_metrics


@pytest.mark.parametrize(("order", "broadcast"), [(4, 100_000), (2, 0), (6, 40)])
def test_scores_match_reference_across_broadcast_limits(
    spark, as_if_large, monkeypatch, order, broadcast
):
    monkeypatch.setattr(token_sums, "BROADCAST_TOKENS", broadcast)
    monkeypatch.setattr(token_sums, "HELD_COUNTS", broadcast)
    rng = random.Random(order)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 80) for _ in range(30))]
    rows = [*enumerate(texts), (10, texts[10]), (None, texts[11])]
    train_texts = [text for doc_id, text in rows if doc_id and doc_id % 3]
    ppm_score = reference_ppm(train_texts, order)
    baseline_metrics = baseline(train_texts)

    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    scored = score_documents(docs, col("doc_id") % 3 != 0, order).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        assert row.score == pytest.approx(ppm_score(dict(rows)[row.doc_id]))
        assert row[1:5] == baseline_metrics(dict(rows)[row.doc_id])


def test_next_symbol_probabilities_sum_to_one(spark):
    model = train_model(documents(spark, ["abracadabra", "cadabra abba"]), order=3)
    counts = dict(model.collect())
    contexts = [int.from_bytes(context) for context in (b"abr", b"xab", b"xxa", b"xxx")]
    ngrams = {
        context * 256 + symbol for context in contexts for symbol in range(256)
    } | set(counts)
    df = spark.createDataFrame(
        [(ngram, 1, counts.get(ngram, 0)) for ngram in ngrams],
        ["token", "uses", "count"],
    )
    scored = score_ngrams(df, 3).collect()
    for context in contexts:
        assert sum(
            10**row.score for row in scored if row.token // 256 == context
        ) == pytest.approx(1)


def test_pretrained_model_distinguishes_prose_from_noise(spark):
    rng = random.Random(0)
    train_texts = [generate_text(rng, 300) for _ in range(20)]
    texts = [generate_text(rng, 200), "".join(rng.choices("abcdefghijklmnop ", k=800))]
    model = train_model(documents(spark, train_texts))
    fluent, noise = (
        score_with_model(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert fluent.score == pytest.approx(reference_ppm(train_texts, 4)(texts[0]))
    assert 2 * fluent.bits_per_byte < noise.bits_per_byte


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), lit(True)).isEmpty()
    (row,) = score_documents(documents(spark, ["ab c"]), lit(False)).collect()
    assert row[1:5] == (3, 0, 0, 0) and row.bits_per_byte == pytest.approx(8)


def test_query_excludes_held_out_documents_from_training(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(sample_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    baseline_metrics = baseline(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    scored = {
        row.doc_id: row[1:6]
        for row in language_model_scores(spark, sample_dir).collect()
    }
    assert scored == {
        doc_id: (doc_id in held_out_ids, *baseline_metrics(text))
        for doc_id, text in texts.items()
    }
