"""The insults in these tests are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_conflicting_columns,
)
from waxtally.llm.batches import Ragged, unique_per_row
from waxtally.llm.corpus import in_fold, read_table
from waxtally.llm.ftrl import (
    STRIDE,
    FtrlModel,
    FtrlConfig,
    extract_features,
    fit,
    fit_ftrl,
    predict_proba,
)
from waxtally.llm.queries import toxicity_scores
from waxtally.llm.toxicity import drop_toxic, train_classifier, with_toxicity


def make_labelled_texts(count: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Generate texts and labels. Toxic texts contain a toxic unigram or skip-gram; clean texts reverse the skip-gram."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        filler = f"w{rng.getrandbits(20)}"
        phrase = (
            "Grubnik!",
            f"utter {filler} turnip",
            *[f"turnip {filler} utter"] * 3,
        )[i % 5]
        texts.append(
            f"{generate_text(rng, rng.randrange(100))} {phrase} {generate_text(rng, 20)}"
        )
    return texts, np.arange(count) % 5 < 2


def test_single_ftrl_step_matches_manual_calculation():
    """With zero weights, the gradient is -0.5 for feature value 1 and -2 for value 4. L1 keeps the first weight at 0."""
    config = FtrlConfig(
        alpha=0.5, beta=1, l1=1, l2=0.25, dropout=0, epochs=1, least_steps=0
    )
    example = Ragged(np.array([0, 1, 3]), np.array([3]))
    weights = fit_ftrl([example], np.array([1.0, 4, 1, 1]), np.array([True]), config)
    assert weights == pytest.approx(
        [0, (2 - 1) / (3 / 0.5 + 0.25), 0, 0.5 / (1.5 / 0.5 + 0.25)]
    )


def test_ftrl_matches_reference_implementation():
    rng = random.Random(8)
    config = FtrlConfig(l1=0.5, dropout=0, epochs=6, least_steps=0)
    bias_index = 30
    values = [rng.uniform(0, 3) for _ in range(bias_index)] + [1]
    labels = [rng.random() < 0.4 for _ in range(50)]
    texts = [
        [
            [*rng.sample(range(bias_index), 9), bias_index]
            for _ in range(rng.randrange(1, 4))
        ]
        for _ in labels
    ]
    z, n = [0.0] * len(values), [0.0] * len(values)

    def get_weight(i: int) -> float:
        thresholded = max(abs(z[i]) - config.l1 * (i != bias_index), 0)
        return -math.copysign(thresholded, z[i]) / (
            (config.beta + n[i] ** 0.5) / config.alpha + config.l2
        )

    def score_window(window: list[int]) -> tuple[float, float]:
        return sum(get_weight(i) * values[i] for i in window), sum(
            values[i] ** 2 for i in window
        )

    shuffle_rng = np.random.default_rng(0)
    for example_index in np.concatenate(
        [shuffle_rng.permutation(len(texts)) for _ in range(config.epochs)]
    ):
        top_window = max(texts[example_index], key=score_window)
        error = 1 / (1 + math.exp(-score_window(top_window)[0])) - labels[example_index]
        for i in top_window:
            gradient = error * values[i]
            z[i] += gradient - (
                (n[i] + gradient**2) ** 0.5 - n[i] ** 0.5
            ) / config.alpha * get_weight(i)
            n[i] += gradient**2

    examples = [
        Ragged(np.concatenate(windows), np.full(len(windows), 10)) for windows in texts
    ]
    fitted_weights = fit_ftrl(examples, np.array(values), np.array(labels), config)
    assert fitted_weights == pytest.approx(
        list(map(get_weight, range(len(values)))), abs=1e-9
    )


def test_weights_sum_only_for_nearby_words_at_any_offset():
    model = FtrlModel(
        np.unique(extract_features(pa.array(["a", "b"])).values), np.ones(2), -1.0
    )
    cases = [
        (offset, gap)
        for offset in range(0, 3 * STRIDE, 37)
        for gap in (0, STRIDE - 1, 2 * STRIDE)
    ]
    scores = predict_proba(
        pa.array([f"{'x ' * offset}a {'x ' * gap}b" for offset, gap in cases]), model
    )
    assert (
        list(scores > 0.5) == [gap < STRIDE for _, gap in cases] and scores.min() == 0.5
    )


def test_extracts_unigrams_bigrams_and_skip_grams_per_text():
    features = unique_per_row(
        extract_features(pa.array(["a b c d", "", "“A”, b-c D!", "a a"]))
    )
    plain, _, punctuated, _ = features.lists().to_pylist()
    assert list(features.sizes) == [4 + 3 + 2 + 1, 0, 10, 2] and plain == punctuated


def test_model_is_sparse_and_accurate_on_held_out_texts():
    (texts, labels), (test_texts, test_labels) = make_labelled_texts(
        500, 1
    ), make_labelled_texts(500, 2)
    model = fit(pa.array(texts), labels, FtrlConfig())
    assert (
        (predict_proba(pa.array(test_texts), model) >= 0.7) == test_labels
    ).mean() > 0.99
    assert len(model.weights) < 0.1 * len(
        fit(pa.array(texts), labels, FtrlConfig(l1=0)).weights
    )


def test_handles_edge_case_rows_and_labels_and_detects_trailing_insult(spark):
    texts, labels = make_labelled_texts(300, 3)
    label_rows = [
        *enumerate(map(int, labels)),
        (0, 1),
        (0, 0),
        (None, 1),
        (2, None),
        (3, 5),
        (999, 1),
        (300, 0),
    ]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    )
    model = train_classifier(
        documents(spark, [*texts, None]),
        labels_df,
        examples_per_label=100,
        bytes_per_label=30_000,
    )

    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, "one", f"{EDGE_CASE_TEXTS[-1]} grubnik"],
        [*range(len(EDGE_CASE_TEXTS)), 3, None],
    )
    scores = [
        row.toxicity
        for row in with_toxicity(docs_df, model).orderBy("doc_id").collect()
    ]
    assert 1 >= scores[0] >= 0.7 > max(scores[1:]) and scores[1] == scores[2] >= 0
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == len(EDGE_CASE_TEXTS) + 1
    )
    assert with_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("known", [[], [(0, 0)]])
def test_drops_no_rows_without_toxic_training_examples(spark, known):
    docs_df = documents(spark, ["one", None])
    model = train_classifier(
        docs_df, spark.createDataFrame(known, "doc_id bigint, toxic int")
    )
    assert drop_toxic(docs_df, model).count() == 2


def test_query_recall_and_precision_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    true_labels = {
        label["doc_id"]: label["toxic"] for label in stored(data_dir, "labels")
    }
    held_out = [
        row
        for row in toxicity_scores(spark, data_dir).where("held_out").collect()
        if row.doc_id in true_labels
    ]
    true_positives = sum(row.predicted and true_labels[row.doc_id] for row in held_out)
    assert true_positives > 0.85 * sum(true_labels[row.doc_id] for row in held_out)
    assert true_positives > 0.95 * sum(row.predicted for row in held_out)


def test_concatenated_clean_documents_are_flagged_only_with_toxic_suffix(
    spark, sample_dir
):
    docs_df, labels_df = (
        read_table(spark, sample_dir.replace("sf0.01", "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_classifier(docs_df, labels_df.where(~in_fold(1, 3)))
    held_out = (
        with_toxicity(docs_df.join(labels_df.where(in_fold(1, 3)), "doc_id"), model)
        .orderBy("doc_id")
        .collect()
    )
    clean, toxic = (
        [row.text for row in held_out if row.toxic == (row.toxicity >= 0.7) == label]
        for label in (0, 1)
    )
    long_texts = [
        "\n".join(clean[start : start + 100]) for start in range(0, len(clean), 100)
    ]
    assert (
        len(long_texts) > 10 and predict_proba(pa.array(long_texts), model).max() < 0.7
    )
    assert (
        predict_proba(pa.array(map("{}\n{}".format, long_texts, toxic)), model).min()
        >= 0.7
    )
