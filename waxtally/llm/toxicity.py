"""Score documents for toxicity with a sparse linear model trained on labelled documents.

Spark draws a bounded sample of the labelled documents, and a single task trains on it with online learning. The few
weights that remain after L1 regularisation are broadcast, so every text is scored without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from waxtally.llm.batches import limit_arrow_batches, slice_by_bytes
from waxtally.llm.expressions import empty_if_null
from waxtally.llm.ftrl import FtrlModel, FtrlConfig, fit, predict_proba
from waxtally.scratch import stage

THRESHOLD = 0.7
EXAMPLES_PER_LABEL = 8000
BYTES_PER_LABEL = 16 << 20


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
    config: FtrlConfig = FtrlConfig(),
) -> FtrlModel:
    """Train a model to predict `toxic` (0 or 1) from the full `text`, joining `labels` to `docs` on `doc_id`.

    For each label, distinct texts are sampled in hash order, up to `examples_per_label` texts and `bytes_per_label`
    bytes in total. Rows without an id or a valid label are dropped, and a text with both labels is treated as toxic.
    With no training examples, the model scores everything 0.5.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffer := list(batches):
            examples = pa.concat_batches(buffer)
            buffer.clear()
            model = fit(examples["text"], examples["toxic"].to_numpy() == 1, config)
            yield pa.RecordBatch.from_pylist(
                [model._replace(features=model.features.view(np.int64))._asdict()]
            )

    limit_arrow_batches(docs.sparkSession)
    sample = (
        _sample_training_examples(docs, labels, examples_per_label, bytes_per_label)
        .repartition(1)
        .sortWithinPartitions("text_key")
    )
    model_table = sample.mapInArrow(
        fit_partition, "features array<bigint>, weights array<double>, bias double"
    ).toArrow()
    if not len(model_table):
        return FtrlModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    features, weights, bias = (column[0] for column in model_table.columns)
    return FtrlModel(
        features.values.to_numpy().view(np.uint64),
        weights.values.to_numpy(),
        bias.as_py(),
    )


def with_toxicity(docs: DataFrame, model: FtrlModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, based only on the full `text`. Null text is scored as an empty string.

    A text of any length gets the score of its most toxic passage. Rows are scored independently, so duplicates are
    preserved and empty input yields empty output. An existing `toxicity` column is replaced; others are preserved.
    """
    return docs.withColumn("toxicity", _toxicity_score(docs, model))


def drop_toxic(
    docs: DataFrame, model: FtrlModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity is below `threshold`, unchanged."""
    return docs.where(_toxicity_score(docs, model) < threshold)


def _toxicity_score(docs: DataFrame, model: FtrlModel) -> Column:
    limit_arrow_batches(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    predict_proba(texts[chunk], FtrlModel(*model_broadcast.value))
                    for chunk in slice_by_bytes(texts)
                ]
            )
        )

    return score_texts(empty_if_null("text"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample examples per label using text hashes and lengths, so that only the selected texts are shuffled."""
    texts = docs.select("doc_id", empty_if_null("text").alias("text")).withColumn(
        "text_key", xxhash64("text")
    )
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where(col("toxic").isin(0, 1))
        .distinct()
    )
    text_sizes = texts.select("doc_id", "text_key", octet_length("text").alias("bytes"))
    by_text = (
        text_sizes.where(col("bytes") <= max_bytes)
        .join(valid_labels, "doc_id")
        .groupBy("text_key", "bytes")
    )
    deduplicated = stage(
        by_text.agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )

    non_toxic, toxic = (
        deduplicated.where(col("toxic") == label)
        .orderBy("text_key")
        .limit(max_examples)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy("text_key")
    )
    selected = (
        non_toxic.union(toxic)
        .coalesce(1)
        .withColumn("bytes", cumulative_bytes)
        .where(col("bytes") <= max_bytes)
    )
    return (
        texts.join(broadcast(selected), ["doc_id", "text_key"])
        .select("text_key", "toxic", "text")
        .distinct()
    )
