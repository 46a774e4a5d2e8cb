"""Score documents with a byte-level PPM language model of the corpus and a unigram word baseline."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10

from waxtally.llm.batches import Ragged, split_words
from waxtally.llm.ppm import ORDER, score_ngrams, ngram_tokenizer
from waxtally.llm.token_sums import (
    TokenWeights,
    Tokenizer,
    count_tokens,
    sum_token_weights,
)
from waxtally.scratch import stage, stage_with_metrics
from waxtally.session import run_concurrently


def train_model(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Train on every full text and return a storable model: the context trie's leaves as `token` and `count`."""
    return count_tokens(docs, ngram_tokenizer(order), lit(True)).select(
        "token", "count"
    )


def score_with_model(
    docs: DataFrame, model: DataFrame, order: int = ORDER
) -> DataFrame:
    """Score documents with a model from `train_model`, which must have been trained with the same `order`.

    Returns `doc_id`, `score` and `bits_per_byte`, as defined in `score_documents`.
    """
    doc_ngrams_df = count_tokens(docs, ngram_tokenizer(order), lit(False))
    ngrams_df = doc_ngrams_df.unionByName(
        model.select("token", lit(0).alias("uses"), "count")
    )
    merged_df = ngrams_df.groupBy("token").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )
    return sum_token_weights(docs, _build_ngram_score_table(merged_df, order)).select(
        "doc_id", "score", _bits_per_byte()
    )


def score_documents(
    docs: DataFrame, is_training: Column, order: int = ORDER
) -> DataFrame:
    """Train on the rows matching `is_training`, then score every row's full `text` after ASCII lowercasing.

    `score` is the log10 probability of the text's bytes and end-of-text marker under PPM, and `bits_per_byte` is the
    average code length per symbol. The baseline's tokens are the words plus one end-of-text token. `n_tokens` counts
    them, `n_known` counts those seen in training, and `train_tokens` is the training set's token count. `base_score`
    is their log10 probability with add-one smoothing.

    Null text is treated as empty, so only its end marker is scored. With no training rows, all 256 symbols are equally
    likely. Each input row produces one output row, even if its `doc_id` is null or duplicated, and duplicate rows each
    count in training. Other columns are ignored, and empty input returns no rows.
    """
    ngram_scores, (word_scores, train_stats), num_train_docs = run_concurrently(
        docs.sparkSession,
        lambda: _build_ngram_score_table(
            count_tokens(docs, ngram_tokenizer(order), is_training), order
        ),
        lambda: _build_word_score_table(docs, is_training),
        docs.where(is_training).count,
    )
    train_tokens = (train_stats["words"] or 0) + num_train_docs
    vocab_size = train_stats["kinds"] + bool(num_train_docs)
    n_tokens = col("words") + 1
    base_score = (
        col("log_counts")
        + math.log10(num_train_docs + 1)
        - n_tokens * math.log10(train_tokens + vocab_size + 1)
    )
    return sum_token_weights(docs, ngram_scores, word_scores).select(
        "doc_id",
        n_tokens.cast("bigint").alias("n_tokens"),
        (col("known") + int(num_train_docs > 0)).cast("bigint").alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        _bits_per_byte(),
    )


def _bits_per_byte() -> Column:
    return (-col("score") * math.log2(10) / col("symbols")).alias("bits_per_byte")


def _build_ngram_score_table(ngrams_df: DataFrame, order: int) -> TokenWeights:
    scored_df = stage(score_ngrams(stage(ngrams_df), order).where(col("uses") > 0))
    return TokenWeights(
        ngram_tokenizer(order),
        scored_df.withColumn("symbols", lit(1.0)),
        ("score", "symbols"),
    )


def _build_word_score_table(
    docs: DataFrame, is_training: Column
) -> tuple[TokenWeights, dict]:
    """Return the baseline's per-word weights, plus the training word count (`words`) and vocabulary size (`kinds`)."""
    tokenizer = Tokenizer(_split_lowercase_words, "string")
    count = col("count")
    counts_df = count_tokens(docs, tokenizer, is_training)
    counts_df, train_stats = stage_with_metrics(
        counts_df, words=F.sum(count), kinds=count_if(count > 0)
    )
    weight_cols = {
        "words": lit(1.0),
        "known": (count > 0).cast("double"),
        "log_counts": log10(count + 1),
    }
    return (
        TokenWeights(tokenizer, counts_df.withColumns(weight_cols), tuple(weight_cols)),
        train_stats,
    )


def _split_lowercase_words(texts: pa.Array) -> Ragged:
    return split_words(pc.ascii_lower(texts))
