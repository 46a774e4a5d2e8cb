"""Pipeline that filters, deduplicates, masks, mixes and packs raw documents into training sequences.

Each stage consumes the full output of the previous one. All stages except the last return only the document columns.
Every stage processes texts of any length without truncation, treats null text as empty, and returns an empty table
for empty input. Rows with a null id are processed normally but are never considered duplicates. Identical rows are
treated identically by every stage, and the second stage deduplicates them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from waxtally.llm.corpus import read_table
from waxtally.llm.mixing import mix
from waxtally.llm.near_duplicates import drop_near_duplicates
from waxtally.llm.pii import mask_personal_data
from waxtally.llm.queries import packing_manifest, training_sequences
from waxtally.llm.topics import with_topics
from waxtally.llm.toxicity import drop_toxic, train_classifier
from waxtally.scratch import new_scratch_path, stage, temporary_stages

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Without labels, keep all rows."""
    model = train_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping each group's lowest id and all null or blank texts."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80).select(
        *DOCUMENT_COLUMNS
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII with placeholder tags and recompute `n_chars` for modified texts. No rows are dropped."""
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return (
        mask_personal_data(docs)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_share: float | None = None
) -> DataFrame:
    """Sample documents to flatten the source, language and topic distribution. Null is a separate category.

    `token_share` is the fraction of tokens kept. It defaults to the most the target mix allows (all, if already met).
    """
    return (
        mix(with_topics(docs), token_share=token_share)
        .where("sampled")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest for 4,096-token sequences. A null or empty text contributes only its end token."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, token_share: float | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. `token_share` is the token budget for `mix_sources`.

    Each stage is materialized in shared storage. Only the final output is kept, as earlier ones hold unmasked PII.
    """
    manifest_path, (_, last_stage) = new_scratch_path(spark, "manifest"), STAGES[-1]
    with temporary_stages(spark):
        last_stage(
            spark, _select_documents(spark, sf_dir, token_share), sf_dir
        ).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def write_training_data(
    spark: SparkSession, sf_dir: str, out_dir: str, token_share: float | None = None
) -> None:
    """Write what `run` describes: the chosen, masked texts as `documents.parquet` and their ids as `sequences.parquet`.

    Neither may exist yet. The results of the stages on the way are removed at the end.
    """
    with temporary_stages(spark):
        docs = _select_documents(spark, sf_dir, token_share)
        docs.write.parquet(f"{out_dir}/documents.parquet")
        training_sequences(docs).write.parquet(f"{out_dir}/sequences.parquet")


def _select_documents(
    spark: SparkSession, sf_dir: str, token_share: float | None
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    overrides = {mix_sources: partial(mix_sources, token_share=token_share)}
    for _, transform in STAGES[:-1]:
        docs = stage(overrides.get(transform, transform)(spark, docs, sf_dir))
    return docs
