"""Queries that run each corpus operator, with production settings, on its full input table in a data directory."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from waxtally.llm import toxicity
from waxtally.llm.corpus import in_fold, read_table, tokenizer_file
from waxtally.llm.expressions import empty_if_null
from waxtally.llm.fill_in_middle import fill_in_middle, restore_text
from waxtally.llm.language_model import score_documents
from waxtally.llm.mixing import TARGETS, mix, text_if_missing_id, count_word_tokens
from waxtally.llm.near_duplicates import near_duplicate_groups
from waxtally.llm.nearest_neighbours import build_index, search_index
from waxtally.llm.packing import (
    SEQUENCE_LENGTH,
    assemble_sequences,
    tokenize_and_chunk,
    assign_to_sequences,
)
from waxtally.llm.pii import CONTEXT_FREE_RECOGNISERS, find_personal_data
from waxtally.llm.repeats import remove_repeats
from waxtally.llm.site_templates import extract_main_text
from waxtally.llm.token_counts import with_token_counts
from waxtally.llm.topics import with_topics
from waxtally.llm.vector_codes import compress_vectors
from waxtally.operators.joins import lookup_join
from waxtally.scratch import stage

PACKING_TOKENIZER_FILE = "word_bpe_49k.json"


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII `spans`, formatted as `kind:start:end`.

    The context-free kinds (email, ip, card, phone) are also counted, and their spans are hashed into `base_sha256`.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    context_free_kinds = [recogniser.kind for recogniser in CONTEXT_FREE_RECOGNISERS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in context_free_kinds
        ),
        sha2(format_spans(filter_spans(*context_free_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PPM and baseline scores, with one of seven folds (`held_out`) excluded from training."""
    held_out = in_fold(2, 7)
    scores_df = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's UTF-8 byte count and token count, and whether it exceeds the sequence length."""
    model_path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return with_token_counts(
        read_table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        octet_length(empty_if_null("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing manifest for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token ids."""
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer_file(PACKING_TOKENIZER_FILE, tokenizer_dir)
    )
    return assign_to_sequences(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def training_sequences(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequences described by `packing_manifest`, including their token ids."""
    return assemble_sequences(
        assign_to_sequences(
            tokenize_and_chunk(
                docs_df, tokenizer_file(PACKING_TOKENIZER_FILE, tokenizer_dir)
            )
        )
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with site boilerplate removed, and its length in code points."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def calibrated_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's inclusion probability and `sampled` flag for the largest sample with flattened shares.

    The residuals measure how far the shares of its source, language and topic deviate from their targets.
    """
    # Count tokens in the same pass as the topic terms, so the texts are scanned only once.
    required_cols = (
        "doc_id",
        "source",
        "lang",
        count_word_tokens().alias("n_tokens"),
        text_if_missing_id().alias("text"),
    )
    mixture_df = mix(
        with_topics(read_table(spark, data_dir, "documents"), keep=required_cols),
        counted_in="n_tokens",
    )
    residual_cols = (
        col("residuals")[name].alias(f"{name}_residual") for name in TARGETS
    )
    return mixture_df.select(
        "doc_id", *TARGETS, "n_tokens", "probability", "sampled", *residual_cols
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% Jaccard threshold on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score` and prediction, training without the labels of the `held_out` third."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = toxicity.train_classifier(
        docs_df, read_table(spark, data_dir, "labels").where(~held_out)
    )
    score = col("toxicity")
    return toxicity.with_toxicity(docs_df, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of 100, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors_df), vectors_df.where(col("vec_id") % 100 == 0), k=10
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and format, with hashes of the example and the restored text."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        col("prefix_units").alias("prefix_chars"),
        col("middle_units").alias("middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes, returning per-document removal counts and a hash of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code and quantization error, its label's total error, and a codebook hash."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    # Wrap the label in a struct for null-safe equality: structs with a null field compare equal, but bare nulls do not.
    compressed = compress_vectors(
        vectors_df.select("vec_id", "embedding", struct("label").alias("label"))
    )
    codes_df = stage(compressed.rows)
    label_errors_df = stage(
        codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return lookup_join(codes_df, label_errors_df, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(
            sha256(",".join(map(str, compressed.codebooks.flat)).encode()).hexdigest()
        ).alias("codebooks_sha256"),
    )
