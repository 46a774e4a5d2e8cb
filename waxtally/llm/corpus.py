"""Helpers for reading corpus tables, locating tokenizer files and assigning folds."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Assignment is deterministic, and null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
