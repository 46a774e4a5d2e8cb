"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "tö", "vi", "ze", "an")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two  words\n",
    " Élan 😀 naïve space 你好，世界 é \x00 ﻿ end ",
    "x" * 30_000,
    "again and " * 20_000,
]
# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "spans score n_tokens row node key cell host terms term weight count tokens rank size lane piece sequence_id "
    "offset topic probability sampled toxicity toxic component first vector shard dimensions template odd.name "
    "form output n_units data start anchor lonely kept code error evaluated profile"
).split()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate text from synthetic words of a few syllables, with a Zipf-like frequency distribution."""

    def sample_word() -> str:
        rank = int(vocab_size ** rng.random())
        return "".join(SYLLABLES[int(digit)] for digit in str(rank))

    return " ".join(sample_word() for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame that includes the conflicting columns. Ids count from 0 unless `ids` is given."""
    table = pa.table(
        {
            "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
