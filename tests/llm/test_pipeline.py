"""The toxic term and the email addresses in these tests are synthetic."""

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    stored,
    with_conflicting_columns,
)
from waxtally.llm.corpus import read_table
from waxtally.scratch import stage

TOXIC_DOC_IDS = range(0, 300, 10)


def write_corpus(corpus_dir, texts: list[str | None]) -> str:
    ids = range(len(texts))
    docs = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array([("en", "en", "fr", None)[i % 4] for i in ids], pa.string()),
        "source": pa.array(
            [("web", "web", "web", "books", None)[i % 5] for i in ids], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        "spans": pa.array(ids, pa.int64()),
    }
    labels = {
        "doc_id": docs["doc_id"][:200],
        "toxic": pa.array([int(i in TOXIC_DOC_IDS) for i in ids[:200]], pa.int32()),
    }
    for name, columns in (("documents", docs), ("labels", labels)):
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    rng = random.Random(10)
    texts = [
        generate_text(rng, 200) + " grubnik" * (i in TOXIC_DOC_IDS) for i in range(300)
    ]
    texts += [
        texts[1],
        f"{texts[2]} more",
        "write to kim@post.example",
        *EDGE_CASE_TEXTS[:5],
        *EDGE_CASE_TEXTS[6:],
    ]
    corpus_dir = write_corpus(tmp_path, texts)

    docs, results = read_table(spark, corpus_dir, "documents"), []
    for _, run_stage in corpus_pipeline.STAGES:
        docs = stage(run_stage(spark, docs, corpus_dir))
        results.append({row.doc_id: row for row in docs.collect()})
    non_toxic, deduplicated, masked, mixed, packed = results

    assert set(non_toxic) == set(range(len(texts))) - set(TOXIC_DOC_IDS)
    assert deduplicated == {
        doc_id: row for doc_id, row in non_toxic.items() if doc_id not in (300, 301)
    }
    changed = [row for doc_id, row in masked.items() if row != deduplicated[doc_id]]
    assert masked.keys() == deduplicated.keys() and changed == [
        (302, "write to <EMAIL>", "fr", "web", 16)
    ]
    # The two small sources are kept in full; the large one is downsampled to less than half.
    assert mixed.items() < masked.items() and 0.6 < len(mixed) / len(masked) < 0.8
    assert (
        mixed.keys()
        == packed.keys()
        == {row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()}
    )


def test_written_training_data_matches_manifest(spark, tmp_path, out_dir):
    rng = random.Random(12)
    corpus_dir = write_corpus(
        tmp_path, [f"{generate_text(rng, 400)} kim@post.example" for _ in range(40)]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    corpus_pipeline.write_training_data(spark, corpus_dir, out_dir, token_share=0.3)
    docs, sequences = (stored(out_dir, table) for table in ("documents", "sequences"))
    manifest = corpus_pipeline.run(spark, corpus_dir, token_share=0.3).collect()

    assert (
        4 < len(docs) < 20
        and len(
            {file.parent for file in set(checkpoint_dir.rglob("part-*")) - files_before}
        )
        == 1
    )
    assert {doc["doc_id"] for doc in docs} == {chunk.doc_id for chunk in manifest}
    assert {doc["text"].split()[-1] for doc in docs} == {"<EMAIL>"}
    assert sum(sequence["n_tokens"] for sequence in sequences) == sum(
        chunk.length for chunk in manifest
    )
    token_bytes = {sequence["sequence_id"]: sequence["ids"] for sequence in sequences}
    for chunk in manifest:
        assert (
            zlib.crc32(
                token_bytes[chunk.sequence_id][4 * chunk.offset :][: 4 * chunk.length]
            )
            == chunk.ids_crc32
        )


def test_removes_toxic_documents_from_unlabelled_batch(spark, tmp_path):
    rng = random.Random(11)
    corpus_dir = write_corpus(
        tmp_path,
        [
            generate_text(rng, 50) + " grubnik" * (i in TOXIC_DOC_IDS)
            for i in range(200)
        ],
    )
    rows = [
        (1000 + i, generate_text(rng, 50) + " grubnik" * i, "en", "web", 0)
        for i in range(2)
    ]
    batch = spark.createDataFrame(rows, list(corpus_pipeline.DOCUMENT_COLUMNS))
    assert corpus_pipeline.remove_toxic(spark, batch, corpus_dir).collect() == rows[:1]


def test_every_stage_handles_duplicate_rows_null_ids_and_conflicting_columns(
    spark, tmp_path
):
    corpus_dir = write_corpus(tmp_path, [])
    rows = [
        *[(1, "same words", "en", "web", 10)] * 2,
        (None, "a b c d", None, None, None),
        (2, None, "", "", 0),
    ]
    docs = stage(
        with_conflicting_columns(
            spark.createDataFrame(rows, list(corpus_pipeline.DOCUMENT_COLUMNS))
        )
    )
    counts = {
        name: run_stage(spark, docs, corpus_dir).count()
        for name, run_stage in corpus_pipeline.STAGES
    }
    # Both sources and both languages have six tokens, so the targets are met without downsampling.
    assert counts == {
        "toxicity": 4,
        "near_duplicates": 3,
        "personal_data": 4,
        "mixing": 4,
        "packing": 4,
    }


def test_empty_corpus_produces_empty_manifest(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
