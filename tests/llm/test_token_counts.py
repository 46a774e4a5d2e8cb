import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.made_up import EDGE_CASE_TEXTS, documents, stored
from waxtally.llm.corpus import tokenizer_file
from waxtally.llm.queries import document_token_counts
from waxtally.llm.token_counts import find_single_token_pieces, with_token_counts

TOKENIZER_FILE = "piece_bpe_32k.model"


@pytest.fixture
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_file(TOKENIZER_FILE)))


def test_token_counts_match_sentencepiece_on_edge_cases(spark, library):
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "ing",
        "é",
        "😀",
        "<s>",
        "<0x0A>",
        "12",
        ");",
        "你",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)),
    ]
    rows = with_token_counts(
        documents(spark, texts, [None] * len(texts)), tokenizer_file(TOKENIZER_FILE)
    ).collect()
    assert len(rows) == len(texts)
    assert [row.n_tokens for row in rows] == [
        len(library.encode(row.text or "")) for row in rows
    ]
    assert (
        with_token_counts(
            documents(spark, []), tokenizer_file(TOKENIZER_FILE)
        ).collect()
        == []
    )
    assert (
        with_token_counts(documents(spark, [None]), tokenizer_file(TOKENIZER_FILE))
        .first()
        .n_tokens
        == 0
    )


def test_single_token_pieces_encode_as_one_token_in_context(library):
    pieces = [token.decode() for token in find_single_token_pieces(library)]
    assert " the" in pieces and len(pieces) > 10_000
    assert all(
        len(library.encode(f"a{token} b")) == 3 for token in pieces if token.strip(" ")
    )


def test_rejects_tokenizer_that_normalizes_text(library, monkeypatch):
    monkeypatch.setattr(library, "normalize", str.lower)
    with pytest.raises(ValueError, match="unchanged"):
        find_single_token_pieces(library)


def test_query_counts_tokens_for_every_document(spark, sample_dir, library):
    counts = {
        doc["doc_id"]: (doc["text"], len(library.encode(doc["text"])))
        for doc in stored(sample_dir, "documents")
    }
    expected = {
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, (text, count) in counts.items()
    }
    assert set(document_token_counts(spark, sample_dir).collect()) == expected
