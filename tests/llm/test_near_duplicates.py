import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    split_words,
)
from waxtally.llm import near_duplicates
from waxtally.llm.batches import Ragged
from waxtally.llm.link_groups import label_components
from waxtally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from waxtally.llm.queries import near_duplicate_components
from waxtally.llm.side_tables import SideTable
from waxtally.llm.similarity_sketch import EMPTY_BIN, minhash_signatures


def brute_force_duplicate_groups(
    texts: dict[int, str | None], size: int, percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            hash(tuple(words[i : i + size]))
            for i in range(max(len(words) - size + 1, bool(words)))
        }

    def is_similar(a: set, b: set) -> bool:
        passes_size_filter = (
            0 < percent * max(len(a), len(b)) <= 100 * min(len(a), len(b))
        )
        return passes_size_filter and 100 * len(a & b) >= percent * len(a | b)

    component = {}
    for root in sorted(shingles):
        queue = [] if root in component else [root]
        component.setdefault(root, root)
        for node in queue:
            neighbours = [
                other
                for other in shingles
                if other not in component
                and is_similar(shingles[node], shingles[other])
            ]
            component |= dict.fromkeys(neighbours, root)
            queue += neighbours
    return sort_rows(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in component.items()
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def to_ragged(arrays: list[np.ndarray]) -> Ragged:
    return Ragged(np.concatenate(arrays), np.array([len(array) for array in arrays]))


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_signatures_are_dense_unbiased_and_within_minhash_variance(size):
    unions = np.random.default_rng(size).integers(0, 2**63, (300, size), np.uint64)
    left, right = (
        minhash_signatures(to_ragged(list(part)), 128)
        for part in (unions[:, size // 5 :], unions[:, : -size // 5])
    )
    assert (left != EMPTY_BIN).all()
    similarity = (left == right).mean(axis=1)
    assert similarity.mean() == pytest.approx(0.6, abs=0.01)
    assert similarity.var() < 1.2 * 0.6 * 0.4 / 128
    assert (
        np.minimum(left, right) == minhash_signatures(to_ragged(list(unions)), 128)
    ).all()


def test_long_shuffled_chain_forms_one_component():
    nodes = np.random.default_rng(0).permutation(5000) + 3
    assert set(label_components(nodes[1:], nodes[:-1])[1]) == {3}


@pytest.fixture(scope="module")
def crowded() -> list[str | None]:
    """Return a large cluster near the similarity threshold, a chain of edits, and texts that share only a passage."""
    rng = random.Random(8)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *[chain[5]] * 50,
        *(apply_random_edits(rng, base, rng.randrange(1, 5)) for _ in range(200)),
    ]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(120)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "block"), [(3, 85, 8), (5, 80, 20), (5, 80, 500)]
)
def test_groups_match_brute_force_for_any_block_size(
    spark, crowded, monkeypatch, size, percent, block
):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", block * near_duplicates.NODE_WEIGHT
    )
    groups = near_duplicate_groups(documents(spark, crowded), size, percent)
    assert collect_sorted_rows(groups) == brute_force_duplicate_groups(
        dict(enumerate(crowded)), size, percent
    )


def test_large_group_just_below_threshold_avoids_all_pairs_comparison(
    spark, monkeypatch, either_plan
):
    """Any two of the 600 texts share 100 of 124 words. Two others, of 100 + 4 and 100 + 5 words, match all of them."""
    tiled_row_counts = []
    original_links = near_duplicates._Corpus.links

    def links_spy(corpus, tiled):
        tiled_row_counts.append(tiled.count())
        return original_links(corpus, tiled)

    def make_similar_texts(prefix: str, unique_counts: list[int]) -> list[str]:
        passage = [f"{prefix}{i}" for i in range(100)]
        return [
            " ".join(passage + [f"{prefix}{row}-{i}" for i in range(n)])
            for row, n in enumerate(unique_counts)
        ]

    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 6 * near_duplicates.NODE_WEIGHT
    )
    monkeypatch.setattr(near_duplicates._Corpus, "links", links_spy)
    texts = make_similar_texts("apart", [12] * 600) + make_similar_texts(
        "joined", [12] * 600 + [4, 5, 30]
    )
    rows = sorted(
        near_duplicate_groups(
            documents(spark, texts), shingle_words=1, percent=85
        ).collect()
    )
    assert [row.component_id for row in rows] == [*range(600), *[600] * 602, 1202]
    assert sum(tiled_row_counts) < 15 * len(texts)


def test_every_pair_that_could_merge_components_shares_a_tile(spark, monkeypatch):
    """Cover candidate pools with any mix of is_loner values (None, False, True). Some have only two unflagged nodes."""
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 3)
    rng = random.Random(3)
    memberships = []
    is_loner = {}
    for pool in range(60):
        choices = rng.choices([None, False, True], k=rng.randint(1, 3))
        max_component_size = rng.choice([1, 8])
        for node in range(100 * pool, 100 * pool + rng.randrange(2, 40)):
            memberships.append(
                (pool, node, 1, 100 * pool if node % 100 < max_component_size else node)
            )
            is_loner[node] = None if node % 100 < 2 else rng.choice(choices)
    pools = near_duplicates._CandidatePools(
        spark.createDataFrame(memberships, ["pool", "node", "weight", "component"])
    )
    prunable = SideTable.of(
        spark.createDataFrame(
            list(is_loner.items()), "node bigint, is_loner boolean"
        ).dropna()
    )
    tiles = defaultdict(set)
    for node, tile in pools.in_full(prunable).collect():
        tiles[node].add(tile)

    for (pool, a, _, component), (other_pool, b, _, other_component) in combinations(
        memberships, 2
    ):
        flags = (is_loner[a], is_loner[b])
        if (
            pool == other_pool
            and component != other_component
            and None in flags
            and True not in flags
        ):
            assert tiles[a] & tiles[b]


def test_shingles_shared_with_a_multi_text_id_are_not_counted_as_unique(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (2, "u v w"),
        (3, "x y z"),
        (4, "a b c d e f"),
    ]
    texts = spark.createDataFrame(rows, ["node", "text"])
    prunable = near_duplicates._Corpus(texts, shingle_words=1, percent=80).aloof(
        texts.select("node").distinct()
    )
    assert collect_sorted_rows(prunable) == [(3, True), (4, False)]


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(
    spark, either_plan
):
    words = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(words),
        " ".join(words[:17]).upper(),
        " ".join(words[4:]),
        *[" ".join(words)] * 2,
        None,
        "",
    ]
    docs = documents(
        spark, [*texts, *texts[1:3] * 3], [5, 2, 1, 5, None, 7, 8, *[2, 1] * 3]
    )
    deduplicated = drop_near_duplicates(docs, shingle_words=1, percent=85)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [2, 1, None, 7, 8]
    )


def test_handles_empty_input_and_blank_texts(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
    assert collect_sorted_rows(
        near_duplicate_groups(documents(spark, [None, " "]))
    ) == [(0, 0, 0, True), (1, 0, 1, True)]


def test_query_matches_brute_force(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(sample_dir, "documents")}
    assert collect_sorted_rows(
        near_duplicate_components(spark, sample_dir)
    ) == brute_force_duplicate_groups(texts, 3, 85)
