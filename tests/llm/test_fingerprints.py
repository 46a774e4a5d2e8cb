import math
import random
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from tests.comparing import explain_plan
from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from waxtally.llm.fingerprints import (
    signature_to_hex,
    estimate_jaccard,
    uniform_draws,
    weighted_minhash_signatures,
)

# Term weights for pairs of texts. All but the last two pairs would be identical as unweighted sets.
WEIGHTS = [
    ((1,), (2,)),
    ((3,), (40,)),
    ((9, 1), (1, 9)),
    ((20, 1, 1, 5), (16, 1, 2, 5)),
    ((1, 1, 1, 0), (0, 1, 1, 1)),
    ((7, 0), (0, 7)),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rng, trials, texts = random.Random(7), 600, []
    for pair in WEIGHTS:
        for _ in range(trials):
            terms = [f"w{rng.getrandbits(40)} " for _ in pair[0]]
            texts += [
                "".join(
                    term * weight for term, weight in zip(terms, weights, strict=True)
                )
                for weights in pair
            ]
    rows = (
        weighted_minhash_signatures(
            documents(spark, texts), samples=16, words_per_term=1
        )
        .orderBy("doc_id")
        .collect()
    )

    rates = [
        mean(map(int.__eq__, a.signature, b.signature))
        for a, b in zip(rows[::2], rows[1::2], strict=True)
    ]
    for i, pair in enumerate(WEIGHTS):
        exact_jaccard = sum(map(min, *pair)) / sum(map(max, *pair))
        assert mean(rates[i * trials : (i + 1) * trials]) == pytest.approx(
            exact_jaccard, abs=0.017
        )


def test_fast_and_exact_signatures_match_reference_sampling(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    bags = [
        Counter(rng.choices(words[: rng.randrange(1, 300)], k=rng.randrange(1, 900)))
        for _ in range(200)
    ]
    docs = documents(spark, [" ".join(bag.elements()) for bag in bags])
    fast, exact = (
        dict(weighted_minhash_signatures(docs, ("doc_id",), 8, 1, is_exact).collect())
        for is_exact in (False, True)
    )
    assert fast == exact

    terms_df = (
        spark.range(1)
        .select(explode(lit(words)).alias("word"))
        .withColumn("term", xxhash64("word"))
    )
    draws_sql = ", ".join(
        f"array({', '.join(uniform_draws(sample))})" for sample in range(8)
    )
    draws = dict(terms_df.selectExpr("word", f"array({draws_sql})").collect())

    def compute_candidate(
        word: str, weight: int, sample: int
    ) -> tuple[float, str, int]:
        u1, u2, u3 = draws[word][sample]
        c = -math.log(u1 * u2)
        r = -math.log(u3 * -math.log(u1) / c)
        b = -math.log(u3) / r
        t = math.floor(math.log(weight) / r + b)
        return c / math.exp(r * (t - b + 1)), word, t

    for sample in range(8):
        argmins = [
            min(
                compute_candidate(word, weight, sample) for word, weight in bag.items()
            )[1:]
            for bag in bags
        ]
        pairs = {
            (argmin, exact[doc_id][sample]) for doc_id, argmin in enumerate(argmins)
        }
        assert (
            len(pairs) == len(set(argmins)) == len({value for _, value in pairs}) > 10
        )


def test_signatures_handle_edge_case_rows(spark):
    ids = [*range(len(EDGE_CASE_TEXTS)), 8, None]
    signatures_df = weighted_minhash_signatures(
        documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[-1:] * 2], ids), samples=8
    )
    hashes = dict(
        signatures_df.select("doc_id", signature_to_hex("signature")).collect()
    )
    assert all(
        re.fullmatch("[0-9a-f]{64}", hex_signature) for hex_signature in hashes.values()
    )
    assert (
        hashes[0] == hashes[1] == hashes[2]
        and hashes[4] == hashes[5]
        and hashes[8] == hashes[None]
    )
    assert sorted(Counter(hashes.values()).values()) == [1, 1, 1, 2, 2, 3]
    assert weighted_minhash_signatures(documents(spark, []), samples=8).isEmpty()


def test_estimate_jaccard_returns_fraction_of_matching_samples(spark):
    assert (
        spark.range(1)
        .select(estimate_jaccard(lit([1, 2, 3, 4]), lit([1, 3, 2, 4])))
        .first()[0]
        == 0.5
    )


def test_plan_has_single_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = explain_plan(
        weighted_minhash_signatures(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), samples=2
        )
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
