"""Document fingerprints using Improved Consistent Weighted Sampling (Ioffe, 2010), in pure Spark SQL expressions.

For every sample, each term of weight w draws r and c from Gamma(2, 1) and b from Uniform(0, 1), seeded by the term.
With t = floor(ln w / r + b), the term that minimises a = c / exp(r (t - b + 1)) is selected. Two texts select the same
term and t with a probability equal to their generalised Jaccard similarity, sum(min(w, w')) / sum(max(w, w')).

The draws are derived from three uniforms: c = -ln(u1 u2), r = -ln(u3 ln u1 / ln(u1 u2)) and b = -ln u3 / r have exactly
the required joint distribution, because the sum of two exponentials is independent of their ratio. Then exp(-a) is
u1 ^ exp(-r t), which reduces to u1 for a term that occurs once, so most terms cost one hash and no logarithm.
Most other terms also skip the logarithms: cheap bounds show that t is 0, or that a is too large to be the minimum.
"""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from waxtally.llm.expressions import WORD_PATTERN, let, empty_if_null

NUM_SAMPLES = 64
WORDS_PER_TERM = 2
# The minimum a times the total weight is exponentially distributed, and exceeds this in about one in a billion samples.
PRUNING_THRESHOLD = 21


def weighted_minhash_signatures(
    docs: DataFrame,
    keys: tuple[str, ...] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    words_per_term: int = WORDS_PER_TERM,
    exact: bool = False,
) -> DataFrame:
    """Return each document's `keys` and its weighted MinHash `signature`, an array with one integer per sample.

    Terms are lowercase n-grams of `words_per_term` words over the full `text`, weighted by term frequency. A shorter
    text is a single term, so null, empty and blank texts share one signature. Terms are counted per row and
    aggregated map-side, so only signatures are shuffled. Rows with equal keys, including null keys, are merged into
    one row using each term's maximum weight. Other columns are ignored, and empty input returns no rows.

    Unless `exact` is set, terms very unlikely to be selected are pruned, which changes about one in a billion samples.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    doc_terms_df = docs.select(
        *keys, _weighted_terms(empty_if_null("text"), words_per_term)
    ).toDF(*key_aliases, "terms")
    terms_df = doc_terms_df.select(*key_aliases, inline_outer("terms"))
    # The maximum score depends only on the selected term and its t, so hashing it identifies both.
    signature = array(
        *(F.hash(F.max(_sample_score(sample, exact))) for sample in range(samples))
    )
    return terms_df.groupBy(*key_aliases).agg(signature).toDF(*keys, "signature")


def estimate_jaccard(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching samples, an unbiased estimate of the generalised Jaccard similarity."""
    return size(
        array_remove(zip_with(signature, other, lambda a, b: a == b), False)
    ) / size(signature)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per sample."""
    return lower(
        array_join(
            transform(
                signature, lambda x: lpad(F.hex(x.bitwiseAND(2**32 - 1)), 8, "0")
            ),
            "",
        )
    )


def uniform_draws(sample: int) -> list[str]:
    """Return SQL expressions for a `term`'s three uniform draws in one sample, each strictly between 0 and 1."""
    rng = random.Random(sample)
    open_interval_scale = (1 - 2.0**-50) / 2**64
    return [
        f"(xxhash64(term ^ {rng.getrandbits(63)}L) * {open_interval_scale!r}D + 0.5D)"
        for _ in range(3)
    ]


def _weighted_terms(text: Column, words_per_term: int) -> Column:
    """Return a text's distinct hashed terms as structs of `term`, `weight` and `share` of the total weight."""

    def hash_and_sort_terms(words: Column) -> Column:
        def hash_term(start: Column) -> Column:
            return xxhash64(
                *(get(words, start + offset) for offset in range(words_per_term))
            )

        starts = sequence(lit(0), greatest(size(words) - words_per_term, lit(0)))
        return sort_array(transform(starts, hash_term))

    def run_length_encode(terms: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(run_end: Column, i: Column) -> Column:
                run_length = run_end - coalesce(get(run_ends, i - 1), lit(-1))
                share = run_length / size(terms)
                return struct(
                    terms[run_end].alias("term"),
                    run_length.alias("weight"),
                    share.alias("share"),
                )

            return transform(run_ends, encode_run)

        indices = sequence(lit(0), size(terms) - 1)
        return let(
            F.filter(indices, lambda i: ~terms[i].eqNullSafe(get(terms, i + 1))),
            encode_runs,
        )

    return let(
        let(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), hash_and_sort_terms),
        run_length_encode,
    )


def _sample_score(sample: int, exact: bool) -> Column:
    """Compute exp(-a) for a row's `term` and `weight` in one sample."""
    u1, u2, u3 = uniform_draws(sample)
    exp_minus_r = f"({u3} * ln({u1}) / ln({u1} * {u2}))"
    t = f"floor(ln({u3} / weight) / ln({exp_minus_r}))"
    # These shortcuts are valid because a >= (1 - u1) u3 / w, and t = 0 when u1 ^ (w - 1) > u2.
    is_pruned = "false" if exact else f"(1 - {u1}) * {u3} > {PRUNING_THRESHOLD} * share"
    t_is_zero = f"1 - (weight - 1) * (1 - {u1}) > {u2}"
    return expr(
        f"if(weight = 1 or {is_pruned} or {t_is_zero}, {u1}, pow({u1}, pow({exp_minus_r}, {t})))"
    )
