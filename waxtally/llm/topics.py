"""Topic clustering for an unlabelled corpus: spherical k-means on hashed term weights, in pure Spark SQL.

The longer words of a text are hashed into a few buckets and counted. Each bucket is weighted by how many standard
deviations its count is from the baseline for the text's language, so topics are not driven by length, language or
common words. Every iteration runs over all documents, and only the centroids are collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_position,
    col,
    concat,
    expr,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from waxtally.llm.expressions import let, empty_if_null
from waxtally.operators.joins import lookup_join
from waxtally.scratch import stage
from waxtally.session import setting

TOPICS = 8
BUCKETS = 64
TERM = r"\p{L}{5,}+"
# Random seeds would miss some topics, so start with extra seeds and merge the most similar clusters.
SEEDS_PER_TOPIC, ROUNDS = 4, 5
# Profiles are scaled to this L2 norm and rounded to integers, so that their sums do not depend on row order.
PROFILE_LENGTH = 1000


def with_topics(
    docs: DataFrame, num_topics: int = TOPICS, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Assign each document a `topic` id below `num_topics`, based on its full `text` and its `lang`.

    Terms are case-insensitive, null is treated as a separate language, and ties go to the lower id. Text without
    terms, including null or empty text, therefore gets topic 0. Duplicate rows get the same topic, empty input yields
    empty output, and other columns are preserved. If only a few narrow columns are needed alongside the topic, pass
    them as `keep` to avoid staging the text.
    """
    row = struct(*(keep or (f"`{name}`" for name in docs.drop("topic").columns)))
    # Staging the rows with their counts is cheaper than recomputing the counts for every downstream consumer.
    term_counts = stage(
        docs.select(row, empty_if_null("lang"), _bucket_counts("text")).toDF(
            "row", "lang", "counts"
        )
    )
    baselines = stage(
        term_counts.groupBy("lang").agg(_elementwise_sum("counts").alias("usual"))
    )
    profiled_docs = lookup_join(term_counts, baselines, "lang").select(
        "row", _profile(col("counts")).alias("profile")
    )
    if keep:
        profiles = profiled_docs = stage(profiled_docs)
    else:
        profiles = stage(profiled_docs.drop("row"))
    # Whole-stage codegen puts an iteration in one method, too large for the JVM to compile. Without it, Spark splits it.
    with setting(docs.sparkSession, "spark.sql.codegen.wholeStage", False):
        centroids = _fit_centroids(
            profiles.select("profile").where(array_max("profile") > 0), num_topics
        )
    return _with_nearest_topic(profiled_docs, centroids).select("row.*", "topic")


def _bucket_counts(text_column: str) -> Column:
    """Count the terms in each hash bucket.

    Terms are hashed to even numbers and sorted together with odd separators. The gaps between separators are the counts.
    """
    terms = regexp_extract_all(lower(empty_if_null(text_column)), lit(TERM), 0)
    buckets = transform(terms, lambda term: 2 * pmod(F.hash(term), lit(BUCKETS)))
    sorted_values = sort_array(
        concat(buckets, sequence(lit(-1), lit(2 * BUCKETS), lit(2)))
    )
    boundaries = array_compact(
        transform(sorted_values, lambda value, index: when(value % 2 != 0, index))
    )
    return let(
        boundaries,
        lambda pos: zip_with(
            F.slice(pos, 1, BUCKETS), F.slice(pos, 2, BUCKETS), lambda a, b: b - a - 1
        ),
    )


def _profile(counts: Column) -> Column:
    """Convert bucket counts to a normalised weight vector, relative to the language baseline in `usual`."""

    def standardise(scale: Column) -> Column:
        return zip_with(
            counts,
            "usual",
            lambda count, baseline: (count - scale * baseline) / sqrt(baseline + 1),
        )

    def normalise(values: Column) -> Column:
        scaled_norm = (
            sqrt(_array_sum(transform(values, lambda x: x * x))) / PROFILE_LENGTH
        )
        return let(
            scaled_norm,
            lambda norm: transform(
                values, lambda x: rint(x / (norm + 1e-12)).cast("int")
            ),
        )

    return let(
        let(
            _array_sum(counts) / greatest(_array_sum(col("usual")), lit(1)), standardise
        ),
        normalise,
    )


def _fit_centroids(profiles: DataFrame, num_topics: int) -> list[list[int]]:
    """Run spherical k-means and return each centroid as the unnormalised sum of its cluster's profiles."""
    profile_hash = xxhash64("profile")
    seed_hashes = profiles.groupBy(
        pmod(profile_hash, lit(SEEDS_PER_TOPIC * num_topics))
    ).agg(F.min(profile_hash))
    seeds = profiles.where(
        profile_hash.isin([min_hash for _, min_hash in seed_hashes.collect()])
    ).distinct()
    centroids = sorted(seed for (seed,) in seeds.collect())
    for _ in range(ROUNDS if centroids else 0):
        clusters = _with_nearest_topic(profiles, centroids).groupBy("topic")
        centroids = sorted(
            total
            for _, total in clusters.agg(_elementwise_sum("profile")).collect()
            if any(total)
        )
        centroids = _merge_clusters(centroids, max(len(centroids) // 2, num_topics))
    return centroids


def _merge_clusters(centroids: list[list[int]], max_clusters: int) -> list[list[int]]:
    """Repeatedly merge the two clusters whose members lose the least cosine similarity to their centroid."""

    def merge(pair: tuple[list[int], list[int]]) -> list[int]:
        return list(map(sum, zip(*pair, strict=True)))

    while len(centroids) > max_clusters:
        pairs = combinations(centroids, 2)
        best_pair = min(
            pairs,
            key=lambda pair: sum(math.hypot(*vector) for vector in pair)
            - math.hypot(*merge(pair)),
        )
        centroids = [
            merge(best_pair),
            *(centroid for centroid in centroids if centroid not in best_pair),
        ]
    return centroids


def _with_nearest_topic(df: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add each `profile`'s nearest `topic`. Dot products are unrolled because Spark has no codegen for lambdas."""

    def build_cosine_sql(centroid: list[int]) -> str:
        return " + ".join(
            f"weight_{i} * {x / math.hypot(*centroid)!r}D"
            for i, x in enumerate(centroid)
        )

    weights = (
        f"coalesce(double(profile[{i}]), 0D) AS weight_{i}" for i in range(BUCKETS)
    )
    cosines = expr(f"array({', '.join(map(build_cosine_sql, centroids)) or 0})")
    nearest = array_position("cosines", array_max("cosines")) - 1
    return (
        df.selectExpr("*", *weights)
        .withColumn("cosines", cosines)
        .withColumn("topic", nearest.cast("int"))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _elementwise_sum(array_column: str) -> Column:
    return expr(
        f"array({', '.join(f'sum({array_column}[{i}])' for i in range(BUCKETS))})"
    )
