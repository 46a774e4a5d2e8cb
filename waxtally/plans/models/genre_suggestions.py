"""Predict genres for untagged releases and recommend genres for subscribers to follow.

Both models use integer scores and break ties by name, so their output is deterministic. When a model has too little
data, it falls back to the most popular genres. That popularity ranking is also the evaluation baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_union,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dayofmonth,
    desc,
    explode,
    floor,
    get,
    inline,
    isnull,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from waxtally.functions.lists import empty_array_if_null, collect_sorted_list
from waxtally.functions.numbers import zero_if_null
from waxtally.operators import union_all
from waxtally.operators.baskets import cooccurrence
from waxtally.operators.joins import (
    lookup_join,
    sample_for_skew,
    num_shuffle_partitions,
)
from waxtally.operators.ranking import top_k
from waxtally.plans import star
from waxtally.plans.models.quality import publish
from waxtally.plans.subscriptions.lists import accounts
from waxtally.scratch import checkpoint, stage, stage_with_metrics
from waxtally.sources.store import open_tables
from waxtally.sources.tables import Tables

# Fixed-point weight of one follower's vote, split evenly across the other genres they follow.
VOTE_SCALE = 1_000_000


def release_genre_prediction(
    spark: SparkSession, data_dir: str, per_release: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Predict genres for untagged releases, and for held-out tagged releases to measure the hit rate.

    Tagged releases are held out if the day of the month of their release date is a multiple of five.
    """
    tables = open_tables(spark, data_dir)
    is_held_out = col("genres").isNotNull() & (dayofmonth("release_date") % 5 == 0)
    releases = tables.releases.join(star.genre_lists(tables), "release_id", "left")
    releases = checkpoint(
        releases.select(
            "release_id", "artist_id", "genres", is_held_out.alias("held_out")
        )
    )

    training_data = releases.where(~col("held_out")).withColumn(
        "genre_name", explode(array_distinct("genres"))
    )
    genre_counts = checkpoint(
        training_data.groupBy("artist_id", "genre_name").agg(count("*").alias("votes"))
    )

    to_predict = releases.where(col("held_out") | isnull("genres"))
    candidates = lookup_join(
        to_predict,
        stage(_predict_artist_genres(genre_counts, per_release)),
        "artist_id",
        "left",
    )
    candidates = candidates.withColumn(
        "popular", _most_popular_genres(tables, genre_counts, per_release)
    )
    suggestions = _build_suggestions(
        candidates, ["release_id"], empty_array_if_null("genres"), per_release
    )
    written = publish("genre_suggestions", suggestions, _hit_metrics, out_dir)
    return written.select("release_id", "pos", "held_out", "genre_name", "is_hit")


def subscriber_genre_recommendations(
    spark: SparkSession,
    data_dir: str,
    per_subscriber: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend genres that co-occur with the ones a subscriber already follows.

    For evaluation, the alphabetically last genre is held out for each subscriber who follows three or more.
    """
    tables = open_tables(spark, data_dir)
    held_out = when(size("genre_names") >= 3, array_max("genre_names"))
    basket = array_except("genre_names", array(held_out))
    subscribers = accounts(tables).select(
        "subscriber_id", held_out.alias("hidden_genre"), basket.alias("basket")
    )
    subscribers, metrics = stage_with_metrics(
        subscribers, longest=F.max(size("basket"))
    )
    follows = subscribers.select("subscriber_id", explode("basket").alias("item"))
    follower_counts = follows.groupBy("item").agg(count("*").alias("followers"))

    # Join each follow to one sparse vector of its genre's votes. If the vectors are broadcast, no votes are shuffled.
    vectors = stage(_vote_vectors(subscribers, follower_counts))
    predictions = (
        lookup_join(
            follows.repartition(num_shuffle_partitions(follows), "subscriber_id"),
            vectors,
            "item",
            probe=sample_for_skew(follows),
        )
        .select("subscriber_id", "item", inline("vector"))
        .groupBy("subscriber_id", "genre_name")
        .agg(
            F.sum("votes").alias("votes"),
            bool_or(col("genre_name") == col("item")).alias("followed"),
        )
        .where(~col("followed"))
    )
    predictions = _top_genres(
        predictions, "subscriber_id", per_subscriber
    ).withColumnRenamed("best", "learned")
    ranking = _most_popular_genres(
        tables,
        follower_counts.toDF("genre_name", "votes"),
        (metrics["longest"] or 0) + per_subscriber,
    )
    popular = array_except(
        F.slice(ranking, 1, size("basket") + per_subscriber), "basket"
    )
    candidates = subscribers.join(predictions, "subscriber_id", "left")
    candidates = candidates.withColumns(
        {"popular": popular, "held_out": col("hidden_genre").isNotNull()}
    )
    recommendations = _build_suggestions(
        candidates,
        ["subscriber_id", "hidden_genre"],
        array("hidden_genre"),
        per_subscriber,
    )
    written = publish("genre_recommendations", recommendations, _hit_metrics, out_dir)
    return written.select("subscriber_id", "pos", "genre_name", "hidden_genre")


def _predict_artist_genres(genre_counts: DataFrame, k: int) -> DataFrame:
    """Return each artist's top genres, followed by those of artists with the same main genre, as `learned`.

    An artist's own genres rank first because artists tend to release in the same genres.
    """
    artist_genres = _top_genres(
        genre_counts.dropna(), "artist_id", k
    ).withColumnRenamed("best", "own")
    artist_genres = stage(artist_genres.withColumn("main_genre", col("own")[0]))
    votes = (
        genre_counts.join(artist_genres, "artist_id")
        .groupBy("main_genre", "genre_name")
        .agg(count("*").alias("votes"))
    )
    peer_genres = stage(_top_genres(votes, "main_genre", k))
    return lookup_join(artist_genres, peer_genres, "main_genre").select(
        "artist_id", concat("own", "best").alias("learned")
    )


def _vote_vectors(subscribers: DataFrame, follower_counts: DataFrame) -> DataFrame:
    """Build a sparse `vector` per followed genre `item`, with `votes` for each co-occurring genre and 0 for itself."""
    pair_weights = cooccurrence(subscribers, floor(VOTE_SCALE / (size("basket") - 1)))
    weights = union_all(
        [pair_weights, follower_counts.select("item", col("item").alias("other"))]
    )
    # Smooth the denominator by 1 to avoid overconfident scores from genres with a single follower.
    votes = floor(zero_if_null("weight") / (col("followers") + 1))
    entry = struct(col("other").alias("genre_name"), votes.alias("votes"))
    return (
        weights.join(follower_counts, "item")
        .groupBy("item")
        .agg(collect_list(entry).alias("vector"))
    )


def _top_genres(votes: DataFrame, group_key: str, k: int) -> DataFrame:
    """Return the top `k` genre names by `votes` for each `group_key`, as the ordered array `best`."""
    top_votes = top_k(votes, [group_key], [desc("votes"), "genre_name"], k)
    return top_votes.groupBy(group_key).agg(_genres_by_votes().alias("best"))


def _genres_by_votes() -> Column:
    """Aggregate one row per genre into an array of names, sorted by `votes` descending."""
    return collect_sorted_list(struct(-zero_if_null("votes"), "genre_name"))[
        "genre_name"
    ]


def _most_popular_genres(tables: Tables, votes: DataFrame, k: int) -> Column:
    """Return the top `k` stored genre names by total `votes`, as an ordered array."""
    totals = star.roll_up(
        union_all([tables.genres, votes]), "genre_name", measures=["votes"]
    )
    return (
        totals.orderBy(desc("votes"), "genre_name")
        .limit(k)
        .agg(_genres_by_votes())
        .scalar()
    )


def _build_suggestions(
    candidates: DataFrame, passthrough_cols: list[str], ground_truth: Column, k: int
) -> DataFrame:
    """Explode each row's first `k` genres (`learned`, then `popular`) and flag hits against `ground_truth`."""
    suggested_genres = F.slice(
        array_union(empty_array_if_null("learned"), "popular"), 1, k
    )
    return candidates.select(
        "*", posexplode(suggested_genres).alias("index", "genre_name")
    ).select(
        *passthrough_cols,
        (col("index") + 1).alias("pos"),
        "genre_name",
        "held_out",
        array_contains(ground_truth, col("genre_name")).alias("is_hit"),
        array_contains(ground_truth, get("popular", "index")).alias("baseline_hit"),
    )


def _hit_metrics(suggestions: DataFrame) -> dict[str, float | None]:
    """Return total hits and hits per held-out example, for both the model and the baseline."""
    num_held_out = count_if(col("held_out") & (col("pos") == 1))
    metrics = [num_held_out.alias("held_out")]
    for name, hits in (
        ("model", count_if("is_hit")),
        ("baseline", count_if("baseline_hit")),
    ):
        metrics += [
            hits.alias(f"{name}_hits"),
            try_divide(hits, num_held_out).alias(f"{name}_rate"),
        ]
    return suggestions.agg(*metrics).first().asDict()
