from collections import Counter
from itertools import permutations

from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from waxtally.operators.baskets import cooccurrence
from waxtally.plans.models.genre_suggestions import subscriber_genre_recommendations


def test_cooccurrence_matches_brute_force_pair_counts(spark):
    rows = [
        (["a", "b", "c"], 333_333),
        (["b", "a", "a"], 7),
        (["", "c"], 1),
        (["d"], 5),
        ([], 5),
    ] * 50
    expected = Counter()
    for basket, weight in rows:
        expected.update(dict.fromkeys(permutations(set(basket), 2), weight))

    result_df = cooccurrence(
        spark.createDataFrame(rows, ["basket", "size"]), col("size")
    )
    assert {
        (item, other): weight for item, other, weight in result_df.collect()
    } == expected


def test_recommendations_handle_50k_sparse_genres_and_low_confidence_rules(
    spark, tables_of
):
    """Genres are followed in pairs. Genre 0 co-occurs with 100 others, so each of its rules has about 1% confidence."""
    paired_follows = [(genre // 2, genre) for genre in range(50_000)]
    hub_follows = [(30_000 + i, genre) for i in range(100) for genre in (0, 49_900 + i)]
    follows = [
        *paired_follows[2:],
        *hub_follows,
        *((40_000 + i, 777) for i in range(9)),
        (50_000, 0),
    ]
    data_dir = tables_of(
        genres=[(genre, f"G{genre:05}") for genre in range(50_000)],
        # Synthetic email addresses.
        subscribers=[
            (subscriber_id, f"{subscriber_id}@post.example", None, None)
            for subscriber_id in dict(follows)
        ],
        subscriber_genres=follows,
    )
    top_df = subscriber_genre_recommendations(spark, data_dir).where(
        "pos = 1 AND subscriber_id IN (40000, 50000)"
    )
    assert collect_sorted_rows(top_df.select("subscriber_id", "genre_name")) == [
        (40_000, "G00776"),
        (50_000, "G49900"),
    ]
