import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests import by_hand
from tests.building import RELEASE_DATE, parse_timestamp, make_feed_document, item
from tests.comparing import assert_same_rows, collect_sorted_rows, select
from waxtally.plans.discovery.genres import frequent_genre_sets, genre_scenes
from waxtally.plans.discovery.identity import artist_identity_resolution


def test_scene_modularity_meets_nearest_neighbour_baseline_and_is_locally_optimal(
    spark, either_dir
):
    release_genres_sql = "SELECT list(genre_name) FROM release_genres JOIN genres USING (genre_id) GROUP BY release_id"
    weights = Counter(
        pair
        for (genres,) in select(either_dir, release_genres_sql)
        for pair in permutations(genres, 2)
    )
    neighbours = defaultdict(list)
    for (genre, other), weight in weights.items():
        neighbours[genre].append((-weight, other))
    baseline = by_hand.components(
        (genre, min(edges)[1]) for genre, edges in neighbours.items()
    )

    rows = genre_scenes(spark, either_dir).collect()
    scenes = {row.genre_name: row.scene_name for row in rows}
    assert (
        by_hand.modularity(weights, scenes)
        >= by_hand.modularity(weights, baseline) - 1e-9
    )
    assert by_hand.best_gain(weights, scenes) <= 0.005
    for row in rows:
        members = [
            (-other.total_weight, other.genre_name)
            for other in rows
            if other.scene_name == row.scene_name
        ]
        assert row[1:] == (
            -sum(weight for weight, _ in neighbours[row.genre_name]),
            min(members)[1],
            len(members),
        )


def test_frequent_genre_sets_match_apriori_reference(spark, either_dir):
    releases = select(
        either_dir,
        """SELECT list(genre_name ORDER BY genre_name),
                  (SELECT count(*) FROM sale_facts s WHERE s.release_id = r.release_id)
           FROM releases r JOIN release_genres USING (release_id) JOIN genres USING (genre_id)
           GROUP BY r.release_id""",
    )
    releases_by_genre = defaultdict(set)
    for index, (genres, _) in enumerate(releases):
        for genre in genres:
            releases_by_genre[genre].add(index)

    expected, candidates = [], list(combinations(sorted(releases_by_genre), 2))
    while candidates:
        frequent = {
            genres: set.intersection(*(releases_by_genre[genre] for genre in genres))
            for genres in candidates
        }
        frequent = {
            genres: matches
            for genres, matches in frequent.items()
            if len(matches) >= max(5, len(releases) / 1000)
        }
        for genres, matches in frequent.items():
            lift = (
                len(matches)
                / len(releases)
                / math.prod(
                    len(releases_by_genre[genre]) / len(releases) for genre in genres
                )
            )
            expected.append(
                (
                    list(genres),
                    len(matches),
                    sum(releases[index][1] for index in matches),
                    lift,
                )
            )
        candidates = [
            (*genres, genre)
            for genres in frequent
            for genre in releases_by_genre
            if genre > genres[-1]
        ]
    assert_same_rows(
        collect_sorted_rows(frequent_genre_sets(spark, either_dir)), expected
    )


def test_links_spelling_variants_and_separates_unrelated_same_name_artists(
    spark, tables_of
):
    names = [
        "Björk Owl",
        "bjo\u0308rk  OWL ",
        "Björk Owl",
        "BJÖRK OWL",
        "Bjork Owl",
        "Moth",
        "Various",
        "🦉",
        "🎷",
    ]
    titles = [
        ("One", 1),
        ("Two", 1),
        ("Three", 2),
        ("Four", 3),
        ("Five", 5),
        ("Tides", 6),
    ]
    # Add 200 other artists so that genre 10 is common and the rest are rare.
    titles += [("Other", 100 + offset) for offset in range(200)]
    input_dir = tables_of(
        artists=list(
            enumerate([*names, "VARIOUS ARTISTS", "various artists"], start=1)
        ),
        releases=[
            (release_id, title, RELEASE_DATE, artist_id, "album")
            for release_id, (title, artist_id) in enumerate(titles, 1)
        ],
        release_genres=[
            (1, 10),
            (2, 11),
            (3, 11),
            *((release_id, 10) for release_id in range(4, len(titles) + 1)),
        ],
        feed_polls=[
            (
                1,
                parse_timestamp("2025-12-29"),
                make_feed_document(item(), item("Fresh", artist_name="MOTH!")),
            )
        ],
    )
    resolved_df = artist_identity_resolution(spark, input_dir)
    assert collect_sorted_rows(
        resolved_df.select("artist_id", "act_id", "act_records", "verdict")
    ) == [
        (1, 1, 3, "linked"),
        (2, 1, 3, "linked"),
        (3, 3, 1, "separate"),
        (4, 1, 3, "assumed"),
        (5, 5, 1, "unique"),
        (6, 6, 2, "linked"),
        (8, 8, 1, "unique"),
        (9, 9, 1, "unique"),
        (None, 6, 2, "linked"),
    ]


@pytest.mark.parametrize(
    "seed",
    [
        11,
        12,
        *(pytest.param(seed, marks=pytest.mark.exhaustive) for seed in (13, 14, 15)),
    ],
)
def test_precision_and_recall_on_synthetic_acts(spark, tables_of, seed):
    """Each name is shared by two acts with two records each. Each act favours a few genres, plus one common to all."""
    rng = random.Random(seed)
    artists = []
    releases = []
    release_genres = []
    for act in range(400):
        act_genres = rng.sample(range(1, 300), 4)
        for artist_id in (2 * act, 2 * act + 1):
            artists.append((artist_id, f"Name {act // 2}"))
            for _ in range(rng.randrange(1, 5)):
                releases.append(
                    (
                        len(releases),
                        f"Title {len(releases)}",
                        RELEASE_DATE,
                        artist_id,
                        "album",
                    )
                )
                release_genres += [
                    (len(releases) - 1, genre)
                    for genre in {0, *rng.sample(act_genres, 3), rng.randrange(300)}
                ]
    resolved_df = artist_identity_resolution(
        spark,
        tables_of(artists=artists, releases=releases, release_genres=release_genres),
    )
    acts = by_hand.groups_from_labels(
        dict(resolved_df.select("artist_id", "act_id").collect())
    )
    pair_is_correct = [
        a // 2 == b // 2 for act in acts for a, b in combinations(act, 2)
    ]
    assert (
        sum(pair_is_correct) >= 0.98 * len(pair_is_correct)
        and sum(pair_is_correct) >= 0.95 * 400
    )


def resolve_same_name_artists(
    spark, tables_of, same_name_artists: list[list[int]], other_artists: list[list[int]]
) -> set[frozenset]:
    """Group same-name artists into acts. Each artist is a list of genre IDs, one per release."""
    artist_genres = [
        (artist, genre)
        for artist, genres in enumerate(same_name_artists + other_artists)
        for genre in genres
    ]
    input_dir = tables_of(
        artists=[(artist, "Moth") for artist in range(len(same_name_artists))],
        releases=[
            (release_id, f"Title {release_id}", RELEASE_DATE, artist, "album")
            for release_id, (artist, _) in enumerate(artist_genres)
        ],
        release_genres=[
            (release_id, genre) for release_id, (_, genre) in enumerate(artist_genres)
        ],
    )
    return by_hand.groups_from_labels(
        dict(
            artist_identity_resolution(spark, input_dir)
            .select("artist_id", "act_id")
            .collect()
        )
    )


def test_links_similar_profiles_when_other_artists_rank_higher_in_their_genres(
    spark, tables_of
):
    # Genres 1 and 2 are distinctive only in combination. Genre 3 is too common to link even identical profiles.
    same_name_artists = [[1, 2], [1, 2], [1, 1, 2], [1], [2], [3], [3]]
    acts = resolve_same_name_artists(
        spark, tables_of, same_name_artists, [[1]] * 16 + [[2]] * 16 + [[3]] * 960
    )
    assert acts == set(map(frozenset, [{0, 1, 2}, {3}, {4}, {5}, {6}]))


@pytest.mark.parametrize("is_large", [False, True])
def test_common_name_resolution_matches_all_pairs_reference(
    spark, tables_of, request, monkeypatch, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("waxtally.plans.discovery.identity.BLOCK_RECORDS", 4)
    rng = random.Random(5)
    same_name_artists = [[genre] for genre in range(60)]
    same_name_artists += [
        rng.choices(rng.sample(range(60), 5), k=rng.randrange(2, 10))
        for _ in range(300)
    ]
    other_artists = [[rng.randrange(30)] for _ in range(600)] + [[60]] * 4000

    artist_counts = Counter(
        genre for genres in same_name_artists + other_artists for genre in set(genres)
    )
    idf = {
        genre: math.log(
            (len(same_name_artists + other_artists) + 1) / max(count - 1, 1)
        )
        for genre, count in artist_counts.items()
    }
    weights = [
        {genre: count * idf[genre] for genre, count in Counter(genres).items()}
        for genres in same_name_artists
    ]

    def is_match(a: dict, b: dict) -> bool:
        shared = a.keys() & b.keys()
        cosine = (
            sum(a[genre] * b[genre] for genre in shared)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )
        expected_false_matches = (len(same_name_artists) - 1) * math.exp(
            -sum(map(idf.get, shared))
        )
        unmatched_tags = min(
            sum(profile[genre] / idf[genre] for genre in profile.keys() - shared)
            for profile in (a, b)
        )
        return cosine >= 0.3 and expected_false_matches * 2**unmatched_tags <= 0.02

    artist_ids = range(len(same_name_artists))
    links = [
        (a, b)
        for a, b in combinations(artist_ids, 2)
        if is_match(weights[a], weights[b])
    ]
    expected = by_hand.groups_from_labels(
        by_hand.components(links + [(artist_id, artist_id) for artist_id in artist_ids])
    )
    assert len(links) > 50 and len(expected) > 100
    assert (
        resolve_same_name_artists(spark, tables_of, same_name_artists, other_artists)
        == expected
    )
