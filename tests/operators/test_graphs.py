import random
from collections import Counter

import pytest

from tests import by_hand
from waxtally.operators.communities import detect_communities
from waxtally.operators.components import connected_components
from waxtally.operators.neighbours import nearest_sets
from waxtally.scratch import stage


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1400)]
    edges = [*chain, *star, (2000, 2000), (3000, 3001), (3001, 3000)]
    component_by_node = dict(
        connected_components(
            stage(spark.createDataFrame(edges, "a int, b int"))
        ).collect()
    )
    assert by_hand.groups_from_labels(component_by_node) == by_hand.groups_from_labels(
        by_hand.components(edges)
    )


def test_communities_are_locally_optimal_on_random_graph(spark):
    rng = random.Random(2)
    weights = Counter()
    for _ in range(60):
        a, b = rng.sample("abcdefghijklmnop", 2)
        weights.update([(a, b), (b, a)])
    edge_rows = [(*endpoints, weight) for endpoints, weight in weights.items()]
    edges_df = spark.createDataFrame(edge_rows, ["node", "neighbour", "weight"])
    community_by_node = {
        row.node: row.community
        for row in detect_communities(stage(edges_df), tolerance=0.005).collect()
    }
    assert by_hand.best_gain(weights, community_by_node) <= 0.005


def test_duplicate_sets_each_get_k_distinct_neighbours(spark, as_if_large):
    sets = [(f"twin{n}", [1, 2, 3]) for n in range(300)] + [
        ("near", [1, 2, 3, 4]),
        ("alone", [9]),
    ]
    neighbours = nearest_sets(
        spark.createDataFrame(sets, ["owner", "basket"]), k=5
    ).collect()
    assert Counter(row.similarity for row in neighbours) == {1.0: 1500, 0.75: 5}
    assert (
        len(
            {
                (row.owner, row.neighbour)
                for row in neighbours
                if row.owner != row.neighbour
            }
        )
        == 1505
    )
