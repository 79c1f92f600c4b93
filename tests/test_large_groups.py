"""Check operators that split large groups across tasks against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, expr, isnull, lead, struct

from tests.support import to_multiset, create_df, rows, session_settings
from tillhouse.operators.components import connected_components, shared_value_edges
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.neighbours import consecutive_pairs


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would merge these small inputs into one partition and hide boundary bugs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("groups", [[], ["g"]])
@pytest.mark.parametrize("size", [0, 1, 40, 3000])
def test_consecutive_pairs_match_window_lead(spark, groups, size):
    rng = random.Random(size)
    records = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(99))]),
            rng.choice([None, 0, rng.randrange(999)]),
        )
        for _ in range(size)
    ]
    df = create_df(spark, "g string, v int", *records)
    expected_df = df.withColumn(
        "next", lead(struct("v")).over(Window.partitionBy(*groups).orderBy("v"))
    )
    compared_columns = [*groups, "v", "next.v", isnull("next")]
    assert rows(consecutive_pairs(df, ["v"], groups), *compared_columns) == rows(
        expected_df, *compared_columns
    )


@pytest.mark.parametrize(("min_shared", "tile_size"), [(1, 4), (3, 4), (4, 1), (3, 64)])
def test_frequent_pairs_match_brute_force_counts(spark, min_shared, tile_size):
    rng = random.Random(min_shared)
    baskets = [
        rng.choices(range(40), k=size)
        for size in (200, 60, 30, 30, 12, 9, *[1, 2, 3, 4, 5] * 8)
    ]
    basket_items_df = create_df(
        spark,
        "basket int, item int",
        *[(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    support = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (a, b, n, support[a], support[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    assert rows(
        find_frequent_pairs(basket_items_df, min_shared, tile_size)
    ) == to_multiset(*expected)


def test_frequent_pairs_avoid_pair_explosion_for_large_baskets(spark):
    """Enumerating every pair in the two large baskets would produce ten billion rows."""
    large_baskets_df = spark.range(200_000).select(
        (col("id") % 2).alias("basket"), expr("id div 2").alias("item")
    )
    basket_items_df = large_baskets_df.union(
        create_df(spark, "basket bigint, item bigint", (2, 5), (2, 70_000))
    )
    assert rows(
        find_frequent_pairs(basket_items_df, 3), "a", "b", "shared"
    ) == to_multiset((5, 70_000, 3))


def build_test_graphs() -> dict[str, list[tuple[int, int]]]:
    rng = random.Random(0)
    return {
        "no edges": [],
        "long shuffled chain": list(pairwise(rng.sample(range(-500, 500), 1000))),
        "hub with the greatest id": [(2**63 - 1, node) for node in range(500)],
        "sparse with loops and repeats": [
            (rng.randrange(400), rng.randrange(400)) for _ in range(250)
        ]
        * 2,
    }


@pytest.mark.parametrize("name", build_test_graphs())
def test_connected_components_match_breadth_first_search(spark, name):
    edges, neighbours, component_by_node = (
        build_test_graphs()[name],
        defaultdict(set),
        {},
    )
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for min_node in sorted(neighbours):
        frontier = {min_node}
        while frontier := frontier - component_by_node.keys():
            component_by_node |= dict.fromkeys(frontier, min_node)
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", *edges).repartition(8)
    )
    assert rows(components_df) == to_multiset(
        *[
            (node, min_node)
            for node, min_node in component_by_node.items()
            if node != min_node
        ]
    )


def test_connected_components_with_small_edge_batches(spark):
    edges_df = create_df(
        spark, "a bigint, b bigint", *pairwise(random.Random(0).sample(range(120), 120))
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert rows(connected_components(edges_df, links_per_block=20)) == to_multiset(
            *[(node, 0) for node in range(1, 120)]
        )


def test_shared_value_edges_link_nodes_to_min_id(spark):
    nodes_df = create_df(
        spark,
        "id int, v string",
        (3, "x"),
        (1, "x"),
        (2, "x"),
        (4, "y"),
        (5, None),
        (6, None),
    )
    assert rows(shared_value_edges(nodes_df, "id", "v")) == to_multiset((2, 1), (3, 1))
