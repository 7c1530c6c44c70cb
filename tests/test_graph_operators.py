"""Tests for tree traversal, connected components and frequent pairs against brute-force results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from starmart.operators.components import connected_components
from starmart.operators.forest import traverse_ancestors, find_cycles, subtree_sizes
from starmart.operators.pairs import frequent_pairs
from starmart.settings import BLOCK_ROWS
from tests.building import collect_sorted


def make_chain_graph(spark, length):
    return spark.range(length).selectExpr("id", "if(id > 0, id - 1, NULL) AS parent")


@pytest.mark.parametrize("length", [1, 3, 4, 5, 16, 17, 700])
def test_traverse_ancestors_resolves_chains_and_detects_cycles(spark, length):
    cycle_df = spark.createDataFrame([(-1, -2), (-2, -1)], "id bigint, parent bigint")
    traversal = traverse_ancestors(make_chain_graph(spark, length).union(cycle_df))
    assert collect_sorted(traversal.ended, "id", "top", "depth", "rooted") == [
        (n, 0, n, True) for n in range(length)
    ]
    assert collect_sorted(traversal.endless) == [(-2,), (-1,)]
    assert (traversal.max_depth, traversal.endless_count) == (length - 1, 2)


@pytest.mark.parametrize("length", [1, 2, 4, 5, 70])
def test_subtree_sizes_on_chain_graph(spark, length):
    sizes_df = subtree_sizes(make_chain_graph(spark, length), length - 1)
    assert collect_sorted(sizes_df) == [
        (n, length - 1 - n, length - 1 - n) for n in range(length)
    ]


def test_long_cycle_is_labelled_by_min_id_excluding_tail_nodes(spark):
    edges = [(n, n + 1) for n in range(130)] + [(130, 40), (500, 500)]
    result = find_cycles(
        spark.createDataFrame(edges, "id bigint, parent bigint"), len(edges)
    )
    assert collect_sorted(result) == [(n, n >= 40, 40) for n in range(131)] + [
        (500, True, 500)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_min_label_propagation(spark, seed):
    rng = Random(seed)
    path = rng.sample(range(100), 100)
    edges = (
        list(zip(path, path[1:]))
        + [(1000, leaf) for leaf in range(200, 260)]
        + [(7, 7)]
    )
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]

    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    result = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted(result) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


@pytest.mark.parametrize(
    ("block_rows", "min_baskets"), [(2, 1), (3, 2), (4, 3), (1000, 3)]
)
def test_frequent_pairs_match_brute_force_counts(
    spark, configure, block_rows, min_baskets
):
    configure({BLOCK_ROWS.name: block_rows})
    rng = Random(block_rows)
    baskets = [
        rng.choices(range(30), k=rng.choice([1, 2, 3, 4, 9, 60])) for _ in range(30)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    item_counts = Counter(item for basket in baskets for item in set(basket))

    rows = [
        (f"b{index}", item) for index, basket in enumerate(baskets) for item in basket
    ]
    result = frequent_pairs(
        spark.createDataFrame(rows, "basket string, item bigint"), min_baskets
    )
    assert collect_sorted(
        result, "item_a", "item_b", "shared", "baskets_a", "baskets_b", "all_baskets"
    ) == sorted(
        (a, b, count, item_counts[a], item_counts[b], 30)
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_frequent_pairs_counts_large_basket_without_enumerating_all_pairs(spark):
    """Enumerating every pair in the large basket would produce five billion rows."""
    items_df = spark.range(100_000).selectExpr("id AS item")
    basket_expr = "explode(array('giant', concat('a', item div 2), concat('b', item div 2))) AS basket"
    result = frequent_pairs(items_df.selectExpr("item", basket_expr), 3)
    assert collect_sorted(result.groupBy("shared").count()) == [(3, 50_000)]
