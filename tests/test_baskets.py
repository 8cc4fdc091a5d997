"""Test co-occurrence counts, frequent itemsets and connected components against brute-force enumeration."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.support import create_df, collect_sorted_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    count_cooccurrences,
    get_top_cooccurring_items,
)
from tillhouse.operators.itemsets import find_frequent_itemsets

# The second size threshold classifies the large baskets as wide; the third classifies nearly all baskets as wide.
NARROW_LIMITS = [100, 5, 1]


def synthetic_baskets():
    rng = Random(4)
    small_baskets = [rng.sample("abcdefg", rng.randint(1, 4)) for _ in range(40)]
    large_baskets = [rng.sample("abcdefghijklmnop", size) for size in (8, 11, 11, 13)]
    return [
        sorted(basket) for basket in [*small_baskets, *large_baskets, *["abchp"] * 3]
    ]


def count_itemsets(size):
    return Counter(
        itemset
        for basket in synthetic_baskets()
        for itemset in combinations(basket, size)
    )


@pytest.fixture
def members(spark):
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(synthetic_baskets())
        for item in basket
    ]
    return create_df(spark, rows, basket="int", item="string")


@pytest.mark.parametrize("narrow", NARROW_LIMITS)
def test_cooccurrence_counts_are_exact_for_any_basket_size_threshold(members, narrow):
    expected = sorted(
        (*pair, count) for pair, count in count_itemsets(2).items() if count >= 3
    )
    assert (
        collect_sorted_rows(count_cooccurrences(members, 3, narrow=narrow)) == expected
    )


@pytest.mark.parametrize("narrow", NARROW_LIMITS)
def test_top_cooccurring_items_are_exact_for_any_basket_size_threshold(members, narrow):
    pair_counts = {
        pair: count
        for (a, b), count in count_itemsets(2).items()
        if count >= 2
        for pair in [(a, b), (b, a)]
    }
    expected = []
    for item in {a for a, _ in pair_counts}:
        top_items = sorted(
            (-count, other_item)
            for (a, other_item), count in pair_counts.items()
            if a == item
        )[:2]
        expected += [
            (item, other_item, -count, rank)
            for rank, (count, other_item) in enumerate(top_items, start=1)
        ]
    assert collect_sorted_rows(
        get_top_cooccurring_items(members, 2, top=2, narrow=narrow)
    ) == sorted(expected)


def test_huge_baskets_are_not_exploded_into_pairs(spark):
    """Exploding these two baskets into item pairs would produce ten billion rows."""
    basket_items_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    counts_df = (
        get_top_cooccurring_items(basket_items_df, 2, top=2)
        .groupBy("partner", "shared")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(0, 2, 99_999), (1, 2, 99_999), (2, 2, 2)]


def test_huge_basket_is_probed_while_other_wide_baskets_are_exploded(spark):
    wide_baskets_df = spark.range(12 * 6).selectExpr(
        "id div 6 AS basket", "id % 6 AS item"
    )
    basket_items_df = wide_baskets_df.union(spark.range(100_000).selectExpr("-1", "id"))
    assert collect_sorted_rows(count_cooccurrences(basket_items_df, 2, narrow=4)) == [
        (*pair, 13) for pair in combinations(range(6), 2)
    ]


def test_finds_frequent_itemsets_of_all_sizes(members):
    expected = [
        (list(items), count)
        for size in range(2, 14)
        for items, count in count_itemsets(size).items()
        if count >= 4
    ]
    assert max(len(items) for items, _ in expected) >= 4
    assert collect_sorted_rows(find_frequent_itemsets(members, 4, narrow=5)) == sorted(
        expected
    )


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = [(f"c{node:02}", f"c{node + 1:02}") for node in range(19)]
    star = [(f"s{node}", "s5") for node in range(9)]
    edges_df = create_df(
        spark, [*chain, *star, ("y", "x"), ("x", "y")], a="string", b="string"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        *((f"c{node:02}", "c00", 20) for node in range(20)),
        *((f"s{node}", "s0", 9) for node in range(9)),
        ("x", "x", 2),
        ("y", "x", 2),
    ]
