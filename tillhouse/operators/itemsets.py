"""Level-wise (Apriori-style) frequent itemset mining with joins.

MLlib's FP-growth needs each basket in one row and all frequent items in one process. Here baskets are only
probed for candidates, so there is no limit on basket or catalogue size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import (
    MAX_NARROW_BASKET_SIZE,
    set_fingerprint,
    count_cooccurrences,
    with_basket_counts,
)
from tillhouse.operators.joins import filter_by_keys, skew_join, union_all
from tillhouse.sources.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, narrow: int = MAX_NARROW_BASKET_SIZE
) -> DataFrame:
    """Return each sorted set of two or more ``items`` found in at least ``min_baskets`` baskets, with its support count.

    ``basket_items`` is a materialized table of distinct (``basket``, ``item``) rows. Itemsets are extended from least
    to most frequent item, which avoids joining a popular item's many baskets with many candidate extensions.
    """
    pairs = with_basket_counts(
        count_cooccurrences(basket_items, min_baskets, narrow=narrow),
        basket_items,
        "a",
        "b",
    )
    items_by_support = "if(a_baskets <= b_baskets, array(a, b), array(b, a)) AS items"
    levels = [materialize(pairs.selectExpr(items_by_support, "shared AS baskets"))]
    extensions = levels[0].selectExpr("items[0] AS last", "items[1] AS item")

    basket_items = materialize(_compress_baskets(basket_items, levels[0]))
    singletons = basket_items.selectExpr("basket", "copies", "array(item) AS items")
    occurrences = _extend_itemsets(
        singletons, extensions.selectExpr("array(last) AS items", "item"), basket_items
    )
    while not (
        candidates := materialize(_generate_candidates(levels[-1], extensions))
    ).isEmpty():
        occurrences = materialize(
            _extend_itemsets(occurrences, candidates, basket_items)
        )
        support_counts = occurrences.groupBy("items").agg(
            F.sum("copies").alias("baskets")
        )
        levels.append(support_counts.filter(F.col("baskets") >= min_baskets))
    return union_all(levels).withColumn("items", F.sort_array("items"))


def _compress_baskets(basket_items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Prune baskets to items in frequent ``pairs``, keep those of size 3 or more, and deduplicate, counting ``copies``."""
    pruned = filter_by_keys(
        basket_items, pairs.selectExpr("explode(items) AS item").distinct(), "item"
    )
    fingerprints = pruned.groupBy("basket").agg(F.count("*"), *set_fingerprint("item"))
    grouped = (
        fingerprints.toDF("basket", "size", "low", "high")
        .filter("size >= 3")
        .groupBy("low", "high")
    )
    deduped = grouped.agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))
    return skew_join(pruned, deduped.select("basket", "copies"), "basket")


def _generate_candidates(itemsets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Pair each frequent itemset with every ``item`` that is frequent with both its last item and its prefix."""
    extended = skew_join(
        itemsets.selectExpr("items", "element_at(items, -1) AS last"),
        extensions,
        "last",
    )
    siblings = extended.selectExpr(
        "items",
        "item",
        "concat(slice(items, 1, size(items) - 1), array(item)) AS sibling",
    )
    return skew_join(
        siblings, itemsets.selectExpr("items AS sibling"), "sibling", "left_semi"
    ).select("items", "item")


def _extend_itemsets(
    occurrences: DataFrame, candidates: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Extend each (basket, itemset) occurrence with each candidate item that the basket also contains."""
    probes = skew_join(occurrences, candidates, "items")
    matches = skew_join(probes, basket_items, ["basket", "item"], "left_semi")
    return matches.selectExpr("basket", "copies", "concat(items, array(item)) AS items")
