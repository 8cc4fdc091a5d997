"""Exact co-occurrence counts for item pairs, with no limit on basket size.

Narrow baskets are collected into one row each and exploded into pairs. Wide baskets are pruned of infrequent items,
deduplicated, and paired with a blocked self-join. That is quadratic in basket size, so the few oversized baskets are
handled like a set-overlap join: they generate the candidate pairs that could qualify through them alone, and are then
probed for each candidate. A single oversized basket generates no candidates unless ``min_shared`` is 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import filter_by_keys, skew_join
from tillhouse.sources.scratch import materialize

MAX_NARROW_BASKET_SIZE = 128

# Probe at most this many baskets. If more are wide, probe only those that exceed the next largest by this ratio.
_MAX_PROBES = 8
_SIZE_RATIO_THRESHOLD = 4


def count_cooccurrences(
    basket_items: DataFrame,
    min_shared: int,
    top: int | None = None,
    narrow: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Return item pairs ``a < b`` that co-occur in at least ``min_shared`` baskets, with the count in ``shared``.

    ``basket_items`` is a materialized table of distinct (``basket``, ``item``) rows. If ``top`` is set, pairs outside
    the ``top`` partners of both items may be omitted. Partners rank by descending count, then ascending id.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    wide_baskets = materialize(basket_sizes.filter(F.col("size") > narrow))
    if wide_baskets.isEmpty():
        return _count_narrow_pairs(basket_items).filter(F.col("shared") >= min_shared)

    top_sizes = [
        row.size for row in wide_baskets.orderBy(F.desc("size")).take(_MAX_PROBES + 1)
    ]
    is_oversized = F.col("size") > (
        _SIZE_RATIO_THRESHOLD * top_sizes[-1]
        if len(top_sizes) > _MAX_PROBES
        else narrow
    )
    wide_items = skew_join(basket_items, wide_baskets, "basket")
    counts = _count_narrow_pairs(
        skew_join(basket_items, wide_baskets, "basket", "left_anti")
    )
    if len(top_sizes) > _MAX_PROBES:
        frequent_items = (
            basket_items.groupBy("item").count().filter(F.col("count") >= min_shared)
        )
        counts = counts.union(
            _count_pairs_by_block(
                filter_by_keys(
                    wide_items.filter(~is_oversized), frequent_items, "item"
                ),
                narrow,
            )
        )
    if wide_baskets.filter(is_oversized).isEmpty():
        return _sum_pair_counts(counts).filter(F.col("shared") >= min_shared)

    oversized = materialize(_with_wider_baskets(wide_items.filter(is_oversized)))
    candidates = _generate_candidate_pairs(
        oversized, min_shared, top, narrow
    ).withColumn("shared", F.lit(0))
    pairs = materialize(_sum_pair_counts(counts.unionByName(candidates)))
    return _sum_pair_counts(
        pairs.unionByName(_match_wide_baskets(pairs, oversized))
    ).filter(F.col("shared") >= min_shared)


def get_top_cooccurring_items(
    basket_items: DataFrame,
    min_shared: int,
    top: int,
    narrow: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Return up to ``top`` co-occurring items per ``item``, as ``partner``, ``shared`` and ``partner_rank``."""
    symmetric_pairs = count_cooccurrences(
        basket_items, min_shared, top, narrow
    ).selectExpr("stack(2, a, b, b, a) AS (item, partner)", "shared")
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("shared"), "partner")
    )
    return symmetric_pairs.withColumn("partner_rank", rank).filter(
        F.col("partner_rank") <= top
    )


def with_basket_counts(
    pairs: DataFrame, basket_items: DataFrame, *item_cols: str
) -> DataFrame:
    """Add ``<column>_baskets``, the number of baskets containing the item, for each of ``item_cols``."""
    counts = basket_items.groupBy("item").count()
    for column in item_cols:
        pairs = skew_join(pairs, counts.toDF(column, f"{column}_baskets"), column)
    return pairs


def set_fingerprint(column: str) -> list[Column]:
    """Return two aggregates that form a 128-bit hash of a set of distinct values without collecting it."""
    return [F.bit_xor(F.xxhash64(F.lit(seed), column)) for seed in range(2)]


def _count_narrow_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.filter("size(items) > 1").selectExpr(
        "items", "posexplode(items) AS (place, a)"
    )
    pairs = exploded.selectExpr(
        "a", "explode(slice(items, place + 2, size(items))) AS b"
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def _count_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate each distinct basket's pairs with a blocked self-join. ``shared`` counts the identical baskets."""
    basket_items = materialize(basket_items.select("basket", "item"))
    fingerprints = (
        basket_items.groupBy("basket")
        .agg(F.count("*"), *set_fingerprint("item"))
        .toDF("basket", "n", "low", "high")
    )
    grouped = fingerprints.groupBy(
        "low", "high", F.ceil(F.col("n") / block_size).alias("blocks")
    )
    deduped = skew_join(
        basket_items,
        grouped.agg(F.min("basket").alias("basket"), F.count("*").alias("shared")),
        "basket",
    )
    left = deduped.selectExpr(
        "basket", "pmod(xxhash64(item), blocks) AS block", "item AS a", "shared"
    )
    right = deduped.selectExpr(
        "basket", "explode(sequence(0, blocks - 1)) AS block", "item AS b"
    )
    return (
        left.join(right, ["basket", "block"]).filter("a < b").select("a", "b", "shared")
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _with_wider_baskets(wide_items: DataFrame) -> DataFrame:
    """Add the number of ``wider`` baskets that also contain the item, and a ``fingerprint`` of that basket set."""
    window = (
        Window.partitionBy("item")
        .orderBy(F.desc("size"), "basket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hashes = (hash_agg.over(window) for hash_agg in set_fingerprint("basket"))
    return wide_items.withColumns(
        {"wider": F.count("*").over(window), "fingerprint": F.array(*hashes)}
    )


def _generate_candidate_pairs(
    wide_items: DataFrame, min_shared: int, top: int | None, block_size: int
) -> DataFrame:
    """Generate the pairs that could qualify through wide baskets alone, each from its smallest shared basket.

    Both items must then appear in at least ``min_shared - 1`` wider baskets. Partners in the same wider baskets have
    equal co-occurrence counts with any item, so only those with the smallest ids can be among its ``top``.
    """
    items = partners = wide_items.filter(F.col("wider") >= min_shared - 1)
    if top is not None:
        rank = F.row_number().over(
            Window.partitionBy("basket", "fingerprint").orderBy("item")
        )
        partners = partners.withColumn("place", rank).filter(F.col("place") <= top + 1)
    num_blocks = F.ceil(F.col("size") / block_size)
    items = items.select(
        "basket", "item", F.pmod(F.xxhash64("item"), num_blocks).alias("block")
    )
    partners = partners.select(
        "basket",
        F.col("item").alias("partner"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
    )
    pairs = items.join(partners, ["basket", "block"]).filter("item <> partner")
    return pairs.selectExpr("least(item, partner) AS a", "greatest(item, partner) AS b")


def _match_wide_baskets(pairs: DataFrame, wide_items: DataFrame) -> DataFrame:
    """Return one row per pair and wide basket containing both items, by probing the less frequent item's baskets."""
    counted = with_basket_counts(pairs, wide_items, "a", "b")
    probes = counted.selectExpr(
        "if(a_baskets <= b_baskets, a, b) AS item",
        "if(a_baskets <= b_baskets, b, a) AS other",
    )
    candidates = skew_join(probes, wide_items.select("item", "basket"), "item")
    matches = skew_join(
        candidates,
        wide_items.selectExpr("item AS other", "basket"),
        ["other", "basket"],
        "left_semi",
    )
    return matches.selectExpr(
        "least(item, other) AS a", "greatest(item, other) AS b", "1 AS shared"
    )
