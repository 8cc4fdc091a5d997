"""Market basket analysis. A basket is the set of known products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    count_cooccurrences,
    get_top_cooccurring_items,
    with_basket_counts,
)
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.sources.scratch import materialize


def build_basket_items(fact: DataFrame) -> DataFrame:
    """Materialize the distinct (``basket``, ``item``) pairs from the fact table."""
    return materialize(
        fact.selectExpr("order_id AS basket", "product_id AS item")
        .filter("item IS NOT NULL")
        .distinct()
    )


def find_bought_together(
    fact: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the most frequently co-purchased products for each product, with confidence and lift."""
    baskets = build_basket_items(fact)
    top_pairs = with_basket_counts(
        get_top_cooccurring_items(baskets, min_shared, top_n),
        baskets,
        "item",
        "partner",
    )
    return _with_basket_total(top_pairs, baskets).selectExpr(
        "item AS product_id",
        "partner AS partner_id",
        "partner_rank",
        "shared AS shared_orders",
        "shared / item_baskets AS confidence",
        "shared / item_baskets * all_baskets / partner_baskets AS lift",
    )


def find_frequent_product_sets(fact: DataFrame, min_orders: int = 10) -> DataFrame:
    """Return itemsets of two or more products that appear in at least ``min_orders`` orders."""
    itemsets = find_frequent_itemsets(build_basket_items(fact), min_orders)
    return itemsets.selectExpr(
        "items AS product_ids", "size(items) AS set_size", "baskets AS order_count"
    )


def find_affinity_groups(
    products: DataFrame, fact: DataFrame, min_shared: int = 5, min_lift: int = 3
) -> DataFrame:
    """Assign each product to an affinity group: its connected component in the graph of high-lift product pairs."""
    groups = find_item_components(
        build_basket_items(fact), min_shared, min_lift
    ).withColumnRenamed("node", "product_id")
    return products.join(groups, "product_id", "left").selectExpr(
        "product_id",
        "coalesce(component, product_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def find_item_components(
    baskets: DataFrame, min_shared: int, min_lift: int
) -> DataFrame:
    """Find connected components over item pairs with co-occurrence count >= ``min_shared`` and lift >= ``min_lift``."""
    pairs = _with_basket_total(
        with_basket_counts(count_cooccurrences(baskets, min_shared), baskets, "a", "b"),
        baskets,
    )
    observed = F.col("shared").cast("decimal(19,0)") * F.col("all_baskets")
    expected = F.col("a_baskets").cast("decimal(19,0)") * F.col("b_baskets")
    return connected_components(pairs.filter(observed >= expected * min_lift))


def _with_basket_total(df: DataFrame, baskets: DataFrame) -> DataFrame:
    return df.withColumn(
        "all_baskets", baskets.agg(F.count_distinct("basket")).scalar()
    )
