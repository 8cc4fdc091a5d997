"""Personalized recommendations based on groups of frequently co-purchased products.

A product's score is its overall popularity times the customer's affinity for its group, which compares their purchases
in that group with those expected of an average customer. The top-N results are exact without a cross join of customers
and products, because only a customer's most popular unpurchased products can qualify, either overall or within a group
they have purchased from.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_row_number
from tillhouse.reports.baskets import find_item_components
from tillhouse.sources.scratch import materialize

_PAIR_KEYS = ["customer_id", "product_id"]
# Pseudocounts, overall and per group, that smooth scores when purchase history is sparse.
_PRIOR_PURCHASES = 5
_PRIOR_IN_GROUP = 1


def recommend(
    history: DataFrame, length: int = 5, min_shared_orders: int = 5, min_lift: int = 2
) -> DataFrame:
    """Return the top ``length`` unpurchased products per customer, drawing customers and products from ``history``.

    Products are grouped if they co-occur in at least ``min_shared_orders`` orders with a lift of at least ``min_lift``.
    """
    line_items = materialize(history.select("order_id", *_PAIR_KEYS).distinct())
    components = find_item_components(
        line_items.selectExpr("order_id AS basket", "product_id AS item"),
        min_shared_orders,
        min_lift,
    )
    product_groups = components.selectExpr(
        "node AS product_id", "component AS group_id"
    )
    purchases = materialize(
        skew_join(
            line_items.select(*_PAIR_KEYS).distinct(),
            product_groups,
            "product_id",
            "left",
        )
    )
    product_counts = materialize(
        purchases.groupBy("product_id", "group_id").agg(F.count("*").alias("buyers"))
    )
    customer_counts = purchases.groupBy("customer_id").agg(
        F.count("*").alias("purchases")
    )
    customer_group_counts = (
        purchases.dropna()
        .groupBy("customer_id", "group_id")
        .agg(F.count("*").alias("in_group"))
    )
    group_counts = (
        product_counts.dropna()
        .groupBy("group_id")
        .agg(F.sum("buyers").alias("group_buyers"))
    )

    global_group = {"group_id": F.lit("")}
    global_candidates = _get_popular_candidates(
        purchases.withColumns(global_group),
        product_counts.withColumns(global_group),
        length,
    )
    group_candidates = _get_popular_candidates(
        purchases.dropna(), product_counts.dropna(), length
    )
    candidates = global_candidates.union(group_candidates).subtract(
        purchases.select(*_PAIR_KEYS)
    )
    features = skew_join(
        candidates,
        skew_join(product_counts, group_counts, "group_id", "left"),
        "product_id",
    )
    features = skew_join(
        skew_join(features, customer_counts, "customer_id"),
        customer_group_counts,
        ["customer_id", "group_id"],
        "left",
    )
    features = features.withColumn(
        "all_buyers", product_counts.agg(F.sum("buyers")).scalar()
    )

    expected_in_group = F.expr("purchases * (group_buyers / all_buyers)")
    affinity = (F.col("in_group") + _PRIOR_IN_GROUP) / (
        expected_in_group + _PRIOR_IN_GROUP
    )
    score = (
        (F.col("purchases") + _PRIOR_PURCHASES)
        * F.expr("buyers / all_buyers")
        * F.greatest(affinity, F.lit(1))
    )
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    ranked_df = features.withColumn("score", score).select(
        "customer_id", rank.alias("list_rank"), "product_id", "score"
    )
    return ranked_df.filter(F.col("list_rank") <= length)


def backtest(order_mart: DataFrame, cutoff: date) -> DataFrame:
    """Recommend from orders before ``cutoff``, flagging those purchased on or after it as ``bought_later``."""
    orders = materialize(order_mart.select("order_id", "order_date", *_PAIR_KEYS))
    is_before_cutoff = F.col("order_date") < F.lit(cutoff)
    holdout = (
        orders.filter(~is_before_cutoff)
        .select(*_PAIR_KEYS, F.lit(True).alias("bought_later"))
        .distinct()
    )
    recommendations = recommend(orders.filter(is_before_cutoff))
    return (
        recommendations.join(holdout, _PAIR_KEYS, "left")
        .select(*recommendations.columns, "bought_later")
        .fillna(False, ["bought_later"])
    )


def _get_popular_candidates(
    purchases: DataFrame, product_counts: DataFrame, length: int
) -> DataFrame:
    """Return candidate pairs covering each customer's ``length`` most popular unpurchased products per purchased group.

    With products ranked by group and popularity, each of these falls within the group's first ``length`` positions
    or at most ``length`` positions after a purchased product.
    """
    ranked_products, _ = with_row_number(
        product_counts, ["group_id", F.desc("buyers"), "product_id"], "place"
    )
    group_offsets = ranked_products.groupBy("group_id").agg(
        (F.min("place") - 1).alias("top")
    )
    ranked_purchases = skew_join(
        purchases.select(*_PAIR_KEYS),
        skew_join(ranked_products, group_offsets, "group_id"),
        "product_id",
    )
    customer_group_counts = ranked_purchases.groupBy("customer_id", "top").count()
    top_purchases = skew_join(
        ranked_purchases, customer_group_counts, ["customer_id", "top"]
    ).filter(f"place < top + count + {length}")
    start_positions = top_purchases.select("customer_id", "place").union(
        customer_group_counts.select("customer_id", "top")
    )
    candidate_positions = start_positions.selectExpr(
        "customer_id", f"explode(sequence(place + 1, place + {length})) AS place"
    )
    return skew_join(candidate_positions, ranked_products, "place").select(*_PAIR_KEYS)
