"""Reconcile amounts across layers and between orders and their line items."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import LOADED_AT, PRODUCTS
from tillhouse.functions.times import month_of
from tillhouse.operators.history import join_as_of_day
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.sources.scratch import materialize


def compute_monthly_totals(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, distinct order count and total amount per stage and order month."""
    return union_all(
        df.groupBy(
            F.lit(stage).alias("stage"), month_of("order_date").alias("order_month")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("total_amount").cast("decimal(38,2)").alias("amount_sum"),
        )
        for stage, df in stages.items()
    )


def reconcile_order_totals(
    orders: DataFrame, items: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Compare each order's total with the sum of its items at the valid list prices as of the order date."""
    dated_items = skew_join(items, orders.select("order_id", "order_date"), "order_id")
    line_items = materialize(
        dated_items.select("order_id", "order_date", "product_id", "quantity")
    )
    price_history = raw_products.filter(PRODUCTS.rule.passes).select(
        "product_id", LOADED_AT, "price"
    )
    priced_items = join_as_of_day(
        line_items, price_history, "product_id", "order_date", LOADED_AT
    )
    item_totals = priced_items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.expr("count_if(price IS NULL) AS unpriced_items"),
        F.expr("cast(sum(quantity * price) AS decimal(38,2)) AS priced_amount"),
    )
    difference = F.col("difference")
    status = (
        F.when(F.col("item_count") == 0, "NO_ITEMS")
        .when(F.col("unpriced_items") > 0, "UNPRICED")
        .when(difference == 0, "MATCH")
        .when(difference > 0, "OVER")
        .otherwise("UNDER")
    )
    return (
        orders.select("order_id", "total_amount")
        .join(item_totals, "order_id", "left")
        .fillna(0, ["item_count", "unpriced_items"])
        .withColumn(
            "list_amount", F.expr("if(unpriced_items = 0, priced_amount, NULL)")
        )
        .withColumn(
            "difference", F.expr("cast(total_amount - list_amount AS decimal(38,2))")
        )
        .withColumn("status", status)
        .drop("priced_amount")
    )
