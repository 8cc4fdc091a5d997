"""Build the five reporting marts from the star schema and the anomaly log.

The fact table repeats an order's amount on each item, and by default the marts sum the repeated amounts. Customer
metrics are still computed from one row per order, whose ``weight`` is the number of times its amount is counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, ORDERS
from tillhouse.operators.history import CURRENT, END, START


def customer_mart(dim_customers: DataFrame) -> DataFrame:
    """Return the current version of each customer."""
    return dim_customers.filter(CURRENT).select(
        "customer_sk", *CUSTOMERS.columns, START, END, CURRENT
    )


def order_mart(fact: DataFrame) -> DataFrame:
    """Return fact rows with a known customer and product. The fact table has their ids, so no join is needed."""
    matched = fact.filter("customer_id IS NOT NULL AND product_id IS NOT NULL").drop(
        "customer_sk", "product_sk"
    )
    return matched.withColumn(
        "price_per_unit", F.try_divide(F.col("total_amount").cast("double"), "quantity")
    )


def product_mart(dim_products: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Join each product to its :func:`daily_product_sales`. Unsold products get one row with a null date."""
    products = dim_products.select("product_id", "product_name", "category")
    return products.join(daily_sales, "product_id", "left").fillna(0, ["total_orders"])


def customer_activity_mart(
    dim_customers: DataFrame, orders: DataFrame, all_versions: bool = False
) -> DataFrame:
    """Aggregate weighted orders into order count, spend and average order value per customer and day.

    Customers without orders get one row with a null date. With ``all_versions``, each historical name and city of a
    customer is listed with the orders that reference it.
    """
    if all_versions:
        spend = aggregate_spend(orders, ["customer_sk", "order_date"])
        sums = (F.sum(name).alias(name) for name in ("orders", "amount", "weight"))
        versions = dim_customers.join(spend, "customer_sk", "left")
        daily_activity = versions.groupBy(
            "customer_id", "name", "city", "order_date"
        ).agg(*sums)
    else:
        spend = aggregate_spend(orders, ["customer_id", "order_date"])
        daily_activity = customer_mart(dim_customers).join(spend, "customer_id", "left")
    return daily_activity.selectExpr(
        "customer_id",
        "name",
        "city",
        "order_date AS activity_date",
        "coalesce(orders, 0) AS total_orders",
        "amount AS total_spent",
        "double(amount) / weight AS avg_order_value",
    )


def anomaly_mart(anomaly_log: DataFrame) -> DataFrame:
    """Return the anomaly log with a 0/1 indicator that reports can sum."""
    return anomaly_log.withColumn(
        "anomaly_indicator", F.col("anomaly_flag").eqNullSafe("YES").cast("int")
    )


def daily_product_sales(fact: DataFrame, count_orders_once: bool = False) -> DataFrame:
    """Aggregate order count, units sold and revenue per product and day.

    Pre-aggregating by order reduces skew from best-selling products and avoids a distinct count.
    """
    per_order = (
        fact.filter("product_id IS NOT NULL")
        .groupBy("order_id", "product_id", F.col("order_date").alias("sales_date"))
        .agg(
            F.sum("quantity").alias("units"),
            (F.max if count_orders_once else F.sum)("total_amount").alias("amount"),
        )
    )
    return per_order.groupBy("product_id", "sales_date").agg(
        F.count("*").alias("total_orders"),
        F.sum("units").alias("total_quantity_sold"),
        F.sum("amount").cast("decimal(38,2)").alias("total_revenue"),
    )


def weighted_orders(fact: DataFrame, count_orders_once: bool = False) -> DataFrame:
    """Aggregate the fact table or order mart to one row per order.

    ``weight`` is the order's row count, or 1 with ``count_orders_once``.
    """
    header_columns = [
        name for name in fact.columns if name in ("customer_sk", *ORDERS.columns)
    ]
    return fact.groupBy(*header_columns).agg(
        (F.lit(1) if count_orders_once else F.count("*")).alias("weight")
    )


def weighted_by_items(orders: DataFrame, items: DataFrame, how: str) -> DataFrame:
    """Weight orders like :func:`weighted_orders`, joining only item counts instead of building the fact table.

    ``how`` is "left" to keep orders without items, with a weight of 1, or "inner" to drop them.
    """
    item_counts = items.groupBy("order_id").agg(F.count("*").alias("weight"))
    return (
        orders.select(*ORDERS.columns)
        .join(item_counts, "order_id", how)
        .fillna(1, ["weight"])
    )


def aggregate_spend(
    orders: DataFrame, keys: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Aggregate weighted orders by ``keys`` into an order count, ``weight``, weighted ``amount`` and ``last_date``.

    The columns in ``summed`` are also totaled, without weighting.
    """
    return orders.groupBy(*keys).agg(
        F.count("*").alias("orders"),
        F.sum(F.col("total_amount") * F.col("weight"))
        .cast("decimal(38,2)")
        .alias("amount"),
        F.max("order_date").alias("last_date"),
        *(F.sum(name).alias(name) for name in ("weight", *summed)),
    )
