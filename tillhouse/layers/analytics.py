"""The five analytics views: customer profile, segments, product sales, churn and recommendations.

Several functions take ``sales_df``: one row per order with a known product, weighted as described in :mod:`.marts`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS
from tillhouse.layers.marts import aggregate_spend
from tillhouse.operators.joins import filter_by_keys, cross_join_choices
from tillhouse.operators.ranking import overall_top_with_ties
from tillhouse.sources.scratch import materialize

# Days of inactivity after which a customer has churned, and the customer segment thresholds.
CHURN_DAYS = 30
MEDIUM_VALUE_THRESHOLD = 5000
HIGH_VALUE_THRESHOLD = 10000
FREQUENT_ORDER_THRESHOLD = 10


def customer_totals(
    customer_mart_df: DataFrame, sales_df: DataFrame, summed: Sequence[str] = ()
) -> DataFrame:
    """Aggregate order count and spend per customer.

    For customers without orders, spend is null and the last order date falls back to the signup date.
    """
    return customer_mart_df.join(
        aggregate_spend(sales_df, ["customer_id"], summed), "customer_id", "left"
    ).selectExpr(
        *CUSTOMERS.columns,
        "coalesce(orders, 0) AS total_orders",
        "double(amount) AS total_spent",
        "double(amount) / weight AS avg_order_value",
        "coalesce(last_date, signup_date) AS last_order_date",
        *summed,
    )


def impute_missing_spend(totals_df: DataFrame) -> DataFrame:
    """Impute missing spend metrics with the unweighted means of customers with orders. Scans ``totals_df`` twice."""
    # Sum as decimals so that floating-point error cannot push the mean across a segment boundary.
    spend_sum = F.sum(F.col("total_spent").cast("decimal(38,2)")).cast("double")
    mean_spend = F.try_divide(spend_sum, F.count("total_spent"))
    means = F.struct(mean_spend.alias("spent"), F.avg("avg_order_value").alias("value"))
    return (
        totals_df.withColumn("means", totals_df.agg(means).scalar())
        .withColumn("total_spent", F.coalesce("total_spent", "means.spent"))
        .withColumn("avg_order_value", F.coalesce("avg_order_value", "means.value"))
        .drop("means")
    )


def customer_360(
    customer_mart_df: DataFrame,
    sales_df: DataFrame,
    anomalies_df: DataFrame,
    by_business_key: bool = False,
) -> DataFrame:
    """Return :func:`customer_totals` with the number of anomalies on each customer's orders.

    Anomalies are aggregated before the join to avoid fan-out and inflated sums.
    ``by_business_key`` instead reproduces a direct join on the customer ID: any anomaly whose business key happens
    to match is counted, and total spend is added once per match.
    """
    join_key = "customer_id" if by_business_key else "order_id"
    counts_df = anomalies_df.groupBy(F.col("business_key").alias(join_key)).agg(
        F.count("*").alias("anomaly_count")
    )
    if by_business_key:
        profiles_df = customer_totals(customer_mart_df, sales_df).join(
            counts_df, join_key, "left"
        )
        profiles_df = profiles_df.withColumn(
            "total_spent", F.expr("total_spent * coalesce(anomaly_count, 1)")
        )
    else:
        profiles_df = customer_totals(
            customer_mart_df,
            sales_df.join(counts_df, join_key, "left"),
            summed=["anomaly_count"],
        )
    return profiles_df.fillna(0, ["anomaly_count"])


def value_segment(
    total_spent: Column,
    medium_threshold: int = MEDIUM_VALUE_THRESHOLD,
    high_threshold: int = HIGH_VALUE_THRESHOLD,
) -> Column:
    """Map total spend to a value segment. The medium segment includes both thresholds, and null maps to low."""
    return (
        F.when(total_spent > high_threshold, "HIGH VALUE")
        .when(total_spent >= medium_threshold, "MEDIUM VALUE")
        .otherwise("LOW VALUE")
    )


def with_segments(
    totals_df: DataFrame,
    medium_threshold: int = MEDIUM_VALUE_THRESHOLD,
    high_threshold: int = HIGH_VALUE_THRESHOLD,
    frequent_threshold: int = FREQUENT_ORDER_THRESHOLD,
) -> DataFrame:
    """Add ``value_segment`` by spend and ``frequency_segment`` by number of orders."""
    value = value_segment(F.col("total_spent"), medium_threshold, high_threshold)
    frequency = F.when(
        F.col("total_orders") >= frequent_threshold, "FREQUENT"
    ).otherwise("OCCASIONAL")
    return totals_df.withColumns(
        {"value_segment": value, "frequency_segment": frequency}
    )


def with_churn(
    totals_df: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add ``days_inactive`` and ``churn_status``. Customers with a null ``last_order_date`` count as active."""
    days_inactive = F.date_diff(F.lit(as_of), "last_order_date")
    status = F.when(days_inactive > churn_days, "CHURNED").otherwise("ACTIVE")
    return totals_df.withColumns(
        {"days_inactive": days_inactive, "churn_status": status}
    )


def customer_segmentation(totals_df: DataFrame) -> DataFrame:
    """Return each customer's value and frequency segments."""
    columns = (
        "customer_id",
        "name",
        "total_orders",
        "total_spent",
        "value_segment",
        "frequency_segment",
    )
    return with_segments(totals_df).select(*columns)


def churn_customers(
    totals_df: DataFrame, as_of: date, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return each customer's churn status on the ``as_of`` date."""
    columns = (
        "customer_id",
        "name",
        "last_order_date",
        "days_inactive",
        "churn_status",
    )
    return with_churn(totals_df, as_of, churn_days).select(*columns)


def sales_insights(dim_products_df: DataFrame, daily_sales_df: DataFrame) -> DataFrame:
    """Return each product's units, revenue and average revenue per day with sales. All are null for unsold products."""
    totals_df = daily_sales_df.groupBy("product_id").agg(
        F.sum("total_quantity_sold").alias("total_quantity"),
        F.sum("total_revenue").alias("total_revenue"),
        (F.sum("total_revenue").cast("double") / F.count("*")).alias(
            "avg_revenue_per_day"
        ),
    )
    return dim_products_df.select("product_id", "product_name", "category").join(
        totals_df, "product_id", "left"
    )


def best_sellers(
    dim_products_df: DataFrame,
    fact_df: DataFrame,
    k: int = 5,
    unsold_rank_first: bool = False,
    lazily: bool = False,
) -> DataFrame:
    """Return the top ``k`` products by ``units`` sold, including ties. ``lazily`` skips materialization."""
    sold_df = (
        fact_df.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    sold_df = sold_df if lazily else materialize(sold_df)
    if not unsold_rank_first:
        return overall_top_with_ties(sold_df, k, "units")
    unsold_df = (
        dim_products_df.select("product_id")
        .join(sold_df, "product_id", "left")
        .filter("units IS NULL")
    )
    return unsold_df.unionByName(
        overall_top_with_ties(
            sold_df, k, "units", taken=unsold_df.agg(F.count("*")).scalar()
        )
    )


def recommendations(
    customer_mart_df: DataFrame,
    best_sellers_df: DataFrame,
    fact_df: DataFrame,
    lazily: bool = False,
) -> DataFrame:
    """Recommend the :func:`best_sellers` each customer has not purchased. Excluded products are not replaced."""
    join_keys = ["customer_id", "product_id"]
    customers_df = customer_mart_df.select("customer_id")
    purchased_df = filter_by_keys(
        fact_df.select(*join_keys), best_sellers_df, "product_id"
    ).distinct()
    candidates_df = (
        cross_join_choices(customers_df, best_sellers_df, broadcast_bytes=0)
        if lazily
        else cross_join_choices(customers_df, best_sellers_df)
    )
    return candidates_df.join(purchased_df, join_keys, "left_anti").selectExpr(
        "customer_id", "product_id AS recommended_product"
    )
