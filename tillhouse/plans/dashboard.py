"""Reports on sales, customers, user activity and market baskets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import analytics, marts
from tillhouse.plans.shop import REPORT_DATE, open_shop
from tillhouse.reports import activity, baskets, customers, sales
from tillhouse.sources.scratch import materialize


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall KPIs: revenue, order count, customer count and average order value."""
    shop = open_shop(spark, data_dir)
    return sales.compute_kpi_totals(shop.customer_mart, shop.sales)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and buyers by day, month, quarter and year, with a prior-period comparison."""
    shop = open_shop(spark, data_dir)
    return sales.compute_revenue_trend(shop.customer_mart, shop.sales)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue, with individual and cumulative revenue share."""
    shop = open_shop(spark, data_dir)
    return sales.compute_product_performance(
        analytics.sales_insights(
            shop.dim_products, marts.daily_product_sales(shop.fact)
        )
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best sellers per category and month, including ties."""
    shop = open_shop(spark, data_dir)
    return sales.get_top_products_per_category(shop.dim_products, shop.fact)


def revenue_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by city and category with subtotals, allocating each order's total across its items."""
    shop = open_shop(spark, data_dir)
    return sales.compute_revenue_by_city_category(
        shop.order_mart, shop.customers, shop.products
    )


def segment_distribution(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the size, spend and churn of each customer segment."""
    totals_df = analytics.impute_missing_spend(
        materialize(open_shop(spark, data_dir).customer_totals)
    )
    return customers.compute_segment_distribution(totals_df, as_of)


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 1, 1),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Count customer transitions between value segments from ``since`` to ``as_of``, with spend over that period."""
    shop = open_shop(spark, data_dir)
    return customers.compute_segment_migration(shop.customers, shop.sales, since, as_of)


def monthly_churn_trend(
    spark: SparkSession,
    data_dir: str,
    first_check: date = date(2023, 2, 1),
    last_check: date = REPORT_DATE,
) -> DataFrame:
    """Count churned, newly churned and reactivated customers at the start of each month."""
    shop = open_shop(spark, data_dir)
    return customers.compute_monthly_churn_trend(
        shop.customers, shop.sales, first_check, last_check
    )


def churn_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    limits: Sequence[int] = (15, 30, 45, 60, 90, 120, 180),
) -> DataFrame:
    """Count reactivated customers for each inactivity threshold in ``limits`` (days), to tune the churn rule."""
    shop = open_shop(spark, data_dir)
    return customers.churn_rule_backtest(shop.customers, shop.sales, as_of, limits)


def best_seller_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Count, per product, the best-seller recommendations made at the cutoff that were later purchased."""
    shop = open_shop(spark, data_dir)
    return customers.backtest_best_sellers(shop.dim_products, shop.fact, cutoff)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each signup-month cohort."""
    shop = open_shop(spark, data_dir)
    return customers.compute_cohort_retention(shop.customers, shop.orders)


def win_back_list(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List valuable customers who have churned, each with one recommended best seller."""
    shop = open_shop(spark, data_dir)
    sales_df = materialize(
        shop.fact.drop("order_item_id").filter("product_id IS NOT NULL")
    )
    totals_df = materialize(
        analytics.customer_totals(shop.customer_mart, marts.weighted_orders(sales_df))
    )
    return customers.win_back_list(
        totals_df, analytics.best_sellers(shop.dim_products, sales_df), sales_df, as_of
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM), relative to all others."""
    shop = open_shop(spark, data_dir)
    return customers.compute_rfm_scores(
        customers.compute_rfm_measures(shop.customers, shop.orders, as_of)
    )


def customer_engagement(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarize each customer's activity and classify them as buying, browsing only or dormant."""
    shop = open_shop(spark, data_dir)
    return activity.compute_engagement(
        shop.customers, shop.orders, shop.activity, as_of
    )


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's activity, starting a new session after more than 30 minutes of inactivity."""
    return activity.sessionize_activity(open_shop(spark, data_dir).activity)


def activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel: browse, cart, checkout and recorded order."""
    shop = open_shop(spark, data_dir)
    return activity.compute_daily_funnel(shop.activity, shop.orders)


def bought_together_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products most often purchased in the same order."""
    return baskets.find_bought_together(open_shop(spark, data_dir).fact)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets with a minimum support of ten orders, as candidates for product bundles."""
    return baskets.find_frequent_product_sets(open_shop(spark, data_dir).fact)


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of products that are co-purchased more often than expected by chance."""
    shop = open_shop(spark, data_dir)
    return baskets.find_affinity_groups(shop.products, shop.fact)
