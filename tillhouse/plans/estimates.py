"""Reports based on approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import USER_ACTIVITY
from tillhouse.plans.shop import open_shop
from tillhouse.reports import estimates
from tillhouse.warehouse import Warehouse


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one sketch per day, and estimate daily, monthly and trailing 30-day active customers from them."""
    sketch_table = Warehouse(spark, warehouse_dir).table(
        "analytics/daily_customer_sketches", "day date, customers binary"
    )
    activity_df = open_shop(spark, data_dir).raw(USER_ACTIVITY)
    sketch_table.replace(
        sketch_table.next_run(), estimates.build_daily_customer_sketches(activity_df)
    )
    return estimates.estimate_active_customers(sketch_table.read())


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer and order counts for each product and category."""
    shop = open_shop(spark, data_dir)
    return estimates.estimate_product_reach(shop.order_mart, shop.products)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month, for setting thresholds."""
    return estimates.estimate_monthly_value_quantiles(open_shop(spark, data_dir).orders)


def approx_top_decile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top decile of orders by amount, without ranking them."""
    return estimates.estimate_top_decile_orders(open_shop(spark, data_dir).orders)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 0.5% of all units sold."""
    return estimates.find_heavy_hitter_products(open_shop(spark, data_dir).items)
