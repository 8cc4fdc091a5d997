"""Model training and scoring jobs. Predictive models also return actual outcomes for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    categories,
    customers,
    forecast,
    order_outliers,
    recommender,
)
from tillhouse.plans.shop import REPORT_DATE, open_shop
from tillhouse.reports.customers import compute_rfm_measures


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    shop = open_shop(spark, data_dir)
    return customers.assign_clusters(
        compute_rfm_measures(shop.customers, shop.orders, as_of)
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Predict each customer's probability of placing no order in the 30 days from the cutoff."""
    shop = open_shop(spark, data_dir)
    return customers.predict_churn(shop.customers, shop.orders, shop.activity, cutoff)


def customer_spend_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict each customer's spend in the 90 days from the cutoff."""
    shop = open_shop(spark, data_dir)
    return customers.predict_spend(shop.customers, shop.orders, cutoff)


def personal_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend five unpurchased products per customer, based on their purchase history before the cutoff."""
    return recommender.backtest(open_shop(spark, data_dir).order_mart, cutoff)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast daily revenue per city for the four weeks from ``start``."""
    shop = open_shop(spark, data_dir)
    return forecast.forecast_revenue_by_city(shop.customers, shop.orders, start)


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product categories with a model trained on the names and prices of labeled products."""
    return categories.impute_categories(open_shop(spark, data_dir).products)


def order_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fraud score for each order from its amount, quantities, prices and same-day customer activity."""
    shop = open_shop(spark, data_dir)
    features_df = order_outliers.compute_order_signals(
        shop.orders, shop.items, shop.products, shop.customers, shop.activity
    )
    return order_outliers.score_orders(features_df)
