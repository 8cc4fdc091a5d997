"""Mart and analytics views. Each is also registered as a temp view of the same name for use in Spark SQL."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import marts
from tillhouse.plans.anomalies import detect_anomalies
from tillhouse.plans.shop import REPORT_DATE, RUN_TIME, open_shop
from tillhouse.views import Views


def customer_mart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the current version of each customer."""
    return _publish_view(
        "customer_mart", Views(open_shop(spark, data_dir, run_time)).customer_mart()
    )


def order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items that have a matching order, customer and product, with their unit price."""
    return _publish_view("order_mart", Views(open_shop(spark, data_dir)).order_mart())


def product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, units and revenue per product and day, including unsold products."""
    return _publish_view(
        "product_mart", Views(open_shop(spark, data_dir)).product_mart()
    )


def customer_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, spend and average order value per customer and day, including customers without orders."""
    return _publish_view(
        "customer_activity_mart",
        Views(open_shop(spark, data_dir)).customer_activity_mart(),
    )


def anomaly_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return the persisted anomaly log with a numeric indicator column."""
    return _publish_view(
        "anomaly_mart",
        marts.anomaly_mart(detect_anomalies(spark, data_dir, warehouse_dir, run_time)),
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders, spend, last order and anomalies, imputing missing values from global means."""
    return _publish_view(
        "customer_360", Views(open_shop(spark, data_dir)).customer_360()
    )


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by spend and by order count."""
    return _publish_view(
        "customer_segmentation",
        Views(open_shop(spark, data_dir)).customer_segmentation(),
    )


def sales_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's units, revenue and average revenue per day with sales."""
    return _publish_view(
        "sales_insights", Views(open_shop(spark, data_dir)).sales_insights()
    )


def churn_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Identify customers who have not ordered for more than 30 days."""
    return _publish_view(
        "churn_customers", Views(open_shop(spark, data_dir)).churn_customers(as_of)
    )


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five best sellers to each customer, excluding products they have already bought."""
    return _publish_view(
        "recommendations", Views(open_shop(spark, data_dir)).recommendations()
    )


def _publish_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
