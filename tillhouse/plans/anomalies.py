"""Anomaly detection, logging and monitoring."""

from __future__ import annotations

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import detection
from tillhouse.layers.anomalies import DETECTION_COLUMNS
from tillhouse.layers.anomaly_log import log_anomaly_changes, standing_findings
from tillhouse.layers.marts import anomaly_mart
from tillhouse.plans.shop import RUN_TIME, open_shop, find_existing_warehouse
from tillhouse.reports import outliers
from tillhouse.shop import StoredShop
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.warehouse import Warehouse


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Log fact rows that have a high amount or quantity or are in the top decile, and return the anomaly log."""
    if warehouse := find_existing_warehouse(spark, warehouse_dir):
        detection.run_anomaly_detection(warehouse, run_time)
        return detection.logged_order_anomalies(warehouse)
    shop = open_shop(spark, data_dir)
    if (
        isinstance(shop, StoredShop)
        and not warehouse_dir
        and detection.is_up_to_date(shop.warehouse)
    ):
        return shop.findings()
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope():
        detection.detect_fact_anomalies(
            warehouse, shop.reusable(shop.fact.select(*DETECTION_COLUMNS)), run_time
        )
    return detection.logged_order_anomalies(warehouse)


def anomaly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly count and share of orders flagged, per rule and order month."""
    shop = open_shop(spark, data_dir)
    return outliers.summarize_monthly_anomalies(
        anomaly_mart(shop.findings()), shop.orders
    )


def anomaly_high_customer_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Check each customer's activity and order counts, and log the customers with unusually high counts."""
    shop = open_shop(spark, data_dir)
    return detection.detect_customer_anomalies(
        Warehouse(spark, warehouse_dir), shop.orders, shop.activity, run_time
    )


def anomaly_quantity_per_product(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Log order items with a high quantity for their product, and return each product's threshold and anomaly count."""
    items = materialize(
        open_shop(spark, data_dir).items.select(
            "order_item_id", "product_id", "quantity"
        )
    )
    warehouse = Warehouse(spark, warehouse_dir)
    detector = "product_quantity"
    baselines = outliers.compute_quantity_baselines(items)
    log_anomaly_changes(
        warehouse,
        detector,
        outliers.find_quantity_anomalies(items, baselines),
        run_time,
    )
    return outliers.with_anomaly_counts(
        baselines, standing_findings(warehouse, detector)
    )


def anomaly_order_vs_own_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are far larger than the same customer's orders on earlier days."""
    return outliers.find_orders_above_customer_baseline(
        open_shop(spark, data_dir).orders
    )


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate orders: same customer, date and amount as an earlier order, but a different id."""
    return outliers.find_duplicate_orders(open_shop(spark, data_dir).orders)


def order_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by amount and split them into exact deciles."""
    return outliers.compute_value_deciles(open_shop(spark, data_dir).orders)


def anomaly_sigma_clipping(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sigma-clip orders until no outlier masks a smaller one, store the clipped orders, and return per-pass stats."""
    orders = materialize(open_shop(spark, data_dir).orders)
    passes = outliers.run_sigma_clipping(orders)
    clipped_table = Warehouse(spark, warehouse_dir).clipped_orders
    clipped_table.replace(
        clipped_table.next_run(), outliers.clipped_orders(orders, passes)
    )
    schema = "round_no int, orders_in bigint, mean_amount double, threshold_value double, orders_removed bigint"
    return spark.createDataFrame([astuple(pass_stats) for pass_stats in passes], schema)
