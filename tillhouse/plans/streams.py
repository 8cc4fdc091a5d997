"""Streaming jobs that replay the raw export in several batches, restarting the queries after each."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.detection import logged_order_anomalies
from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, USER_ACTIVITY
from tillhouse.layers.anomalies import with_anomaly_flags
from tillhouse.plans.shop import open_shop
from tillhouse.streaming import activity, layers, orders
from tillhouse.streaming.order_matching import OrderMatchingJob
from tillhouse.streaming.replay import DEFAULT_DELIVERIES, replay
from tillhouse.warehouse import Warehouse


def stream_task_chain(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Validate, curate and detect anomalies as raw rows arrive; return the final fact table with anomaly flags."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_query = partial(layers.start_task_chain, log_exceptions=False)
    replay(warehouse, open_shop(spark, data_dir).raw_tables(), start_query, deliveries)
    fact_df = warehouse.fact_orders.read().drop("customer_sk", "product_sk")
    return with_anomaly_flags(fact_df, logged_order_anomalies(warehouse))


def stream_exception_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Run the task chain with exception logging so that every rejected row is auditable; return the failed checks."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        warehouse,
        open_shop(spark, data_dir).raw_tables(),
        layers.start_task_chain,
        deliveries,
    )
    check_columns = ("source_table", "business_key", "error_type", "error_column")
    return warehouse.dq_exception_log.read().selectExpr(
        *check_columns, "to_json(error_record) AS error_record", "loaded_at"
    )


def stream_validate_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Validate orders as they arrive, keeping the first valid row per order."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_query = partial(layers.start_validation, feed=ORDERS)
    replay(
        warehouse,
        open_shop(spark, data_dir).raw_tables([ORDERS]),
        start_query,
        deliveries,
    )
    return warehouse.validated(ORDERS).read()


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain the SCD Type 2 customer dimension as customer rows arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        warehouse,
        open_shop(spark, data_dir).raw_tables([CUSTOMERS]),
        layers.start_customer_history,
        deliveries,
    )
    return warehouse.dim_customers.read()


def stream_product_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Upsert product rows into the product dimension as they arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        warehouse,
        open_shop(spark, data_dir).raw_tables([PRODUCTS]),
        layers.start_product_upsert,
        deliveries,
    )
    return warehouse.dim_products.read()


def stream_activity_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Deduplicate activity events by ID, retaining state for only seven days."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        warehouse,
        open_shop(spark, data_dir).raw_tables([USER_ACTIVITY]),
        activity.start_activity_dedup,
        deliveries,
    )
    return activity.get_deduplicated_activity_table(warehouse).read()


def stream_activity_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Alert on customers with ten or more activity events in a ten-minute window."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        warehouse,
        open_shop(spark, data_dir).raw_tables([USER_ACTIVITY]),
        activity.start_burst_alerts,
        deliveries,
    )
    return activity.get_activity_bursts_table(warehouse).read()


def stream_order_item_match(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Join orders to items loaded within one day of them, and report unmatched orders."""
    matching_job = OrderMatchingJob(Warehouse(spark, warehouse_dir))
    raw_tables = open_shop(spark, data_dir).raw_tables([ORDERS, ORDER_ITEMS])
    replay(
        matching_job.warehouse, raw_tables, lambda _: matching_job.start(), deliveries
    )
    return matching_job.result()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain daily revenue, accounting for late-arriving, corrected and invalidated orders."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        warehouse,
        open_shop(spark, data_dir).raw_tables([ORDERS]),
        orders.start_daily_revenue,
        deliveries,
    )
    return orders.get_daily_revenue_table(warehouse).read()


def stream_order_value_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Flag high-value orders on arrival, using all orders accepted on earlier days as the baseline."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        warehouse,
        open_shop(spark, data_dir).raw_tables([ORDERS]),
        orders.start_value_alerts,
        deliveries,
    )
    return orders.read_value_alerts(warehouse)
