"""Jobs that validate the raw tables and report on data quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import workflow
from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)
from tillhouse.layers.exception_log import build_exception_records
from tillhouse.layers.marts import order_mart
from tillhouse.layers.validation import (
    get_latest_rows,
    insert_unseen,
    get_valid_rows,
    validate_new_rows,
)
from tillhouse.operators.joins import union_all
from tillhouse.options import Options
from tillhouse.plans.shop import (
    RUN_TIME,
    SECOND_RUN_FROM,
    open_shop,
    find_existing_warehouse,
)
from tillhouse.reports import deliveries, quality, reconciliation
from tillhouse.sources.run_table import RUN
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.warehouse import Warehouse


def validate_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest row per customer to the validated layer if it has a name."""
    return _validate_feed(spark, data_dir, warehouse_dir, CUSTOMERS)


def validate_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest row per product to the validated layer if its price is positive."""
    return _validate_feed(spark, data_dir, warehouse_dir, PRODUCTS)


def validate_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest row per order to the validated layer if its amount is non-null and non-negative."""
    return _validate_feed(spark, data_dir, warehouse_dir, ORDERS)


def validate_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest row per order item to the validated layer if its quantity is positive."""
    return _validate_feed(spark, data_dir, warehouse_dir, ORDER_ITEMS)


def validate_user_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the latest row per activity event to the validated layer if it has a timestamp."""
    return _validate_feed(spark, data_dir, warehouse_dir, USER_ACTIVITY)


def validate_all_feeds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    split_at: datetime = SECOND_RUN_FROM,
) -> DataFrame:
    """Validate all feeds in three runs and return each run's row counts.

    The first two runs process one batch each. The third has no new rows, so it rereads the feeds.
    """
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir, Options(reread_idle_feeds=True))
    warehouse.record_input("validate_all_feeds", shop.raw_tables().values(), split_at)
    raw_tables = {
        feed: union_all(
            df.withColumn(RUN, F.lit(run))
            for run, df in shop.two_batches(feed, split_at).items()
        )
        for feed in FEEDS
    }
    history_table = warehouse.validation_history
    for run in range(history_table.next_run(), 4):
        with scratch_scope():
            validate_new_rows(
                warehouse, run, raw_tables, finished=history_table.last_run()
            )
    counts_df = history_table.written()
    return counts_df.select(F.col(RUN).cast("int"), *counts_df.drop(RUN).columns)


def orders_insert_only_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    split_at: datetime = SECOND_RUN_FROM,
) -> DataFrame:
    """Merge two order batches into the validated table (insert-only); return each order with the run that added it."""
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.record_input("orders_insert_only_merge", [shop.raw(ORDERS)], split_at)
    for run, batch_df in shop.two_batches(ORDERS, split_at).items():
        insert_unseen(warehouse, ORDERS, run, get_valid_rows(batch_df, ORDERS))
    return warehouse.validated(ORDERS).written().withColumn(RUN, F.col(RUN).cast("int"))


def dq_exception_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Log every failed null, value and foreign-key check. Records are stored as VARIANT and returned as JSON."""
    if warehouse := find_existing_warehouse(spark, warehouse_dir):
        workflow.validate(warehouse, run_time)
    else:
        shop = open_shop(spark, data_dir)
        warehouse = Warehouse(spark, warehouse_dir)
        raw_tables = shop.raw_tables()
        parent_tables = {
            CUSTOMERS: shop.customers,
            PRODUCTS: shop.products,
            ORDERS: shop.orders,
        }
        warehouse.record_input("dq_exception_log", raw_tables.values())
        exception_dfs = (
            build_exception_records(
                feed, df, get_latest_rows(df, feed), parent_tables, run_time
            )
            for feed, df in raw_tables.items()
        )
        warehouse.dq_exception_log.write(1, union_all(exception_dfs))
    return warehouse.dq_exception_log.read().withColumn(
        "error_record", F.to_json("error_record")
    )


def dq_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-key, superseded, rejected and accepted rows per feed and load date."""
    return quality.build_daily_summary(open_shop(spark, data_dir).raw_tables())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, orders and products that valid rows reference but that were rejected or never received."""
    return quality.find_missing_parents(open_shop(spark, data_dir).raw_tables())


def late_parent_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays of late-arriving customers, orders and products, to decide when to investigate an orphan."""
    return quality.summarize_parent_delays(open_shop(spark, data_dir).raw_tables())


def key_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign keys that match as is or only after ID normalization, to decide whether to enable it."""
    return quality.count_foreign_key_matches(open_shop(spark, data_dir).raw_tables())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and whether the row chosen during deduplication affects the result."""
    return quality.summarize_duplicate_keys(open_shop(spark, data_dir).raw_tables())


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose later corrections are ignored by the insert-only validated layer, with the affected columns."""
    return quality.find_ignored_corrections(open_shop(spark, data_dir).raw_tables())


def feed_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily row count with its day-of-week baseline to detect missing or duplicate deliveries."""
    return deliveries.compute_daily_volumes(open_shop(spark, data_dir).raw_tables())


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and length for every raw column, to inform data quality rules."""
    return quality.profile_columns(open_shop(spark, data_dir).raw_tables())


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag for orders and activity events, to determine when a day's data is complete."""
    return quality.compute_ingestion_lag(
        open_shop(spark, data_dir).raw_tables([ORDERS, USER_ACTIVITY])
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order counts and amounts across layers to locate data loss or double counting."""
    shop = open_shop(spark, data_dir)
    fact_df = materialize(shop.fact.drop("order_item_id"))
    layer_dfs = {
        "raw": shop.raw(ORDERS),
        "validated": shop.orders,
        "fact": fact_df,
        "mart": order_mart(fact_df),
    }
    return reconciliation.compute_monthly_totals(layer_dfs)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total with its line items, using list prices as of the order date."""
    shop = open_shop(spark, data_dir)
    return reconciliation.reconcile_order_totals(
        shop.orders, shop.items, shop.raw(PRODUCTS)
    )


def _validate_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, feed: Feed
) -> DataFrame:
    if warehouse := find_existing_warehouse(spark, warehouse_dir):
        workflow.validate(warehouse, RUN_TIME)
    else:
        warehouse = Warehouse(spark, warehouse_dir)
        valid_df = get_valid_rows(open_shop(spark, data_dir).raw(feed), feed)
        insert_unseen(warehouse, feed, warehouse.validated(feed).next_run(), valid_df)
    return warehouse.validated(feed).read()
