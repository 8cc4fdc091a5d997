"""Tests that logging a few failures among many valid rows does not shuffle the valid rows."""

from datetime import datetime

from tests.support import create_raw_df, collect_sorted_rows
from tillhouse import workflow
from tillhouse.feeds import CUSTOMERS, FEEDS, LOADED_AT, ORDERS
from tillhouse.layers.exception_log import log_failures_by_load
from tillhouse.sources.scratch import materialize

NUM_ROWS = 20_000
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "32k"}


def customers_and_orders(spark):
    """Create one order per customer. Customer 1 is missing, customer 2 arrives a day late, and order 3 is negative."""
    ids_df = spark.range(NUM_ROWS)
    timestamp_template = "make_timestamp_ntz(2024, 1, {}, 0, 0, 0)"
    customer_exprs = (
        "'name'",
        "'city'",
        "date(NULL)",
        timestamp_template.format("if(id = 2, 2, 1)"),
    )
    customers_df = ids_df.filter("id <> 1").selectExpr(
        "md5(string(id))", *customer_exprs
    )
    amount_expr = "cast(if(id = 3, -1, 1) AS decimal(10,2))"
    orders_df = ids_df.selectExpr(
        "string(id)",
        "md5(string(id))",
        "date(NULL)",
        amount_expr,
        timestamp_template.format(1),
    )
    return customers_df.toDF(*CUSTOMERS.columns, LOADED_AT), orders_df.toDF(
        *ORDERS.columns, LOADED_AT
    )


def test_per_load_logging_does_not_shuffle_valid_rows(
    spark, warehouse, configure, write_plans
):
    configure(LOW_BROADCAST_THRESHOLD_CONF)
    customers_df, orders_df = customers_and_orders(spark)
    warehouse.validated(CUSTOMERS).write(1, customers_df)
    warehouse.validated(ORDERS).write(1, orders_df.filter(ORDERS.rule.passes))
    log_failures_by_load(
        warehouse, 1, {ORDERS: materialize(orders_df)}, datetime(2025, 1, 1)
    )

    logged_failures = collect_sorted_rows(
        warehouse.dq_exception_log.read(), "business_key", "error_type"
    )
    assert logged_failures == [
        ("1", "REFERENCE"),
        ("2", "REFERENCE"),
        ("3", "VALUE_CHECK"),
    ]
    assert "Exchange hashpartitioning" not in write_plans("dq_exception_log")


def test_full_run_logging_does_not_shuffle_valid_rows(
    spark, warehouse, configure, write_plans
):
    configure(LOW_BROADCAST_THRESHOLD_CONF)
    empty_dfs = {feed: create_raw_df(spark, feed, []) for feed in FEEDS}
    workflow.backfill_raw(
        warehouse,
        empty_dfs | dict(zip((CUSTOMERS, ORDERS), customers_and_orders(spark))),
    )
    workflow.validate(warehouse, datetime(2025, 1, 1))

    logged_failures = collect_sorted_rows(
        warehouse.dq_exception_log.read(), "business_key", "error_type"
    )
    assert logged_failures == [("1", "REFERENCE"), ("3", "VALUE_CHECK")]
    assert "Exchange hashpartitioning" not in write_plans("dq_exception_log")
