import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.corner_shop import (
    FIRST_DELIVERY,
    FIRST_RUN,
    SECOND_DELIVERY,
    SECOND_RUN,
    write_delivery,
)
from tests.support import collect_sorted_rows
from tillhouse import catalog, workflow
from tillhouse.feeds import ORDERS
from tillhouse.layers.anomaly_log import findings_by_run
from tillhouse.reports.integrity import run_integrity_checks
from tillhouse.sources.run_table import RunTable


def test_late_arriving_rows_rewrite_only_affected_orders_in_fact_table(loaded):
    columns = ("order_id", "order_item_id", "customer_id", "product_id")
    unchanged_rows = [("1", "1", "1", "1"), ("1", "2", "1", "2"), ("2", "3", None, "1")]
    updated_rows = [("3", "4", "5", "1"), ("4", "5", "1", "2")]
    fact_table = loaded.fact_orders
    assert collect_sorted_rows(fact_table.read(through=1), *columns) == [
        *unchanged_rows,
        ("3", "4", None, "1"),
        ("4", None, "1", None),
    ]
    assert collect_sorted_rows(fact_table.written(after=1), *columns) == updated_rows
    assert (
        collect_sorted_rows(fact_table.read(), *columns)
        == unchanged_rows + updated_rows
    )


def test_exception_log_stores_each_failure_with_full_record(loaded):
    log_df = loaded.dq_exception_log.read()
    assert collect_sorted_rows(
        log_df, "source_table", "business_key", "error_type", "error_column"
    ) == [
        ("raw_customers", "4", "NULL_CHECK", "name"),
        ("raw_order_items", None, "NULL_CHECK", "order_item_id"),
        ("raw_orders", "2", "REFERENCE", "customer_id"),
        ("raw_orders", "3", "REFERENCE", "customer_id"),
        ("raw_products", "3", "VALUE_CHECK", "price"),
        ("raw_user_activity", "2", "NULL_CHECK", "activity_time"),
    ]
    assert dict(log_df.dtypes)["error_record"] == "variant"
    record = json.loads(
        log_df.filter("source_table = 'raw_customers'")
        .select(F.to_json("error_record"))
        .first()[0]
    )
    assert record.pop("_load_timestamp")
    assert record == {
        "customer_id": "4",
        "name": None,
        "city": "Rome",
        "signup_date": "2024-01-04",
    }


def test_run_without_new_files_writes_nothing_and_publishes_views(spark, loaded):
    files_before = set(Path(loaded.root).rglob("*.parquet"))
    workflow.run_all(loaded, str(Path(loaded.root).parent / "landing"), SECOND_RUN)
    assert set(Path(loaded.root).rglob("*.parquet")) == files_before

    profiles_df = spark.sql(
        "SELECT customer_id, total_orders, total_spent, anomaly_count FROM customer_360"
    )
    assert collect_sorted_rows(profiles_df) == [
        ("1", 2, 48.0, 0),
        ("2.0", 0, 74.0, 0),
        ("3", 0, 74.0, 0),
        ("5", 1, 100.0, 1),
    ]
    assert collect_sorted_rows(
        spark.sql(
            "SELECT customer_id FROM churn_customers WHERE churn_status = 'ACTIVE'"
        )
    ) == [("3",)]


def test_next_load_recovers_from_failed_run(loaded, warehouse, tmp_path, monkeypatch):
    original_write = RunTable.write

    def fail_on_orders_write(table, run, df):
        if table == warehouse.validated(ORDERS):
            raise OSError("disk full")
        original_write(table, run, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(RunTable, "write", fail_on_orders_write)
        workflow.run_all(
            warehouse, write_delivery(tmp_path, 1, FIRST_DELIVERY), FIRST_RUN
        )
    assert not Path(warehouse.root, "curated").exists()

    workflow.run_all(
        warehouse, write_delivery(tmp_path, 2, SECOND_DELIVERY), SECOND_RUN
    )
    fact_dfs = [
        wh.fact_orders.read().drop("customer_sk", "product_sk")
        for wh in (warehouse, loaded)
    ]
    assert collect_sorted_rows(fact_dfs[0]) == collect_sorted_rows(fact_dfs[1])
    assert collect_sorted_rows(
        warehouse.dq_exception_log.read().groupBy("error_type").count()
    ) == [
        ("NULL_CHECK", 3),
        ("REFERENCE", 1),
        ("VALUE_CHECK", 1),
    ]


def test_publish_tables_registers_temp_views(spark, loaded):
    catalog.publish_tables(loaded)
    assert collect_sorted_rows(spark.table("dim_date"), "date") == [
        (date(2025, 1, 1),),
        (date(2025, 1, 2),),
    ]
    assert collect_sorted_rows(spark.table("quarantine"), "bad_value", "run_no") == [
        ("noon", 1)
    ]
    anomalies = collect_sorted_rows(
        spark.table("anomaly_log"), "detector", "business_key", "detected_at"
    )
    assert anomalies == [("order_rules", "3", FIRST_RUN)]


def test_anomaly_logged_once_is_reported_for_each_run_while_open(loaded):
    anomalies = collect_sorted_rows(
        findings_by_run(loaded, "order_rules"), "business_key", "detected_at"
    )
    assert anomalies == [("3", FIRST_RUN), ("3", SECOND_RUN)]


def test_continuous_pipeline_processes_new_files_through_all_layers(
    warehouse, tmp_path
):
    now = datetime(2025, 5, 5)
    query = workflow.start_continuous_pipeline(
        warehouse,
        str(tmp_path / "landing"),
        every="200 milliseconds",
        clock=lambda: now,
    )
    try:
        query.processAllAvailable()
        assert not warehouse.is_loaded()
        Path(
            write_delivery(tmp_path / "staging", 1, {"orders": ["1,1,2025-01-01,5"]})
        ).rename(tmp_path / "landing")
        query.processAllAvailable()
    finally:
        query.stop()
    anomalies_df = warehouse.anomaly_log("order_rules").read()
    assert collect_sorted_rows(
        anomalies_df, "business_key", "metric_value", "detected_at"
    ) == [("1", Decimal(5), now)]


def test_integrity_checks_detect_violations(loaded, warehouse):
    orders_df = loaded.validated(ORDERS).read()
    customers_df = loaded.dim_customers.read()
    warehouse.validated(ORDERS).write(
        1, orders_df.union(orders_df.filter("order_id = '1'"))
    )
    warehouse.dim_customers.write(
        1, customers_df.union(customers_df.filter("customer_id = '3'"))
    )
    warehouse.dim_products.write(
        1, loaded.dim_products.read().filter("product_id <> '2'")
    )
    warehouse.fact_orders.write(1, loaded.fact_orders.read().filter("order_id <> '2'"))
    assert collect_sorted_rows(
        run_integrity_checks(warehouse).filter("violations > 0")
    ) == [
        ("dim_customers", "one_current_version", 1),
        ("dim_customers", "unique_surrogate_key", 1),
        ("fact_orders", "holds_every_order", 1),
        ("fact_orders", "product_keys_resolve", 1),
        ("validated_orders", "unique_id", 1),
    ]
