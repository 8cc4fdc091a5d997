"""Tests for operations on a persistent warehouse. The expected state at each step comes from the SQL definitions."""

from collections import defaultdict
from datetime import date, datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    connect_duckdb,
    expected_result,
    collect_sorted_rows,
    write_export,
)
from tillhouse.feeds import FEEDS, ORDERS
from tillhouse.plans import operations
from tillhouse.plans.sql import load_query

pytestmark = pytest.mark.parametrize("shop", ["odd", "empty"])


@pytest.fixture(scope="module")
def work(spark, exports, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("operations")

    def run_twice(plan, shop):
        first_result, rerun_result = (
            plan(spark, exports[shop], f"{base_dir}/{plan.__name__}_{shop}").toArrow()
            for _ in range(2)
        )
        assert collect_sorted_rows(first_result) == collect_sorted_rows(rerun_result)
        return collect_sorted_rows(first_result)

    return run_twice


def write_derived_export(source_dir, output_dir, build_query):
    write_export(output_dir)
    for feed in FEEDS:
        pq.write_table(
            pa.table(connect_duckdb(source_dir).sql(build_query(feed))),
            output_dir / f"{feed.raw_table}.parquet",
        )
    return str(output_dir)


def ingested_rows_sql(feed):
    return f"(SELECT * EXCLUDE (file_path) FROM ({load_query(f'ingest_{feed.name}')}))"


def first_valid_rows_sql(feed, batches, per_load=True):
    """Build SQL that deduplicates each batch (or each load within it) and keeps the earliest valid row per ID."""
    union_sql = " UNION ALL ".join(
        f"SELECT *, {batch_no} AS batch FROM {batch}"
        for batch_no, batch in enumerate(batches)
    )
    load_columns = "batch, _load_timestamp" if per_load else "batch"
    order_by = ", ".join(
        f"{column} DESC" for column in ("_load_timestamp", *feed.attributes)
    )
    deduplicated_sql = f"FROM ({union_sql}) QUALIFY row_number() OVER (PARTITION BY {feed.key}, {load_columns} ORDER BY {order_by}) = 1"
    valid_sql = f"FROM ({deduplicated_sql}) WHERE {feed.key} IS NOT NULL AND {feed.rule.column} {feed.rule.condition}"
    return f"SELECT * EXCLUDE (batch) {valid_sql} QUALIFY row_number() OVER (PARTITION BY {feed.key} ORDER BY {load_columns}) = 1"


def write_chain_export(source_dir, output_dir, condition):
    return write_derived_export(
        source_dir,
        output_dir,
        lambda feed: first_valid_rows_sql(
            feed, [f"{feed.raw_table} WHERE {condition}"]
        ),
    )


@pytest.mark.parametrize("plan", [operations.warehouse_stage_by_stage])
def test_manually_run_stages_produce_expected_counts_and_totals(
    exports, tmp_path, outcome, plan, shop
):
    expected = []
    for step, loaded_feeds in enumerate(([], [ORDERS], FEEDS), start=1):
        batches = {
            feed: [feed.raw_table, *[ingested_rows_sql(feed)] * (feed in loaded_feeds)]
            for feed in FEEDS
        }
        export = write_derived_export(
            exports[shop],
            tmp_path / str(step),
            lambda f: first_valid_rows_sql(f, batches[f], False),
        )
        query_names = {
            ("validated", feed.name): f"validate_{feed.name}" for feed in FEEDS
        } | {
            ("curated", "dim_customers"): "validate_customers",
            ("curated", "dim_products"): "validate_products",
            ("curated", "fact_orders"): "fact_orders",
            ("governance", "anomaly_log"): "order_anomalies",
        }
        tables = {
            table_id: expected_result(name, export)
            for table_id, name in query_names.items()
        }
        for feed in FEEDS:
            union_sql = " UNION ALL ".join(f"FROM {batch}" for batch in batches[feed])
            tables["raw", feed.name] = pa.table(
                connect_duckdb(exports[shop]).sql(union_sql)
            )
        for table_id, table in tables.items():
            amount_columns = {"total_amount", "metric_value"}.intersection(
                table.column_names
            )
            expected.append(
                (
                    step,
                    *table_id,
                    table.num_rows,
                    (
                        pc.sum(table[amount_columns.pop()]).as_py()
                        if amount_columns
                        else None
                    ),
                )
            )
    assert outcome == sorted(expected)


@pytest.mark.parametrize("plan", [operations.stream_live_warehouse])
def test_live_views_before_and_after_file_ingestion(
    exports, tmp_path, outcome, plan, shop
):
    expected = []
    for phase, as_of_date, n_batches in (
        ("AFTER", date(2025, 3, 1), 2),
        ("BEFORE", date(2025, 1, 1), 1),
    ):
        batches = {
            feed: [feed.raw_table, ingested_rows_sql(feed)][:n_batches]
            for feed in FEEDS
        }
        export = write_derived_export(
            exports[shop],
            tmp_path / phase,
            lambda feed: first_valid_rows_sql(feed, batches[feed]),
        )
        segments = dict(
            collect_sorted_rows(
                expected_result("customer_segmentation", export),
                "customer_id",
                "value_segment",
            )
        )
        recommendations = collect_sorted_rows(
            expected_result("recommendations", export)
        )
        columns = (
            "customer_id",
            "total_orders",
            "total_spent",
            "last_order_date",
            "anomaly_count",
        )
        for (
            customer_id,
            total_orders,
            total_spent,
            last_order_date,
            anomaly_count,
        ) in collect_sorted_rows(expected_result("customer_360", export), *columns):
            status = (
                "CHURNED"
                if last_order_date and (as_of_date - last_order_date).days > 30
                else "ACTIVE"
            )
            recommended_products = [
                product_id
                for recipient_id, product_id in recommendations
                if recipient_id == customer_id
            ]
            profile = (
                total_orders,
                pytest.approx(total_spent),
                last_order_date,
                anomaly_count,
            )
            expected.append(
                (
                    phase,
                    customer_id,
                    *profile,
                    segments[customer_id],
                    status,
                    recommended_products,
                )
            )
    assert outcome == expected


@pytest.mark.parametrize("plan", [operations.scheduled_anomaly_engine])
def test_scheduled_anomaly_detection(exports, tmp_path, outcome, plan, shop):
    run_times = [datetime(2024, 7, 1), datetime(2024, 12, 31), datetime(2025, 1, 1)]
    detections = defaultdict(list)
    for run_time in run_times:
        condition = (
            "true" if run_time == run_times[-1] else f"_load_timestamp < '{run_time}'"
        )
        export = write_chain_export(
            exports[shop], tmp_path / str(run_time.date()), condition
        )
        for anomaly_type, key, item, metric, threshold, *_ in collect_sorted_rows(
            expected_result("order_anomalies", export)
        ):
            detections[anomaly_type, key, item].append(
                (run_time, metric, pytest.approx(threshold))
            )
        for measure, key, metric, threshold, flag in collect_sorted_rows(
            expected_result("anomaly_high_customer_activity", export)
        ):
            if flag == "YES":
                detections["HIGH_CUSTOMER_ACTIVITY", key, measure].append(
                    (run_time, metric, pytest.approx(threshold))
                )
    expected = {
        key: (len(runs), runs[0][0], *runs[-1], runs[-1][0] == run_times[-1])
        for key, runs in detections.items()
    }
    assert {row[:3]: row[3:] for row in outcome} == expected and len(outcome) == len(
        expected
    )
    assert {row[-1] for row in outcome} == ({True, False} if shop == "odd" else set())


def rollback_of_a_year(spark, data_dir, warehouse_dir):
    return operations.load_rollback(
        spark, data_dir, warehouse_dir, datetime(2023, 1, 1), datetime(2024, 1, 1)
    )


@pytest.mark.parametrize("plan", [rollback_of_a_year])
def test_rollback_matches_fact_built_without_rolled_back_loads(
    exports, tmp_path, outcome, plan, shop
):
    def build_expected_fact(name, condition):
        rows = collect_sorted_rows(
            expected_result(
                "fact_orders",
                write_chain_export(exports[shop], tmp_path / name, condition),
            )
        )
        return {row[:2]: row[2:] for row in rows}

    before = build_expected_fact("before", "true")
    after = build_expected_fact("after", "year(_load_timestamp) <> 2023")
    expected = {
        (*key, "REMOVED", *values) for key, values in before.items() if key not in after
    }
    expected |= {
        (*key, "CHANGED" if key in before else "ADDED", *new_values)
        for key, new_values in after.items() - before.items()
    }
    assert set(outcome) == expected and len(outcome) == len(expected)
    assert len({row[2] for row in outcome}) == (3 if shop == "odd" else 0)
