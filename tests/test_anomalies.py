import statistics
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from tests.support import expected_result, create_df, collect_sorted_rows, write_export
from tillhouse.detection import (
    ORDER_RULES,
    run_anomaly_detection,
    logged_order_anomalies,
)
from tillhouse.layers import anomaly_log
from tillhouse.layers.anomalies import find_order_anomalies
from tillhouse.plans import anomalies
from tillhouse.sources.run_table import RunTable

FACT_TYPES = dict(
    order_id="string",
    order_item_id="string",
    quantity="bigint",
    total_amount="decimal(10,2)",
)
NOW = datetime(2025, 1, 1)


def findings(spark, measures):
    rows = [
        (f"{i:02}", None, quantity, amount)
        for i, (quantity, amount) in enumerate(measures)
    ]
    return collect_sorted_rows(
        find_order_anomalies(create_df(spark, rows, **FACT_TYPES)),
        "anomaly_type",
        "business_key",
        "threshold_value",
    )


def test_identical_values_trigger_only_top_decile_rule(spark):
    expected = [
        ("TOP_10_PERCENT_ORDERS", "00", None),
        ("TOP_10_PERCENT_ORDERS", "01", None),
    ]
    assert findings(spark, [(3, "0.10")] * 11) == expected
    assert findings(spark, [(None, "0.00")]) == expected[:1]


def test_threshold_ignores_null_quantities(spark):
    quantities = [1] * 8 + [50]
    threshold = statistics.mean(quantities) + 2 * statistics.stdev(quantities)
    actual = findings(spark, [(quantity, 5) for quantity in [*quantities, None]])
    assert actual[0] == ("HIGH_QUANTITY", "08", pytest.approx(threshold))


def test_empty_fact_table_writes_no_anomaly_log(spark, exports, warehouse):
    assert anomalies.detect_anomalies(spark, exports["empty"], warehouse.root).isEmpty()
    assert warehouse.detectors() == []


def assert_matches_full_detection(warehouse):
    run_anomaly_detection(warehouse, NOW)
    columns = (
        "anomaly_type",
        "business_key",
        "order_item_id",
        "metric_value",
        "threshold_value",
    )
    expected = collect_sorted_rows(
        find_order_anomalies(warehouse.fact_orders.read()), *columns
    )
    assert collect_sorted_rows(logged_order_anomalies(warehouse), *columns) == list(
        map(pytest.approx, expected)
    )


def test_incremental_run_compares_only_changed_orders_and_those_between_thresholds(
    spark, warehouse, monkeypatch
):
    row_counts = []
    original_balance = anomaly_log._balance
    monkeypatch.setattr(
        anomaly_log,
        "_balance",
        lambda df: row_counts.append(df.count()) or original_balance(df),
    )
    backfill = [
        (f"{n:04}", "1", 40 if n % 20 == 0 else 1, (n // 3) ** 3 // 1000)
        for n in range(2000)
    ]
    corrections = [("1999", "1", 1, 5), ("0020", "1", 1, 0), ("0020", "2", 41, 0)]
    for run_id, rows in enumerate(
        [backfill, [("new", "1", 99, 300_000)], corrections], 1
    ):
        warehouse.fact_orders.write(run_id, create_df(spark, rows, **FACT_TYPES))
        assert_matches_full_detection(warehouse)
    assert max(row_counts) < 40 and logged_order_anomalies(warehouse).count() > 400


def test_anomaly_log_is_reconciled_after_failed_run_and_fact_overwrite(
    spark, warehouse, monkeypatch
):
    fact_table = warehouse.fact_orders
    original_write = RunTable.write
    baseline_rows = [(f"{n:02}", "1", None, 500 if n > 47 else n) for n in range(50)]

    def fail_on_run_record_write(table, run_id, df):
        if table == warehouse.anomaly_runs(ORDER_RULES):
            raise OSError
        original_write(table, run_id, df)

    fact_table.write(1, create_df(spark, baseline_rows, **FACT_TYPES))
    run_anomaly_detection(warehouse, NOW)
    fact_table.write(2, create_df(spark, [("slip", "1", None, 90_000)], **FACT_TYPES))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RunTable, "write", fail_on_run_record_write)
        run_anomaly_detection(warehouse, NOW)
    fact_table.write(3, create_df(spark, [("slip", "1", 1, 9)], **FACT_TYPES))
    assert_matches_full_detection(warehouse)
    fact_table.replace(4, create_df(spark, baseline_rows[:-1], **FACT_TYPES))
    assert_matches_full_detection(warehouse)


def test_high_customer_activity_logging_is_idempotent(spark, exports, warehouse):
    for _ in range(2):
        anomalies.anomaly_high_customer_activity(spark, exports["odd"], warehouse.root)
    activity_rows = collect_sorted_rows(
        expected_result("anomaly_high_customer_activity", exports["odd"])
    )
    expected = sorted(
        (customer_id, count)
        for _, customer_id, count, _, flag in activity_rows
        if flag == "YES"
    )
    assert (
        collect_sorted_rows(
            warehouse.anomaly_log("customer_activity").read(),
            "business_key",
            "metric_value",
        )
        == expected
        != []
    )


def long_tailed_amounts():
    rng = Random(6)
    return [f"{rng.paretovariate(1.5):.2f}" for _ in range(120)]


@pytest.mark.parametrize(
    "amounts", [long_tailed_amounts(), ["0.10"] * 12 + ["9000"], ["5"], []], ids=len
)
def test_sigma_clipping_matches_full_recomputation_per_iteration(
    spark, warehouse, tmp_path, amounts
):
    remaining = {str(i): Decimal(amount) for i, amount in enumerate(amounts)}
    valid_rows = [
        (order_id, None, None, amount, "2024-01-01")
        for order_id, amount in remaining.items()
    ]
    invalid_rows = [
        (None, None, None, 1, "2024-01-01"),
        ("x", None, None, None, "2024-01-01"),
    ]
    export_dir = write_export(
        tmp_path / "export", orders=valid_rows + valid_rows[:3] + invalid_rows
    )

    iterations, clipped_rows = [], []
    while remaining and (not iterations or iterations[-1][-1]):
        values = list(remaining.values())
        mean = statistics.mean(values)
        threshold = (
            mean + 3 * statistics.stdev(values)
            if len(set(values)) > 1
            else mean * Decimal("1.5")
        )
        outliers = [
            order_id for order_id, amount in remaining.items() if amount > threshold
        ]
        iterations.append(
            (
                len(iterations) + 1,
                len(values),
                float(mean),
                float(threshold),
                len(outliers),
            )
        )
        clipped_rows += [
            (order_id, remaining.pop(order_id), len(iterations))
            for order_id in outliers
        ]

    assert collect_sorted_rows(
        anomalies.anomaly_sigma_clipping(spark, export_dir, warehouse.root)
    ) == list(map(pytest.approx, iterations))
    assert collect_sorted_rows(
        warehouse.clipped_orders.read(), "order_id", "total_amount", "round_no"
    ) == sorted(clipped_rows)
