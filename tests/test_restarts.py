"""Jobs that are interrupted and restarted after every write must produce the same result as an uninterrupted run."""

import inspect
import threading
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_definition,
    expected_inventory,
    collect_sorted_rows,
)
from tillhouse.plans import get_all_plans
from tillhouse.sources.run_table import RunTable

# The run to inject write failures into. For multi-run jobs, this is a run that builds on previously stored rows.
INTERRUPTED_RUNS = {
    "retail_end_to_end": 1,
    "stream_task_chain": 2,
    "validate_all_feeds": 2,
    "stream_ingest_feeds": 2,
    "stream_order_item_match": 2,
    "stream_order_value_alerts": 2,
    "stream_activity_bursts": 2,
    "stream_activity_dedup": 2,
    "stream_customer_history": 2,
    "stream_daily_revenue": 2,
    "stream_product_upsert": 2,
    "stream_validate_orders": 2,
    "fact_orders_refresh": 2,
    "dim_customers_scd2_merge": 2,
    "dim_products_upsert": 2,
    "orders_insert_only_merge": 2,
    "load_curated_layer": 1,
    "ingest_orders": 1,
    "quarantine_replay": 2,
    "ingest_rejected_lines": 1,
    "validate_customers": 1,
    "dim_date": 1,
    "dq_exception_log": 1,
    "detect_anomalies": 1,
    "anomaly_quantity_per_product": 1,
}


class InjectedFailure(Exception):
    pass


class WriteFaultInjector:
    """Raise after one write of the target run completes, then reject all further writes until reset."""

    def __init__(self, target_run):
        self.run = target_run
        self.blown = False
        self.lock = threading.Lock()

    def guard(self, run, write_fn):
        with self.lock:
            if not self.blown:
                write_fn()
                self.blown = run == self.run
            if self.blown:
                raise InjectedFailure


@pytest.fixture(scope="module")
def work(spark, exports, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("restarts")
    injectors = {}
    original_store = RunTable._store

    def store_with_fault_injection(table, kind, run, df):
        name = table.path.removeprefix(f"{base_dir}/").partition("/")[0]
        injectors[name].guard(run, partial(original_store, table, kind, run, df))

    def run_until_done(name):
        plan, injectors[name] = get_all_plans()[name], WriteFaultInjector(
            INTERRUPTED_RUNS[name]
        )
        # Non-default batching must not affect the result either.
        batch_kwargs = (
            {"deliveries": 2}
            if "deliveries" in inspect.signature(plan).parameters
            else {}
        )
        for restart_count in range(30):
            try:
                return (
                    plan(
                        spark, exports["odd"], f"{base_dir}/{name}", **batch_kwargs
                    ).toArrow(),
                    restart_count,
                )
            except (InjectedFailure, StreamingQueryException):
                if not injectors[name].blown:
                    raise
                injectors[name].blown = False
        raise AssertionError(f"{name} makes no progress")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RunTable, "_store", store_with_fault_injection)
        yield run_until_done


@pytest.mark.parametrize("name", INTERRUPTED_RUNS)
def test_restarts_do_not_lose_or_duplicate_rows(exports, tmp_path, outcome, name):
    result, restart_count = outcome
    assert restart_count > 0
    if name == "retail_end_to_end":
        assert collect_sorted_rows(result) == expected_inventory(
            exports["odd"], tmp_path
        )
    else:
        assert_matches_definition(result, name, exports["odd"])
