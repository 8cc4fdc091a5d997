"""Tests that jobs reusing a warehouse lose no data when run with more rows, different batching or after other jobs."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.corner_shop import (
    FIRST_DELIVERY,
    FIRST_RUN,
    SECOND_DELIVERY,
    SECOND_RUN,
    write_delivery,
)
from tests.support import (
    assert_matches_definition,
    create_raw_df,
    read_export,
    collect_sorted_rows,
    write_export,
)
from tillhouse import Options, Warehouse, catalog, workflow
from tillhouse.detection import logged_order_anomalies
from tillhouse.feeds import FEEDS, LOADED_AT, ORDERS
from tillhouse.plans import get_all_plans
from tillhouse.plans.shop import open_shop
from tillhouse.rollback import roll_back_loads
from tillhouse.streaming.layers import start_task_chain
from tillhouse.streaming.replay import replay

PLANS = get_all_plans()


def write_initial_export(export, folder):
    write_export(folder)
    for feed in FEEDS:
        initial_rows = read_export(export, feed).filter(
            pc.field(LOADED_AT) < datetime(2024, 1, 1)
        )
        pq.write_table(initial_rows, folder / f"{feed.raw_table}.parquet")
    return str(folder)


def stream_resumed_on_a_grown_export(spark, export, folder, name):
    PLANS[name](
        spark,
        write_initial_export(export, folder / "early"),
        f"{folder}/shop",
        deliveries=1,
    )
    assert_matches_definition(
        PLANS[name](spark, export, f"{folder}/shop", deliveries=2).toArrow(),
        name,
        export,
    )


def job_repeated_on_a_grown_export(spark, export, folder, name):
    PLANS[name](spark, write_initial_export(export, folder / "early"), f"{folder}/shop")
    assert_matches_definition(
        PLANS[name](spark, export, f"{folder}/shop").toArrow(), name, export
    )


def job_with_fixed_runs_refusing_a_grown_export(spark, export, folder, name):
    PLANS[name](spark, write_initial_export(export, folder / "early"), f"{folder}/shop")
    with pytest.raises(ValueError, match="on other input"):
        PLANS[name](spark, export, f"{folder}/shop")


def stream_stopped_and_resumed_with_other_deliveries(spark, export, folder, deliveries):
    def simulate_failure(warehouse):
        raise OSError

    with pytest.raises(OSError):
        replay(
            Warehouse(spark, str(folder)),
            open_shop(spark, export).raw_tables([ORDERS]),
            simulate_failure,
            3,
        )
    resumed_df = PLANS["stream_validate_orders"](spark, export, str(folder), deliveries)
    assert_matches_definition(resumed_df.toArrow(), "stream_validate_orders", export)


def single_stages_followed_by_a_load(spark, export, folder, name):
    files = [
        (f"{feed}/{feed}.csv", FIRST_RUN, "\n".join(["h", *lines]))
        for feed, lines in FIRST_DELIVERY.items()
    ]
    export, warehouse = write_export(folder / "export", files), Warehouse(
        spark, f"{folder}/shop", prefix=name
    )
    downstream_plans = (
        "validate_orders",
        "dq_exception_log",
        "load_curated_layer",
        "detect_anomalies",
    )
    ingest_plans = (f"ingest_{feed.name}" for feed in FEEDS)
    row_counts = [
        PLANS[plan](spark, export, warehouse.root).count()
        for plan in (*ingest_plans, *downstream_plans)
    ]
    assert row_counts == [4, 8, 4, 5, 2, 4, 6, 5, 1]

    catalog.publish_views(warehouse, FIRST_RUN.date())
    assert spark.table(f"{name}order_mart").count() == 2
    workflow.run_all(
        warehouse, write_delivery(Path(warehouse.root), 2, SECOND_DELIVERY), SECOND_RUN
    )
    assert spark.table(f"{name}order_mart").count() == 4


def watching_with_any_batch_size(spark, export, folder, files_per_batch):
    for i, (mtime, amount) in enumerate([(1e9, 5), (1e9, 7), (2e9, 50)]):
        landing_dir = write_delivery(
            folder, i, {"orders": [f"1,1,2025-01-01,{amount}"]}
        )
        os.utime(f"{landing_dir}/orders/orders_{i}.csv", (mtime, mtime))
    warehouse = Warehouse(
        spark,
        f"{folder}/shop",
        Options(count_orders_once=True),
        f"watched{files_per_batch}_",
    )
    workflow.start_continuous_pipeline(
        warehouse, landing_dir, every=None, files_per_batch=files_per_batch
    ).awaitTermination()
    workflow.start_continuous_pipeline(
        warehouse, write_delivery(folder, 9, FIRST_DELIVERY), every=None
    ).awaitTermination()

    catalog_df = spark.newSession().table(f"{warehouse.prefix}curated.fact_orders")
    assert collect_sorted_rows(catalog_df.filter("order_id = '1'"), "total_amount") == [
        (7,),
        (7,),
    ]
    assert collect_sorted_rows(catalog_df) == collect_sorted_rows(
        warehouse.fact_orders.read()
    )
    profiles = collect_sorted_rows(spark.table(f"{warehouse.prefix}customer_360"))
    assert (
        profiles == collect_sorted_rows(PLANS["customer_360"](spark, warehouse.root))
        and profiles[0][5] == 7
    )


def chain_logging_only_changes_and_passing_over_withdrawn_loads(
    spark, export, folder, amount
):
    warehouse = Warehouse(spark, str(folder))
    load_times = [datetime(2024, 1, day) for day in (1, 2, 3)]

    def load_and_run_chain(*orders):
        warehouse.raw(ORDERS).write(
            warehouse.raw(ORDERS).next_run(), create_raw_df(spark, ORDERS, orders)
        )
        start_task_chain(warehouse).awaitTermination()

    load_and_run_chain(*((f"{n:02}", None, None, n, load_times[0]) for n in range(95)))
    load_and_run_chain(("bad", None, None, amount, load_times[1]))
    new_entries_df = warehouse.anomaly_log("order_rules").written(after=1)
    assert collect_sorted_rows(new_entries_df, "business_key", "anomaly_flag") == [
        ("85", "NO"),
        ("bad", "YES"),
    ]

    assert collect_sorted_rows(
        roll_back_loads(warehouse, load_times[1], load_times[2], FIRST_RUN), "order_id"
    ) == [("bad",)]
    load_and_run_chain(
        ("bad", None, None, amount, load_times[1]),
        ("new", None, None, 1, load_times[2]),
    )
    assert collect_sorted_rows(
        warehouse.fact_orders.read().filter("order_id > '99'"), "order_id"
    ) == [("new",)]
    assert collect_sorted_rows(logged_order_anomalies(warehouse), "business_key") == [
        (str(n),) for n in range(85, 95)
    ]


SCENARIOS = {
    single_stages_followed_by_a_load: ["by_hand_"],
    chain_logging_only_changes_and_passing_over_withdrawn_loads: [99],
    watching_with_any_batch_size: [1, 100],
    stream_resumed_on_a_grown_export: [
        name for name, plan in PLANS.items() if plan.__module__.endswith(".streams")
    ],
    stream_stopped_and_resumed_with_other_deliveries: [2, 5],
    job_repeated_on_a_grown_export: [
        "detect_anomalies",
        "anomaly_quantity_per_product",
    ],
    job_with_fixed_runs_refusing_a_grown_export: [
        "orders_insert_only_merge",
        "dim_products_upsert",
    ],
}


@pytest.fixture(scope="module")
def work(spark, exports, tmp_path_factory):
    return lambda scenario, case: scenario(
        spark, exports["odd"], tmp_path_factory.mktemp(f"lasting_{case}_"), case
    )


@pytest.mark.parametrize(
    ("scenario", "case"),
    [(scenario, case) for scenario, cases in SCENARIOS.items() for case in cases],
)
def test_scenario(outcome, scenario, case):
    """The scenarios contain their own assertions and run concurrently."""
