"""Tests for streaming state across micro-batches. Results and recovery are covered by the plan and restart tests."""

from datetime import date, datetime, timedelta

from tests.support import create_raw_df, collect_sorted_rows
from tillhouse.feeds import ORDER_ITEMS, ORDERS, USER_ACTIVITY
from tillhouse.sources import run_table
from tillhouse.streaming import activity, layers, orders
from tillhouse.streaming.order_matching import OrderMatchingJob
from tillhouse.streaming.runner import read_raw_stream, start_job


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def append(warehouse, feed, *rows):
    table = warehouse.raw(feed)
    table.write(table.next_run(), create_raw_df(warehouse.spark, feed, rows))


def test_stream_runs_only_when_new_rows_arrive(warehouse):
    layers.start_task_chain(warehouse).awaitTermination()
    assert not warehouse.is_loaded()

    append(warehouse, ORDERS, ("1", "1", None, 5, day(0)))
    for _ in range(2):
        layers.start_task_chain(warehouse).awaitTermination()
        assert warehouse.fact_orders.last_run() == 1


def test_micro_batches_run_with_adaptive_execution_enabled(warehouse):
    aqe_settings = []

    def record_aqe_setting(batch_df, run):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    append(warehouse, ORDERS, ("1", "1", None, 5, day(0)))
    start_job(
        warehouse,
        "probe",
        read_raw_stream(warehouse, ORDERS),
        record_aqe_setting,
        [],
        None,
    ).awaitTermination()
    assert aqe_settings == ["true"]


def test_dedup_state_expires_after_seven_inactive_days(warehouse):
    for arrivals in (
        [("a", 0), ("b", 0)],
        [("a", 6), ("a", 12), ("b", 7)],
        [("a", 18), ("c", 30)],
    ):
        append(
            warehouse,
            USER_ACTIVITY,
            *(
                (activity_id, "1", "browse", day(0), day(offset))
                for activity_id, offset in arrivals
            ),
        )
        activity.start_activity_dedup(warehouse).awaitTermination()

    emitted = collect_sorted_rows(
        activity.get_deduplicated_activity_table(warehouse).read(),
        "activity_id",
        "_load_timestamp",
    )
    assert emitted == [("a", day(0)), ("b", day(0)), ("b", day(7)), ("c", day(30))]
    assert collect_sorted_rows(
        activity.get_recent_activity_ids_table(warehouse).read()
    ) == [("c", day(30))]


def test_burst_accumulates_across_batches_and_window_state_is_evicted(warehouse):
    early_events = [(str(i), "1", None, day(1), day(0)) for i in range(10)]
    late_events = [(str(i), "1", None, day(1), day(2)) for i in range(8, 12)]
    for rows in (early_events, [*late_events, ("z", "2", None, day(9), day(9))]):
        append(warehouse, USER_ACTIVITY, *rows)
        query = activity.start_burst_alerts(warehouse)
        query.awaitTermination()

    alerts = collect_sorted_rows(
        activity.get_activity_bursts_table(warehouse).read(),
        "window_start",
        "activity_count",
    )
    assert alerts == [(day(1) - timedelta(minutes=5), 12), (day(1), 12)]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2, 2]
    assert all(
        "rocksdbGetCount" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )


def test_order_matching_waits_for_lagging_item_stream(warehouse):
    job = OrderMatchingJob(warehouse)
    append(
        warehouse,
        ORDERS,
        ("a", "1", None, 5, day(0)),
        ("b", "1", None, 5, day(0)),
        ("c", "1", None, 5, day(9)),
    )
    job.start().awaitTermination()
    assert job.overdue_orders.read().isEmpty()

    append(
        warehouse, ORDER_ITEMS, ("1", "a", "1", 1, day(1)), ("2", "b", "1", 1, day(5))
    )
    job.start().awaitTermination()
    assert collect_sorted_rows(job.result(), "order_id", "order_item_id") == [
        ("a", "1"),
        ("b", None),
        ("c", None),
    ]
    assert collect_sorted_rows(job.overdue_orders.read(), "order_id") == [("b",)]
    assert collect_sorted_rows(job.open_orders.read(), "order_id") == [("c",)]
    assert collect_sorted_rows(job.open_items.read(), "order_item_id") == [("2",)]


def test_daily_revenue_handles_corrections_and_retractions_in_any_order(warehouse):
    monday = date(2024, 1, 1)
    tuesday = date(2024, 1, 2)
    batches = [
        [
            ("moved", "1", monday, 10, day(0)),
            ("withdrawn", "1", monday, 20, day(0)),
            ("kept", "1", None, 40, day(5)),
        ],
        [
            ("moved", "1", tuesday, 11, day(1)),
            ("withdrawn", "1", monday, -1, day(1)),
            ("kept", "1", monday, 1, day(1)),
        ],
    ]
    totals = []
    for rows in batches:
        append(warehouse, ORDERS, *rows)
        orders.start_daily_revenue(warehouse).awaitTermination()
        totals.append(
            collect_sorted_rows(
                orders.get_daily_revenue_table(warehouse).read(),
                "order_date",
                "order_count",
                "revenue",
            )
        )
    assert totals == [
        [(None, 1, 40), (monday, 2, 30)],
        [(None, 1, 40), (tuesday, 1, 11)],
    ]


def test_order_streams_compact_state_and_drop_superseded_versions(
    warehouse, monkeypatch
):
    monkeypatch.setattr(run_table, "RUNS_PER_FOLD", 2)
    for i in range(5):
        append(
            warehouse,
            ORDERS,
            ("corrected", "1", None, i, day(i)),
            (i, "1", None, 10, day(i)),
        )
        for query in (
            orders.start_daily_revenue(warehouse),
            layers.start_validation(warehouse, ORDERS),
        ):
            query.awaitTermination()

    assert collect_sorted_rows(
        orders.get_daily_revenue_table(warehouse).read(), "order_count", "revenue"
    ) == [(6, 54)]
    assert (
        warehouse.spark.read.parquet(
            f"{warehouse.root}/state/order_versions/snapshot=4"
        ).count()
        == 5
    )
    validated = warehouse.validated(ORDERS)
    assert collect_sorted_rows(validated.read(), "total_amount") == [(0,), *[(10,)] * 5]
    assert validated.runs_since_snapshot() == [5]
