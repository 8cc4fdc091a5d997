"""Customer snapshots are computed from daily aggregates, with a partition count that scales with the snapshot count."""

import re
from datetime import date

from tests.support import create_df, physical_plan, collect_sorted_rows
from tillhouse.models import snapshots

SNAPSHOT_DATES = [date(2024, 3, 1), date(2024, 1, 31)]


def test_partition_count_scales_with_snapshot_count(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "_SNAPSHOTS_PER_TASK", 10)
    assert [
        snapshots.estimate_snapshot_partitions(spark.range(size), SNAPSHOT_DATES)
        for size in (5_000, 30_000)
    ] == [1_000, 6_000]


def test_counts_all_same_day_events_without_shuffling_exploded_rows(spark):
    rows = [
        ("a", "2024-01-30", 1),
        ("a", "2024-01-30", 2),
        ("a", "2024-01-31", 4),
        ("a", None, 8),
    ]
    column_types = {
        "customer_id": "string",
        "order_date": "date",
        "total_amount": "decimal(10,2)",
    }
    orders = create_df(spark, [*rows, ("unknown", "2024-01-01", 1)], **column_types)
    activity = create_df(spark, rows, **column_types).selectExpr(
        "customer_id", "to_timestamp_ntz(order_date) AS activity_time"
    )
    order_snapshots = snapshots.build_order_snapshots(
        create_df(spark, [("a",)], customer_id="string"),
        orders,
        SNAPSHOT_DATES,
        30,
        tasks=3,
    )
    activity_snapshots = snapshots.build_activity_snapshots(
        activity, SNAPSHOT_DATES, tasks=3
    )

    assert collect_sorted_rows(
        order_snapshots, "days_inactive", "orders_30", "spend_90", "next_orders"
    ) == [(1, 2, 3, 1), (30, 1, 7, 0)]
    assert collect_sorted_rows(activity_snapshots, "days_unseen", "activities_30") == [
        (1, 2),
        (30, 1),
    ]
    assert not re.search(
        r"Exchange .*snapshot",
        physical_plan(order_snapshots) + physical_plan(activity_snapshots),
    )
