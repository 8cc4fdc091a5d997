"""Test that each task chain run validates its new rows with a single shuffle."""

import re
from datetime import datetime

import pytest

from tests.support import create_raw_df, collect_sorted_rows
from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS
from tillhouse.layers import validation
from tillhouse.streaming.layers import run_chain

DAY, NEXT_DAY = "2024-01-01", "2024-01-02"


def test_validation_shuffles_once_and_late_arriving_rows_join_existing_rows(
    spark, warehouse, write_plans
):
    runs = [
        {
            ORDERS: [("a", None, None, 1, DAY), ("b", None, None, 2, DAY)],
            ORDER_ITEMS: [("early", "c", None, 1, DAY)],
        },
        {
            ORDERS: [(key, None, None, 3, NEXT_DAY) for key in "acd"],
            ORDER_ITEMS: [("late", "a", None, 1, NEXT_DAY)],
        },
    ]
    for run_id, rows_by_feed in enumerate(runs, start=1):
        raw_dfs = {
            feed: create_raw_df(spark, feed, rows_by_feed.get(feed, []))
            for feed in FEEDS
        }
        run_chain(
            warehouse, run_id, raw_dfs, datetime(2025, 1, run_id), log_exceptions=False
        )
        assert not re.search(
            r"Exchange hashpartitioning\(.*_load_timestamp", write_plans("validated/")
        )

    fact_rows = collect_sorted_rows(
        warehouse.fact_orders.read(), "order_id", "order_item_id", "total_amount"
    )
    assert fact_rows == [
        ("a", "late", 1),
        ("b", None, 2),
        ("c", "early", 3),
        ("d", None, 3),
    ]


@pytest.mark.parametrize("copies, gathers", [(1, True), (10_000, False)])
def test_bulk_load_inserts_new_ids_and_skips_repartition_on_skew(
    warehouse, write_plans, monkeypatch, copies, gathers
):
    monkeypatch.setattr(validation, "_BULK_ROWS", 1)
    second_batch = [
        ("a", None, None, 2, NEXT_DAY),
        ("b", None, None, -1, DAY),
        *[("b", None, None, 3, NEXT_DAY)] * copies,
    ]
    for run_id, rows in enumerate(([("a", None, None, 1, DAY)], second_batch), start=1):
        validation.insert_first_valid(
            warehouse, ORDERS, run_id, create_raw_df(warehouse.spark, ORDERS, rows)
        )

    assert collect_sorted_rows(
        warehouse.validated(ORDERS).read(), "order_id", "total_amount"
    ) == [("a", 1), ("b", 3)]
    assert "LeftSemi" not in write_plans()
    assert write_plans().count("REPARTITION_BY_COL") == 1 + gathers
