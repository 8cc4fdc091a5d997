"""A load rollback rejoins and compares only the orders it could have affected."""

from datetime import datetime

from tests.support import collect_sorted_rows, write_export
from tillhouse.layers import star
from tillhouse.plans.operations import load_rollback

BEFORE = "2024-06-01"
INSIDE = "2024-06-05"
AFTER = "2024-06-20"


def test_rollback_rejoins_only_affected_orders(spark, tmp_path, monkeypatch):
    orders = [
        (order_id, "c", None, 1, BEFORE)
        for order_id in ("untouched", "loses_item", "gains_item", "loses_product")
    ]
    export = write_export(
        tmp_path / "export",
        customers=[("c", "a", None, None, BEFORE), ("gone", "a", None, None, INSIDE)],
        products=[
            ("p", "a", None, 1, INSIDE),
            ("p", "a", None, 2, AFTER),
            ("gone", "a", None, 1, INSIDE),
        ],
        orders=[
            *orders,
            ("loses_customer", "gone", None, 1, BEFORE),
            ("gone", "c", None, 1, INSIDE),
        ],
        order_items=[
            ("1", "untouched", "p", 1, BEFORE),
            ("2", "loses_item", "p", 1, INSIDE),
            ("2", "gains_item", "p", 1, AFTER),
            ("3", "loses_product", "gone", 1, BEFORE),
        ],
    )
    joined_order_counts = []
    original_order_fact = star.order_fact

    def order_fact_spy(orders, *args):
        joined_order_counts.append(orders.count())
        return original_order_fact(orders, *args)

    monkeypatch.setattr(star, "order_fact", order_fact_spy)
    assert collect_sorted_rows(
        load_rollback(spark, export), "order_id", "order_item_id", "change_kind"
    ) == [
        ("gains_item", None, "REMOVED"),
        ("gains_item", "2", "ADDED"),
        ("gone", None, "REMOVED"),
        ("loses_customer", None, "CHANGED"),
        ("loses_item", None, "ADDED"),
        ("loses_item", "2", "REMOVED"),
        ("loses_product", "3", "CHANGED"),
    ]
    assert joined_order_counts == [6, 4]
