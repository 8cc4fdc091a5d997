"""Tests for edge cases of the business rules, with hand-calculated expected results."""

from datetime import date

from tests.support import create_df, collect_sorted_rows
from tillhouse.layers.analytics import churn_customers, customer_segmentation
from tillhouse.reports.customers import win_back_list

TODAY = date(2025, 1, 1)


def create_totals_df(spark, *customers):
    column_types = dict(
        customer_id="string",
        total_orders="bigint",
        total_spent="double",
        last_order_date="date",
    )
    return create_df(spark, customers, **column_types).selectExpr(
        "*", "customer_id AS name"
    )


def test_medium_value_segment_bounds_are_inclusive(spark):
    customers = [
        ("a", 9, 4999.99),
        ("b", 10, 5000),
        ("c", 1, 10_000),
        ("d", 1, 10_000.01),
        ("e", 0, None),
    ]
    segments = customer_segmentation(
        create_totals_df(spark, *((*customer, None) for customer in customers))
    )
    assert collect_sorted_rows(
        segments, "customer_id", "value_segment", "frequency_segment"
    ) == [
        ("a", "LOW VALUE", "OCCASIONAL"),
        ("b", "MEDIUM VALUE", "FREQUENT"),
        ("c", "MEDIUM VALUE", "OCCASIONAL"),
        ("d", "HIGH VALUE", "OCCASIONAL"),
        ("e", "LOW VALUE", "OCCASIONAL"),
    ]


def test_churn_starts_at_31_days_inactive(spark):
    last_order_dates = {
        "a": "2024-12-02",
        "b": "2024-12-01",
        "c": None,
        "d": "2025-01-03",
    }
    churn = churn_customers(
        create_totals_df(
            spark,
            *(
                (customer_id, 1, 1, order_date)
                for customer_id, order_date in last_order_dates.items()
            ),
        ),
        TODAY,
    )
    statuses = collect_sorted_rows(
        churn, "customer_id", "days_inactive", "churn_status"
    )
    assert statuses == [
        ("a", 30, "ACTIVE"),
        ("b", 31, "CHURNED"),
        ("c", None, "ACTIVE"),
        ("d", -2, "ACTIVE"),
    ]


def test_win_back_list_scales_linearly_when_all_products_tie(spark):
    """A cross join of these customers and products would produce ten billion rows."""
    ids = spark.range(100_000)
    churned_customers = ids.selectExpr(
        "id AS customer_id",
        "'' AS name",
        "1 AS total_orders",
        "6000 AS total_spent",
        "DATE'2024' AS last_order_date",
    )
    purchases = create_df(
        spark,
        [(0, 0), (0, 0), (0, 1), (0, 3), (1, 1)],
        customer_id="bigint",
        product_id="bigint",
    )
    offers = win_back_list(
        churned_customers,
        ids.selectExpr("id AS product_id", "1 AS units"),
        purchases,
        TODAY,
    )
    assert collect_sorted_rows(offers.groupBy("offer_product").count()) == [
        (0, 99_999),
        (2, 1),
    ]
