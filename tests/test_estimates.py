"""Test that each approximation is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import expected_result, read_export, collect_sorted_rows
from tillhouse.feeds import USER_ACTIVITY
from tillhouse.operators.heavy_hitters import estimate_heavy_hitters
from tillhouse.plans import estimates


@pytest.fixture(params=["odd", "sample", "empty"])
def export(request, exports):
    return exports[request.param]


def assert_close_counts(approx_counts, exact_sets):
    assert approx_counts == pytest.approx(
        {group: len(members) for group, members in exact_sets.items()}, rel=0.05, abs=2
    )


def assert_close_rank(sorted_values, value, expected_rank):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = len(sorted_values) / 1000 + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= expected_rank <= max_rank + tolerance
    )


def test_active_customers(spark, export):
    customers_by_day = defaultdict(set)
    for customer_id, activity_time in collect_sorted_rows(
        read_export(export, USER_ACTIVITY), "customer_id", "activity_time"
    ):
        if customer_id is not None and activity_time is not None:
            customers_by_day[activity_time.date()].add(customer_id)
    exact_sets = defaultdict(set)
    for day, customers in customers_by_day.items():
        exact_sets["day", day] = customers
        exact_sets["month", day.replace(day=1)] |= customers
        exact_sets["last_30_days", day] = set().union(
            *(customers_by_day.get(day - timedelta(lag), ()) for lag in range(30))
        )

    actual = collect_sorted_rows(estimates.approx_active_customers(spark, export))
    assert_close_counts(
        {(period, day): count for period, day, count in actual}, exact_sets
    )


def test_product_reach(spark, export):
    category_by_product = dict(
        collect_sorted_rows(
            expected_result("validate_products", export), "product_id", "category"
        )
    )
    order_lines = collect_sorted_rows(
        expected_result("order_mart", export),
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
    )
    units = Counter()
    buyers = defaultdict(set)
    orders = defaultdict(set)
    for order_id, customer_id, product_id, quantity in order_lines:
        for group in (
            ("product", product_id),
            ("category", category_by_product[product_id]),
        ):
            units[group] += quantity
            buyers[group].add(customer_id)
            orders[group].add(order_id)

    actual = collect_sorted_rows(estimates.approx_product_reach(spark, export))
    assert {row[:2]: row[2] for row in actual} == units
    assert_close_counts({row[:2]: row[3] for row in actual}, buyers)
    assert_close_counts({row[:2]: row[4] for row in actual}, orders)


def test_order_value_quantiles(spark, export):
    amounts_by_month = defaultdict(list)
    for amount, order_date in collect_sorted_rows(
        expected_result("validate_orders", export), "total_amount", "order_date"
    ):
        amounts_by_month[order_date and order_date.replace(day=1)].append(amount)

    actual = collect_sorted_rows(estimates.approx_order_value_quantiles(spark, export))
    assert {row[0]: row[1] for row in actual} == {
        month: len(amounts) for month, amounts in amounts_by_month.items()
    }
    for month, count, *quantiles in actual:
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            assert_close_rank(amounts_by_month[month], amount, probability * count)


def test_top_decile_orders(spark, export):
    orders = collect_sorted_rows(
        expected_result("validate_orders", export), "order_id", "total_amount"
    )
    actual = collect_sorted_rows(estimates.approx_top_decile_orders(spark, export))
    assert bool(actual) == bool(orders)
    for cutoff in {row[2] for row in actual}:
        assert actual == [
            (order_id, amount, cutoff)
            for order_id, amount in orders
            if amount >= cutoff
        ]
        assert_close_rank(
            sorted(-amount for _, amount in orders), -cutoff, len(orders) / 10
        )


def test_best_sellers(spark, export):
    units = Counter()
    for product_id, quantity in collect_sorted_rows(
        expected_result("validate_order_items", export), "product_id", "quantity"
    ):
        if product_id is not None:
            units[product_id] += quantity

    actual = collect_sorted_rows(estimates.approx_best_sellers(spark, export))
    assert {row[0] for row in actual} >= {
        product_id for product_id in units if units[product_id] >= 0.005 * units.total()
    }
    for product_id, estimate, total in actual:
        assert total == units.total()
        assert (
            units[product_id] >= 0.004 * total
            and abs(estimate - units[product_id]) <= 0.001 * total
        )


def test_heavy_hitters_error_bound_holds_with_far_fewer_counters_than_keys(spark):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "string(if(id % 3 = 0, id % 4, id)) AS key", "2 AS weight"
    )
    summary = dict(
        collect_sorted_rows(estimate_heavy_hitters(df, "key", "weight", counters=50))
    )
    assert summary.pop(None) == 180_000 and len(summary) <= 3 * 50
    for key, weight in {"0": 15_000, "1": 15_002, "2": 15_002, "3": 15_000}.items():
        assert weight - 180_000 / 51 <= summary[key] <= weight
