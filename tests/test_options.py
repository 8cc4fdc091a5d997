"""Tests for the effect of each warehouse option, using the corner_shop dataset."""

import pytest

from tests import corner_shop
from tests.corner_shop import FIRST_RUN, SECOND_RUN
from tests.support import create_df, collect_sorted_rows
from tillhouse import Options, Warehouse, catalog
from tillhouse.feeds import ORDER_ITEMS
from tillhouse.layers.analytics import customer_360
from tillhouse.layers.marts import weighted_orders

NON_DEFAULT_OPTIONS = Options(
    repair_ids=True,
    keep_null_ids=True,
    track_corrections=True,
    null_is_a_change=True,
    whole_money=True,
    append_fact=True,
    reread_idle_feeds=True,
)


@pytest.fixture(scope="module")
def other(spark, tmp_path_factory):
    return corner_shop.load_warehouse(
        spark, tmp_path_factory.mktemp("other_options"), NON_DEFAULT_OPTIONS
    )


def view(warehouse, name, **overrides):
    catalog.publish_views(
        Warehouse.open(warehouse.spark, warehouse.root, **overrides), SECOND_RUN.date()
    )
    return warehouse.spark.table(name)


def test_repair_ids_lets_order_join_to_customer(other):
    assert collect_sorted_rows(
        other.fact_orders.read(through=1).filter("order_id = '2'"), "customer_id"
    ) == [("2",)]


def test_keep_null_ids_retains_item_without_id(loaded, other):
    assert (
        loaded.validated(ORDER_ITEMS).read().filter("order_item_id IS NULL").count()
        == 0
    )
    assert (
        other.validated(ORDER_ITEMS).read().filter("order_item_id IS NULL").count() == 1
    )


def test_corrections_update_dimensions_only_when_tracked(loaded, other):
    def get_customer_versions(warehouse):
        customers = warehouse.dim_customers.read().filter("customer_id IN ('1', '3')")
        return collect_sorted_rows(
            customers, "customer_id", "effective_start", "effective_end", "city"
        )

    assert get_customer_versions(loaded) == [
        ("1", FIRST_RUN, None, "Oslo"),
        ("3", FIRST_RUN, None, None),
    ]
    assert get_customer_versions(other) == [
        ("1", FIRST_RUN, SECOND_RUN, "Oslo"),
        ("1", SECOND_RUN, None, "Rome"),
        ("3", FIRST_RUN, SECOND_RUN, None),
        ("3", SECOND_RUN, None, "Oslo"),
    ]
    product_versions = collect_sorted_rows(
        other.dim_products.written().filter("product_id = '1'"), "price", "product_sk"
    )
    assert product_versions == [
        (10, product_versions[0][1]),
        (12, product_versions[0][1]),
    ]


def test_whole_money_rounds_half_away_from_zero(other):
    assert set(
        collect_sorted_rows(
            other.fact_orders.read().filter("order_id = '1'"), "total_amount"
        )
    ) == {(21,)}


def test_append_fact_keeps_one_copy_per_run_with_its_customer_versions(other):
    assert collect_sorted_rows(
        other.fact_orders.written().groupBy("run_no").count()
    ) == [(1, 6), (2, 6)]
    daily_activity = view(other, "customer_activity_mart").filter(
        "customer_id IN ('1', '2') AND activity_date = '2025-01-01'"
    )
    assert collect_sorted_rows(
        daily_activity, "customer_id", "city", "total_orders", "total_spent"
    ) == [
        ("1", "Oslo", 1, 63),
        ("1", "Rome", 1, 63),
        ("2", "Rome", 1, 20),
    ]


def test_reread_idle_feeds_does_not_log_duplicate_exceptions(loaded, other):
    def get_second_run_stats(warehouse):
        stats = warehouse.validation_history.written(after=1).filter(
            "source_table = 'raw_user_activity'"
        )
        return collect_sorted_rows(
            stats, "used_fallback", "rows_read", "rows_inserted", "table_rows"
        )

    assert get_second_run_stats(loaded) == [(False, 0, 0, 1)]
    assert get_second_run_stats(other) == [(True, 2, 0, 1)]
    assert other.dq_exception_log.written(after=1).isEmpty()


@pytest.mark.parametrize(
    ("changes", "column", "by_customer"),
    [
        ({"all_anomaly_runs": True}, "anomaly_count", [0, 0, 0, 2]),
        ({"anomalies_by_business_key": True}, "anomaly_count", [0, 0, 1, 0]),
        ({"count_orders_once": True}, "total_spent", [27.5, 63.75, 63.75, 100.0]),
        ({"fill_missing_spend": False}, "total_spent", [48.0, None, None, 100.0]),
    ],
)
def test_customer_360_options(loaded, changes, column, by_customer):
    profiles = collect_sorted_rows(
        view(loaded, "customer_360", **changes), "customer_id", column
    )
    assert profiles == list(zip(["1", "2.0", "3", "5"], by_customer))


def test_anomaly_join_on_business_key_fans_out_spend(spark, loaded):
    anomalies = create_df(spark, [("1",), ("1",), ("1",)], business_key="string")
    sales = weighted_orders(loaded.fact_orders.read())
    profiles = customer_360(
        loaded.dim_customers.read(), sales, anomalies, by_business_key=True
    )
    buyers = collect_sorted_rows(
        profiles.filter("total_orders > 0"),
        "customer_id",
        "total_spent",
        "avg_order_value",
    )
    assert buyers == [("1", 3 * 48.0, 16.0), ("5", 100.0, 100.0)]


@pytest.mark.parametrize(
    ("unsold_rank_first", "products"), [(False, "2"), (True, "45678")]
)
def test_unsold_products_can_outrank_best_sellers(loaded, unsold_rank_first, products):
    recommendations = view(
        loaded, "recommendations", unsold_rank_first=unsold_rank_first
    ).filter("customer_id = '5'")
    assert collect_sorted_rows(recommendations) == [
        ("5", product_id) for product_id in products
    ]


def test_warehouse_persists_options_and_rejects_changes_affecting_stored_rows(
    spark, other
):
    assert Warehouse.open(spark, other.root).options == NON_DEFAULT_OPTIONS
    Warehouse.open(spark, other.root, count_orders_once=True).record_options()
    with pytest.raises(ValueError, match="another choice of repair_ids"):
        Warehouse.open(spark, other.root, repair_ids=False).record_options()
