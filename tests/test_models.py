"""Tests that the models learn the expected patterns without data leakage, using small synthetic datasets."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    create_raw_df,
    collect_sorted_rows,
)
from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, USER_ACTIVITY
from tillhouse.models.categories import impute_categories
from tillhouse.models.customers import predict_churn, predict_spend
from tillhouse.models.forecast import forecast_revenue_by_city
from tillhouse.models.order_outliers import compute_order_signals, score_orders
from tillhouse.models.recommender import recommend
from tillhouse.models.snapshots import get_snapshot_dates
from tillhouse.plans.shop import open_shop

CUTOFF, LOADED = date(2024, 7, 1), "2024-01-01"


@pytest.mark.parametrize(
    ("predict", "facts"),
    [
        (
            lambda shop, orders_df, activity_df: predict_churn(
                shop.customers, orders_df, activity_df, CUTOFF
            ),
            "churned",
        ),
        (
            lambda shop, orders_df, activity_df: predict_spend(
                shop.customers, orders_df, CUTOFF
            ),
            "actual_spend",
        ),
        (
            lambda shop, orders_df, activity_df: forecast_revenue_by_city(
                shop.customers, orders_df, CUTOFF
            ),
            "actual_revenue",
        ),
    ],
    ids=["churn", "spend", "forecast"],
)
def test_data_on_or_after_cutoff_does_not_leak_into_predictions(
    spark, exports, predict, facts
):
    shop = open_shop(spark, exports["odd"])
    pre_cutoff_dfs = shop.orders.where(
        F.col("order_date") < CUTOFF
    ), shop.activity.where(F.to_date("activity_time") < CUTOFF)
    full_result = predict(shop, shop.orders, shop.activity).toArrow()
    pre_cutoff_result = predict(shop, *pre_cutoff_dfs).toArrow()
    assert collect_sorted_rows(full_result, facts) != collect_sorted_rows(
        pre_cutoff_result, facts
    )
    assert_same_rows(
        full_result.drop_columns(facts), pre_cutoff_result.drop_columns(facts)
    )


def test_forecast_reproduces_weekly_seasonality(spark):
    days = (CUTOFF + timedelta(offset) for offset in range(-400, 28))
    orders_df = create_raw_df(
        spark,
        ORDERS,
        [(str(day), "unknown", day, 10 + 5 * day.weekday(), LOADED) for day in days],
    )
    rows = collect_sorted_rows(
        forecast_revenue_by_city(create_raw_df(spark, CUSTOMERS, []), orders_df, CUTOFF)
    )
    assert len(rows) == 28
    assert [forecast for _, _, forecast, _ in rows] == pytest.approx(
        [float(actual) for *_, actual in rows]
    )


def test_product_category_does_not_leak_into_its_own_prediction(spark):
    def predict_categories(*products):
        return collect_sorted_rows(
            impute_categories(create_raw_df(spark, PRODUCTS, products)),
            "product_id",
            "predicted_category",
        )

    other_products = [
        (name + n, name, label, 5, LOADED)
        for name, label in [("kite", "Toys"), ("mug", " home")]
        for n in "12"
    ]
    for category in ("Home", "Unique", None):
        assert predict_categories(
            ("a", "Red KITE", category, 5, LOADED), *other_products
        )[0] == ("a", "toys")
    assert predict_categories(
        ("a", None, "Toys", 5, LOADED), ("b", "mug", "", 90, LOADED)
    ) == [("a", None), ("b", "toys")]


def test_recommends_products_frequently_bought_together(spark):
    baskets = (
        [["tent", "pegs"]] * 20
        + [["pan", "lid"]] * 20
        + [["gum"]] * 22
        + [["tent"], ["pan"]]
    )
    baskets.append(["tent", "pegs", "pan", "lid", "gum"])
    rows = [(i, i, product) for i, basket in enumerate(baskets) for product in basket]
    recommendations = collect_sorted_rows(
        recommend(
            create_df(
                spark, rows, order_id="int", customer_id="int", product_id="string"
            ),
            length=2,
        )
    )
    products_by_customer = {
        customer: [row[2] for row in recommendations if row[0] == customer]
        for customer in (62, 63, 64)
    }
    assert products_by_customer == {62: ["pegs", "gum"], 63: ["lid", "gum"], 64: []}


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(3)
    product_groups = [[f"{letter}{n}" for n in range(6)] for letter in "abcdef"]
    baskets = [rng.sample(group, 4) for group in product_groups for _ in range(30)]
    rows = [
        (n, buyer, item)
        for n, basket in enumerate(baskets)
        for buyer in [rng.randrange(70)]
        for item in basket
    ]
    purchases = {(customer, product) for _, customer, product in rows}
    buyer_counts = Counter(product for _, product in purchases)
    expected = []
    for customer in sorted({customer for customer, _ in purchases}):
        purchased_products = [
            product for buyer, product in purchases if buyer == customer
        ]

        def score(product):
            expected_count = len(purchased_products) * (
                sum(n for other, n in buyer_counts.items() if other[0] == product[0])
                / len(purchases)
            )
            group_lift = (
                sum(other[0] == product[0] for other in purchased_products) + 1
            ) / (expected_count + 1)
            return (
                (len(purchased_products) + 5)
                * (buyer_counts[product] / len(purchases))
                * max(group_lift, 1)
            )

        top_products = sorted(
            set(buyer_counts) - set(purchased_products),
            key=lambda product: (-score(product), product),
        )[:3]
        expected += [
            (customer, rank, product, pytest.approx(score(product)))
            for rank, product in enumerate(top_products, 1)
        ]
    history_df = create_df(
        spark, rows, order_id="int", customer_id="int", product_id="string"
    )
    assert collect_sorted_rows(recommend(history_df, length=3)) == expected


def test_snapshot_dates_cover_every_complete_period_with_orders(spark):
    days = [
        CUTOFF - timedelta(days_back) for days_back in (-5, 0, *range(1, 721), 3001)
    ]
    orders_df = create_raw_df(
        spark, ORDERS, [("1", "1", day, 1, LOADED) for day in [*days, None, date.min]]
    )
    assert sorted(
        (CUTOFF - day).days for day in get_snapshot_dates(orders_df, CUTOFF, 30)
    )[:26] == [*range(0, 721, 30), 3030]


def test_most_injected_10x_amount_errors_score_in_top_decile(spark, exports):
    shop = open_shop(spark, exports["sample"])
    is_corrupted = F.xxhash64("order_id") % 100 == 0
    orders_df = shop.orders.withColumn(
        "total_amount", F.col("total_amount") * F.when(is_corrupted, 10).otherwise(1)
    )
    scored_df = score_orders(
        compute_order_signals(
            orders_df, shop.items, shop.products, shop.customers, shop.activity
        )
    )
    scores_pdf = scored_df.select(
        "outlier_score", is_corrupted.alias("slipped")
    ).toPandas()
    assert (
        scores_pdf.outlier_score.rank(pct=True)[scores_pdf.slipped] > 0.9
    ).mean() >= 0.6


def test_typical_amount_far_above_list_price_total_is_outlier(spark):
    rng = Random(8)
    quantities = {
        str(order_id): rng.choice([1, 2, 4, 8, 16, 32]) for order_id in range(300)
    }
    orders = [
        (order_id, str(int(order_id) % 20), CUTOFF, 10 * quantity, LOADED)
        for order_id, quantity in quantities.items()
    ]
    orders += [("padded", "1", CUTOFF, 160, LOADED), ("bare", None, None, 40, LOADED)]
    items = [
        (order_id, order_id, "1", quantity, LOADED)
        for order_id, quantity in {**quantities, "padded": 1}.items()
    ]
    items.append(("bare", "bare", None, 4, LOADED))
    rows_by_feed = {
        ORDERS: orders,
        ORDER_ITEMS: items,
        PRODUCTS: [("1", None, None, 10, LOADED)],
    }
    feeds = (ORDERS, ORDER_ITEMS, PRODUCTS, CUSTOMERS, USER_ACTIVITY)
    scored_df = score_orders(
        compute_order_signals(
            *(create_raw_df(spark, feed, rows_by_feed.get(feed, [])) for feed in feeds)
        )
    )
    assert collect_sorted_rows(
        scored_df.where("is_outlier"), "order_id", "main_signal"
    ) == [("padded", "amount_against_list_prices")]
