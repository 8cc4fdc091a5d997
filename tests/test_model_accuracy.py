"""Tests that each model reports exact actuals on every dataset and beats a simple baseline on held-out sample data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import expected_result, collect_sorted_rows
from tillhouse.plans import models

DATASETS = ["sample", "odd", "empty"]


def parametrize_datasets(plan):
    return pytest.mark.parametrize(
        ("plan", "shop"),
        [pytest.param(plan, dataset, id=dataset) for dataset in DATASETS],
    )


@pytest.fixture(scope="module")
def work(spark, exports):
    return lambda plan, shop: plan(spark, exports[shop]).toArrow()


def orders_by_customer(export, cutoff):
    """Map each valid customer with an order before the cutoff to all their orders as (days since cutoff, amount)."""
    valid_ids = {
        customer
        for (customer,) in collect_sorted_rows(
            expected_result("validate_customers", export), "customer_id"
        )
    }
    orders = defaultdict(list)
    for _, customer, order_date, amount, _ in collect_sorted_rows(
        expected_result("validate_orders", export)
    ):
        if customer in valid_ids and order_date:
            orders[customer].append(((order_date - cutoff).days, amount))
    return {
        customer: rows for customer, rows in sorted(orders.items()) if min(rows)[0] < 0
    }


def roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


@parametrize_datasets(models.personal_recommendations)
def test_recommendations(exports, outcome, plan, shop):
    sales = expected_result("order_mart", exports[shop])
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    for customer, product, order_date in collect_sorted_rows(
        sales, "customer_id", "product_id", "order_date"
    ):
        if order_date and order_date < date(2024, 10, 1):
            train_purchases[customer].add(product)
        elif order_date:
            holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    candidates = {
        customer: [item for item in by_popularity if item not in products]
        for customer, products in train_purchases.items()
    }

    rows = collect_sorted_rows(outcome)
    expected_ranks = [
        (customer, rank + 1)
        for customer in sorted(train_purchases)
        for rank in range(len(candidates[customer][:5]))
    ]
    assert [row[:2] for row in rows] == expected_ranks
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[1]))
    for customer, _, product, _, bought_later in rows:
        assert product in candidates[customer] and bought_later == (
            (customer, product) in holdout_purchases
        )
    if shop == "sample":
        baseline_hits = sum(
            (customer, item) in holdout_purchases
            for customer in train_purchases
            for item in candidates[customer][:5]
        )
        assert sum(row[4] for row in rows) >= 0.9 * baseline_hits


@parametrize_datasets(models.customer_clusters)
def test_clusters(exports, outcome, plan, shop):
    feature_cols = ["recency_days", "order_count", "spend"]
    rfm_scores = expected_result("customer_rfm_scores", exports[shop])
    assert collect_sorted_rows(
        outcome, "customer_id", *feature_cols
    ) == collect_sorted_rows(rfm_scores, "customer_id", *feature_cols)
    if shop == "sample":
        customers_pdf = outcome.to_pandas()
        features = np.log1p(customers_pdf[feature_cols].astype(float).clip(lower=0))
        features = (features - features.mean()) / features.std()
        centroids = features.groupby(customers_pdf.cluster_id).mean()
        squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(
            axis=2
        )
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (
            squared_distances.argmin(axis=1) == customers_pdf.cluster_id
        ).mean() >= 0.95
        assert (
            squared_distances[customers_pdf.index, customers_pdf.cluster_id].sum()
            <= 0.35 * (features.values**2).sum()
        )


@parametrize_datasets(models.churn_prediction)
def test_churn(exports, outcome, plan, shop):
    assert collect_sorted_rows(outcome, "customer_id", "days_inactive", "churned") == [
        (
            customer,
            min(-offset for offset, _ in orders if offset < 0),
            not any(0 <= offset < 30 for offset, _ in orders),
        )
        for customer, orders in orders_by_customer(
            exports[shop], date(2024, 12, 1)
        ).items()
    ]
    customers_pdf = outcome.to_pandas()
    assert customers_pdf.churn_probability.between(0, 1).all()
    if shop == "sample":
        baseline_auc = roc_auc(customers_pdf.days_inactive, customers_pdf.churned)
        assert (
            roc_auc(customers_pdf.churn_probability, customers_pdf.churned)
            > baseline_auc
        )
        assert customers_pdf.churn_probability.mean() == pytest.approx(
            customers_pdf.churned.mean(), abs=0.1
        )


@parametrize_datasets(models.customer_spend_prediction)
def test_spend(exports, outcome, plan, shop):
    assert collect_sorted_rows(
        outcome, "customer_id", "prior_spend", "actual_spend"
    ) == [
        (
            customer,
            *(
                sum(amount for offset, amount in orders if start <= offset < start + 90)
                for start in (-90, 0)
            ),
        )
        for customer, orders in orders_by_customer(
            exports[shop], date(2024, 10, 1)
        ).items()
    ]
    prior, predicted, actual = (
        outcome.drop_columns("customer_id").to_pandas().astype(float).values.T
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if shop == "sample":
        assert (
            abs(predicted - actual).mean() <= 0.85 * abs(prior.mean() - actual).mean()
        )
        assert 0.5 <= predicted.sum() / actual.sum() <= 2


@parametrize_datasets(models.revenue_forecast)
def test_forecast(exports, outcome, plan, shop):
    cutoff = date(2024, 12, 1)
    orders = expected_result("validate_orders", exports[shop])
    city_by_customer = dict(
        collect_sorted_rows(
            expected_result("validate_customers", exports[shop]), "customer_id", "city"
        )
    )
    revenue = Counter()
    for customer, day, amount in collect_sorted_rows(
        orders, "customer_id", "order_date", "total_amount"
    ):
        if day:
            revenue[city_by_customer.get(customer), day] += amount
    forecast_keys = {
        (city, cutoff + timedelta(offset))
        for city, day in revenue
        if day < cutoff
        for offset in range(28)
    }

    rows = collect_sorted_rows(outcome)
    assert Counter((city, day, actual) for city, day, _, actual in rows) == {
        (*key, revenue[key]): 1 for key in forecast_keys
    }
    assert all(0 <= row[2] < np.inf for row in rows)
    if shop == "sample":
        daily_pdf = (
            outcome.to_pandas()
            .groupby("forecast_date")[["forecast_revenue", "actual_revenue"]]
            .sum()
            .astype(float)
        )
        trailing_mean = (
            float(
                sum(
                    amount
                    for (_, day), amount in revenue.items()
                    if 0 < (cutoff - day).days <= 28
                )
            )
            / 28
        )
        assert (
            abs(daily_pdf.forecast_revenue - daily_pdf.actual_revenue).mean()
            < abs(trailing_mean - daily_pdf.actual_revenue).mean()
        )


@parametrize_datasets(models.product_category_fill)
def test_category_imputation(exports, outcome, plan, shop):
    products = collect_sorted_rows(
        expected_result("validate_products", exports[shop]), "product_id", "category"
    )
    category_by_product = {
        product: (category or "").strip(" ").lower() or None
        for product, category in products
    }
    rows = collect_sorted_rows(outcome)
    assert [row[:2] for row in rows] == list(category_by_product.items())
    for _, category, predicted, imputed in rows:
        assert (
            predicted is not None
            and predicted in category_by_product.values()
            and imputed == (category or predicted)
        )
    if shop == "sample":
        assert (
            np.mean(
                [
                    category == predicted
                    for _, category, predicted, _ in rows
                    if category
                ]
            )
            >= 0.7
        )


@parametrize_datasets(models.order_outlier_model)
def test_outlier_scores(exports, outcome, plan, shop):
    assert collect_sorted_rows(outcome, "order_id") == collect_sorted_rows(
        expected_result("validate_orders", exports[shop]), "order_id"
    )
    orders_pdf = outcome.to_pandas()
    assert np.isfinite(orders_pdf.outlier_score).all()
    if shop == "sample":
        assert 0 < orders_pdf.is_outlier.mean() < 0.05
