"""Score orders for possible fraud using multivariate outlier detection.

Normal orders are modelled as a single Gaussian, which is refitted after excluding outliers. The Mahalanobis
distance also detects unusual combinations, such as a large amount for a few cheap items.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import ORDERS
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.sources.scratch import materialize

# All signals are on a log scale. A null signal is treated as having no deviation from the mean.
SIGNALS = {
    "amount": "log1p(total_amount)",
    "item_count": "log1p(coalesce(items, 0))",
    "largest_quantity": "ln(largest_quantity)",
    "amount_against_list_prices": "log1p(total_amount) - log1p(list_value)",
    "amount_against_own_usual": "log1p(total_amount) - usual_amount",
    "orders_that_day": "log1p(day_orders) - log1p(usual_orders)",
    "activity_that_day": "log1p(day_activities) - log1p(usual_activities)",
    "account_age": "log1p(if(order_date < signup_date, 0, date_diff(order_date, signup_date)))",
}

# Added to every variance, so that a difference of about 10% is never anomalous on its own.
_VARIANCE_FLOOR = 0.01


@dataclass(frozen=True)
class SignalDistribution:
    """Mean and covariance of the signals."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, signals: DataFrame) -> SignalDistribution:
        means = signals.agg(
            *(F.coalesce(F.avg(name), F.lit(0.0)) for name in SIGNALS)
        ).first()
        deviations = _build_deviation_exprs(means)
        covariance_exprs = (
            f"coalesce(avg({x} * {y}), 0)" for x in deviations for y in deviations
        )
        covariance = np.reshape(
            signals.selectExpr(*covariance_exprs).first(),
            (len(deviations), len(deviations)),
        )
        return cls(
            np.array(means), covariance + _VARIANCE_FLOOR * np.eye(len(deviations))
        )

    def distance(self) -> Column:
        """Return the Mahalanobis distance of a row's signals from the mean."""
        whitening = np.tril(np.linalg.inv(np.linalg.cholesky(self.covariance)))
        deviations = _build_deviation_exprs(self.mean)
        components = (
            " + ".join(
                f"{weight}D * {dev}" for weight, dev in zip(row, deviations) if weight
            )
            for row in whitening
        )
        return F.expr(
            f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
        )

    def main_signal(self) -> Column:
        """Return the name of the signal with the largest absolute z-score."""
        stddevs = np.sqrt(np.diag(self.covariance))
        z_scores = (
            f"(abs({dev}) / {stddev}D, '{name}')"
            for name, dev, stddev in zip(
                SIGNALS, _build_deviation_exprs(self.mean), stddevs
            )
        )
        return F.expr(f"greatest({', '.join(z_scores)}).col2")


def compute_order_signals(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    activity: DataFrame,
) -> DataFrame:
    """Return every order with one added column per entry in ``SIGNALS``."""
    basket_stats = (
        skew_join(items, products.select("product_id", "price"), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("items"),
            F.max("quantity").alias("largest_quantity"),
            F.expr(
                "if(count(price) = count(*), sum(quantity * price), NULL) AS list_value"
            ),
        )
    )
    daily_stats = _compute_customer_daily_stats(orders, activity).join(
        customers.select("customer_id", "signup_date"), "customer_id", "left"
    )
    enriched = skew_join(
        orders.join(basket_stats, "order_id", "left"),
        daily_stats,
        ["customer_id", "order_date"],
        "left",
    )
    return enriched.selectExpr(
        *ORDERS.columns, *(f"{expr} AS {name}" for name, expr in SIGNALS.items())
    )


def score_orders(
    signals: DataFrame, threshold: float = 6.0, num_refits: int = 1
) -> DataFrame:
    """Return each order's ``outlier_score`` and ``main_signal``, flagging scores above ``threshold`` as outliers."""
    signals = materialize(signals)
    model = SignalDistribution.fit(signals)
    for _ in range(num_refits):
        model = SignalDistribution.fit(signals.filter(model.distance() <= threshold))
    scored = signals.select(
        *ORDERS.columns,
        model.distance().alias("outlier_score"),
        model.main_signal().alias("main_signal"),
    )
    return scored.withColumn("is_outlier", F.col("outlier_score") > threshold)


def _compute_customer_daily_stats(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """Aggregate orders and activity per customer and order date, and add the customer's averages over those dates."""
    events = union_all(
        [
            orders,
            activity.selectExpr(
                "customer_id", "activity_id", "date(activity_time) AS order_date"
            ),
        ]
    )
    daily_stats = (
        events.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("order_id").alias("day_orders"),
            F.count("activity_id").alias("day_activities"),
            F.sum(F.log1p("total_amount")).alias("log_amounts"),
        )
    )
    customer_window = Window.partitionBy("customer_id")
    return daily_stats.filter("day_orders > 0").withColumns(
        {
            "usual_amount": F.sum("log_amounts").over(customer_window)
            / F.sum("day_orders").over(customer_window),
            "usual_orders": F.avg("day_orders").over(customer_window),
            "usual_activities": F.avg("day_activities").over(customer_window),
        }
    )


def _build_deviation_exprs(means) -> list[str]:
    return [f"coalesce({name} - ({mean}D), 0)" for name, mean in zip(SIGNALS, means)]
