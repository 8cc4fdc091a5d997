"""Customer activity reports: engagement, sessions and the conversion funnel."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import plain_label
from tillhouse.layers.analytics import CHURN_DAYS
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sessions import sessionize


def compute_engagement(
    customers: DataFrame, orders: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Summarize each customer's activity and classify their recent engagement as BUYING, BROWSING or DORMANT."""
    daily_activity = activity.groupBy("customer_id", F.to_date("activity_time")).agg(
        F.count("*").alias("activities"),
        F.max(F.struct("activity_time", "activity_id", "activity_type")).alias(
            "latest"
        ),
    )
    activity_stats = daily_activity.groupBy("customer_id").agg(
        F.sum("activities").alias("activity_count"),
        F.count("*").alias("active_days"),
        F.max("latest").alias("latest"),
    )
    last_orders = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date")
    )
    churn_cutoff = F.lit(as_of - timedelta(days=CHURN_DAYS))
    status = (
        F.when(F.col("last_order_date") >= churn_cutoff, "BUYING")
        .when(F.to_date("latest.activity_time") >= churn_cutoff, "BROWSING")
        .otherwise("DORMANT")
    )
    profiles = customers.join(activity_stats, "customer_id", "left").join(
        last_orders, "customer_id", "left"
    )
    return profiles.fillna(0, ["activity_count", "active_days"]).select(
        "customer_id",
        "activity_count",
        "active_days",
        F.col("latest.activity_time").alias("last_activity_time"),
        F.col("latest.activity_type").alias("last_activity_type"),
        "last_order_date",
        status.alias("status"),
    )


def sessionize_activity(
    activity: DataFrame, timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each customer's events into sessions, splitting on inactivity gaps longer than ``timeout``."""
    counts = {
        "activity_count": F.lit(True),
        "checkouts": plain_label("activity_type") == "checkout",
    }
    return sessionize(
        activity.dropna(subset="customer_id"),
        "customer_id",
        "activity_time",
        timeout,
        counts,
    )


def compute_daily_funnel(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Count customers per day at each funnel stage: visit, browse, add to cart, checkout and order.

    A customer reaches the checkout stage if any cart event falls between their first browse and last checkout.
    Each cart event is evaluated independently, which avoids sorting events per customer.
    """
    customer_day_key = ["customer_id", "activity_date"]
    events = activity.dropna(subset="customer_id").select(
        "customer_id",
        F.to_date("activity_time").alias("activity_date"),
        plain_label("activity_type").alias("step"),
        "activity_time",
    )
    step_times = events.groupBy(*customer_day_key).agg(
        F.expr("min(activity_time) FILTER (WHERE step = 'browse') AS first_browse"),
        F.expr("max(activity_time) FILTER (WHERE step = 'cart_add') AS last_cart"),
        F.expr("max(activity_time) FILTER (WHERE step = 'checkout') AS last_checkout"),
    )
    carts = skew_join(
        events.filter("step = 'cart_add'"),
        step_times.filter("first_browse < last_checkout"),
        customer_day_key,
    )
    converted_carts = carts.filter(
        "first_browse < activity_time AND activity_time < last_checkout"
    )
    checkouts = converted_carts.select(*customer_day_key).distinct()
    order_days = orders.selectExpr(
        "customer_id", "order_date AS activity_date", "true AS has_order"
    ).distinct()

    upper_funnel = step_times.groupBy("activity_date").agg(
        F.count("*").alias("visitors"),
        F.count("first_browse").alias("browsed"),
        F.expr("count_if(first_browse < last_cart) AS carted"),
    )
    lower_funnel = (
        checkouts.join(order_days, customer_day_key, "left")
        .groupBy("activity_date")
        .agg(F.count("*").alias("checked_out"), F.count("has_order").alias("ordered"))
    )
    return upper_funnel.join(lower_funnel, "activity_date", "left").fillna(0)
