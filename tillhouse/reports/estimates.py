"""Approximate reports that use bounded-size sketches to avoid the shuffle cost of exact counts and full sorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import month_of
from tillhouse.operators.heavy_hitters import estimate_heavy_hitters
from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import materialize

# HyperLogLog with 2^14 registers: at most 16 KB per sketch and a standard error below 1%.
_REGISTER_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def build_daily_customer_sketches(raw_activity: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of active customers for each day. Duplicate rows do not affect the result."""
    events = raw_activity.dropna(subset=["customer_id", "activity_time"])
    return events.groupBy(F.to_date("activity_time").alias("day")).agg(
        _build_hll_sketch("customer_id").alias("customers")
    )


def estimate_active_customers(
    daily_sketches: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Estimate active customers per day, trailing window and month by merging the daily sketches."""
    period_dates = {
        "day": F.col("day"),
        "month": month_of("day"),
        f"last_{trailing_days}_days": F.explode(
            F.sequence("day", F.date_add("day", trailing_days - 1))
        ),
    }
    sketches = union_all(
        daily_sketches.select(
            F.lit(span).alias("span"),
            period_date.alias("period_date"),
            "day",
            "customers",
        )
        for span, period_date in period_dates.items()
    )
    periods = sketches.groupBy("span", "period_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"),
        F.max("day").alias("last_day"),
    )
    # A trailing window is only reported if it ends on a day with activity.
    return periods.filter("last_day >= period_date").drop("last_day")


def estimate_product_reach(order_mart: DataFrame, products: DataFrame) -> DataFrame:
    """Return units and approximate buyer and order counts per product and, by merging sketches, per category."""
    per_product = order_mart.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        _build_hll_sketch("customer_id").alias("buyers"),
        _build_hll_sketch("order_id").alias("order_count"),
    )
    sketches = per_product.join(
        products.select("product_id", "category"), "product_id"
    ).selectExpr(
        "stack(2, 'product', product_id, 'category', category) AS (breakdown, group_key)",
        "*",
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("buyers", "order_count")
    )
    return sketches.groupBy("breakdown", "group_key").agg(
        F.sum("units").alias("units"), *estimates
    )


def estimate_monthly_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order amounts for each month."""
    monthly = orders.groupBy(month_of("order_date").alias("order_month")).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "amounts"
        ),
    )
    return monthly.selectExpr(
        "*", "amounts[0] AS p50", "amounts[1] AS p90", "amounts[2] AS p99"
    ).drop("amounts")


def estimate_top_decile_orders(orders: DataFrame) -> DataFrame:
    """Return orders whose amount is at or above the approximate top-decile cutoff."""
    cutoff = orders.agg(
        -F.percentile_approx(-F.col("total_amount"), 0.1, _QUANTILE_ACCURACY)
    ).scalar()
    return orders.select("order_id", "total_amount", cutoff.alias("cutoff")).filter(
        "total_amount >= cutoff"
    )


def find_heavy_hitter_products(
    items: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return all products with at least ``min_share`` of units sold, and none below ``min_share - max_error``."""
    summary = materialize(
        estimate_heavy_hitters(
            items, "product_id", "quantity", counters=round(1 / max_error)
        )
    )
    total = summary.filter("product_id IS NULL").select("quantity").scalar()
    estimates = (
        summary.dropna()
        .withColumnRenamed("quantity", "estimated_units")
        .withColumn("total_units", total)
    )
    return estimates.filter(
        F.col("estimated_units") >= F.col("total_units") * (min_share - max_error)
    )


def _build_hll_sketch(column: str) -> Column:
    """Aggregate ``column`` into an HLL sketch. IDs are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), _REGISTER_BITS)
