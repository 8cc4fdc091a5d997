"""Anomaly detection rules that supplement the three fact table rules with more specific baselines."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import LOADED_AT, ORDERS
from tillhouse.functions.text import repair_id
from tillhouse.functions.thresholds import (
    MOMENTS,
    Moments,
    SigmaRule,
    exceeds_threshold,
    money_moments,
    has_multiple_values,
)
from tillhouse.functions.times import month_of
from tillhouse.layers.anomalies import HIGH_QUANTITY, HIGH_VALUE, to_anomaly_records
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ranking import ntile_from_row_number, with_row_number
from tillhouse.sources.scratch import materialize

_CLIPPING_RULE = SigmaRule(sigmas=3, fallback=1.5)


def compute_customer_activity_levels(
    orders: DataFrame, activity: DataFrame
) -> DataFrame:
    """Count activities and orders per customer, flagging counts that are high relative to all customers."""
    events = union_all(
        df.select(F.lit(measure).alias("measure"), "customer_id")
        for measure, df in {"activities": activity, "orders": orders}.items()
    )
    counts = materialize(
        events.dropna()
        .groupBy("measure", "customer_id")
        .agg(F.count("*").alias("metric_value"))
    )
    thresholds = counts.groupBy("measure").agg(
        HIGH_VALUE.aggregate("metric_value").alias("threshold_value")
    )
    flag = F.when(
        exceeds_threshold("metric_value", F.col("threshold_value")), "YES"
    ).otherwise("NO")
    return counts.join(F.broadcast(thresholds), "measure").withColumn(
        "anomaly_flag", flag
    )


def find_activity_anomalies(activity_levels: DataFrame) -> DataFrame:
    """Convert the rows flagged by :func:`compute_customer_activity_levels` to anomaly log records."""
    anomaly_type = F.expr(
        "if(measure = 'orders', 'HIGH_CUSTOMER_ORDERS', 'HIGH_CUSTOMER_ACTIVITIES')"
    )
    return to_anomaly_records(
        activity_levels.filter("anomaly_flag = 'YES'"),
        anomaly_type,
        "customer_id",
        "metric_value",
    )


def compute_quantity_baselines(items: DataFrame) -> DataFrame:
    """Compute the mean quantity and anomaly threshold for each product."""
    return (
        items.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_rows"),
            F.avg("quantity").alias("mean_quantity"),
            HIGH_QUANTITY.aggregate("quantity").alias("threshold_value"),
            (~has_multiple_values("quantity")).alias("used_fallback"),
        )
    )


def find_quantity_anomalies(items: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return anomaly log records for items above their product's threshold, with ``product_id`` as the business key."""
    joined = skew_join(
        items, baselines.select("product_id", "threshold_value"), "product_id"
    )
    outliers = joined.filter(exceeds_threshold("quantity", F.col("threshold_value")))
    return to_anomaly_records(
        outliers, F.lit("HIGH_QUANTITY_FOR_PRODUCT"), "product_id", "quantity"
    )


def with_anomaly_counts(baselines: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add per-product counts from :func:`find_quantity_anomalies` to :func:`compute_quantity_baselines` output."""
    counts = anomalies.groupBy(F.col("business_key").alias("product_id")).agg(
        F.count("*").alias("flagged_rows")
    )
    return baselines.join(counts, "product_id", "left").fillna(0, ["flagged_rows"])


def find_orders_above_customer_baseline(
    orders: DataFrame, min_prior_orders: int = 5
) -> DataFrame:
    """Find orders with unusually high amounts relative to the same customer's orders on prior days.

    Running sums are computed over daily aggregates, which avoids sorting each customer's individual orders.
    """
    dated_orders = orders.dropna(subset=["customer_id", "order_date"])
    daily_stats = dated_orders.groupBy("customer_id", "order_date").agg(
        F.max("total_amount").alias("largest"), *money_moments("total_amount")
    )
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histories = daily_stats.withColumns(
        {name: F.sum(name).over(prior_window) for name in MOMENTS}
    )
    # Pre-filter on the mean, which is a lower bound on the threshold and much cheaper to compute.
    above_mean = histories.filter(
        f"amounts >= {min_prior_orders} AND 100 * double(largest) * amounts >= double(cents)"
    )
    thresholds = above_mean.withColumn("threshold_value", HIGH_VALUE.from_moments())
    outlier_days = thresholds.filter(
        exceeds_threshold("largest", F.col("threshold_value"))
    )
    candidates = skew_join(dated_orders, outlier_days, ["customer_id", "order_date"])
    outliers = candidates.filter(
        exceeds_threshold("total_amount", F.col("threshold_value"))
    )
    return outliers.select(
        *ORDERS.columns, F.col("amounts").alias("prior_orders"), "threshold_value"
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find orders that duplicate a previously loaded order under a different ID, along with the first-loaded ID.

    ``is_respelling`` is true when the IDs differ only in format, such as '7' and '7.0', so ID repair would merge them.
    """
    first_id = F.min(F.struct(LOADED_AT, "order_id"))["order_id"].alias("original_id")
    originals = (
        orders.groupBy(*ORDERS.attributes)
        .agg(first_id, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = skew_join(orders, originals, ORDERS.attributes).filter(
        "order_id <> original_id"
    )
    repaired_ids_match = repair_id("order_id") == repair_id("original_id")
    return duplicates.select(
        *ORDERS.columns, "original_id", repaired_ids_match.alias("is_respelling")
    )


def compute_value_deciles(orders: DataFrame) -> DataFrame:
    """Compute each order's exact rank and decile by descending amount."""
    ranked, row_count = with_row_number(
        orders.select("order_id", "total_amount"),
        [F.desc("total_amount"), "order_id"],
        "amount_rank",
    )
    return ranked.withColumn(
        "decile", ntile_from_row_number(F.col("amount_rank"), row_count, 10)
    )


def summarize_monthly_anomalies(
    anomaly_mart: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the anomaly count and the number and share of flagged orders by anomaly type and order month."""
    order_months = orders.select(
        "order_id", F.struct(month_of("order_date").alias("order_month")).alias("month")
    )
    per_order = anomaly_mart.groupBy(
        "anomaly_type", F.col("business_key").alias("order_id")
    ).agg(
        F.sum("anomaly_indicator").alias("findings"),
        F.max("metric_value").alias("metric_value"),
    )
    flagged = (
        per_order.join(order_months, "order_id")
        .groupBy("anomaly_type", "month")
        .agg(
            F.sum("findings").alias("anomaly_count"),
            F.count("*").alias("flagged_orders"),
            F.max("metric_value").alias("max_metric"),
        )
    )
    return flagged.join(order_months.groupBy("month").count(), "month").selectExpr(
        "anomaly_type",
        "month.order_month",
        "anomaly_count",
        "flagged_orders",
        "flagged_orders / count AS flagged_share",
        "max_metric",
    )


@dataclass(frozen=True)
class ClippingPass:
    """Statistics for one sigma clipping pass over the orders remaining after previous passes."""

    round_no: int
    orders_in: int
    mean_amount: float
    threshold_value: float
    orders_removed: int


def run_sigma_clipping(
    orders: DataFrame, rule: SigmaRule = _CLIPPING_RULE
) -> list[ClippingPass]:
    """Iteratively remove orders above the threshold and recompute it until no more orders are removed.

    The remaining orders are always those at or below a cutoff. Each pass therefore only aggregates the moments of
    the distinct amounts above its cutoff and subtracts them from the overall totals.
    """
    histogram = materialize(
        orders.groupBy("total_amount").agg(*money_moments("total_amount"))
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)) for name in MOMENTS]
    remaining = totals = Moments(*map(int, histogram.agg(*sums).first()))
    passes: list[ClippingPass] = []
    cutoff = math.inf
    while remaining.count and (not passes or passes[-1].orders_removed):
        threshold = rule.threshold_of(remaining)
        cutoff = min(cutoff, threshold)
        clipped = Moments(
            *map(
                int,
                histogram.filter(exceeds_threshold("total_amount", cutoff))
                .agg(*sums)
                .first(),
            )
        )
        previous, remaining = remaining, totals - clipped
        removed_count = previous.count - remaining.count
        passes.append(
            ClippingPass(
                len(passes) + 1, previous.count, previous.mean, threshold, removed_count
            )
        )
    return passes


def clipped_orders(orders: DataFrame, passes: list[ClippingPass]) -> DataFrame:
    """Return the orders removed by :func:`run_sigma_clipping`, with the ``round_no`` in which each was removed."""
    thresholds = [clipping_pass.threshold_value for clipping_pass in passes]
    removed = orders.filter(
        exceeds_threshold("total_amount", min(thresholds, default=math.inf))
    )
    exceeds = F.transform(
        F.lit(thresholds).cast("array<double>"),
        lambda cutoff: exceeds_threshold("total_amount", cutoff),
    )
    return removed.withColumn("round_no", F.array_position(exceeds, True).cast("int"))
