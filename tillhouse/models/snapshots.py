"""Point-in-time customer snapshots that provide features and labels for predictive models.

Models are trained on snapshots whose label window ended by the cutoff and applied to the snapshot at the cutoff.
Features only use days before their snapshot date, so data on or after the cutoff cannot leak into predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each task holds its customers' snapshots in memory, at about 200 bytes per snapshot.
_SNAPSHOTS_PER_TASK = 250_000


def get_snapshot_dates(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> list[date]:
    """Return the cutoff and the start date of every complete earlier period that contains an order."""
    periods_back = F.ceil(
        F.date_diff(F.lit(cutoff), "order_date") / horizon_days
    ).alias("back")
    # Safe to collect: the number of distinct periods is bounded by the date range, not the order count.
    order_periods = orders.select(periods_back).filter(
        F.col("back").between(1, (cutoff - date.min).days // horizon_days)
    )
    return [
        cutoff,
        *sorted(
            cutoff - timedelta(days=row.back * horizon_days)
            for row in order_periods.distinct().collect()
        ),
    ]


def estimate_snapshot_partitions(customers: DataFrame, days: Sequence[date]) -> int:
    """Estimate the snapshot partition count. Spark sizes by shuffle bytes and cannot account for the later explode."""
    required_partitions = -(-customers.count() * len(days) // _SNAPSHOTS_PER_TASK)
    return max(
        required_partitions, customers.sparkSession.sparkContext.defaultParallelism
    )


def build_order_snapshots(
    customers: DataFrame,
    orders: DataFrame,
    days: Sequence[date],
    horizon_days: int,
    tasks: int,
) -> DataFrame:
    """Build order features and the ``next_orders`` and ``next_spend`` labels per ``snapshot`` date and prior buyer."""

    def aggregate_between(agg_expr: str, min_age: int, max_age: int) -> Column:
        return F.expr(
            f"coalesce({agg_expr} FILTER (WHERE age BETWEEN {min_age} AND {max_age}), 0)"
        )

    daily = _aggregate_daily(orders, "order_date", F.sum("total_amount").alias("spend"))
    daily = daily.join(customers, "customer_id", "left_semi")
    return (
        _expand_to_snapshots(daily, days, tasks)
        .filter(F.col("age") > -horizon_days)
        .groupBy("customer_id", "snapshot")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS days_inactive"),
            F.max("age").alias("days_known"),
            *(
                aggregate_between("sum(events)", 1, lookback).alias(
                    f"orders_{lookback}"
                )
                for lookback in (30, 90, 365)
            ),
            *(
                aggregate_between("sum(spend)", 1, lookback).alias(f"spend_{lookback}")
                for lookback in (90, 365)
            ),
            aggregate_between("sum(events)", 1 - horizon_days, 0).alias("next_orders"),
            aggregate_between("sum(spend)", 1 - horizon_days, 0).alias("next_spend"),
        )
        .filter("days_inactive IS NOT NULL")
    )


def build_activity_snapshots(
    activity: DataFrame, days: Sequence[date], tasks: int
) -> DataFrame:
    """Build activity recency and frequency features per ``snapshot`` date and previously active customer."""
    return (
        _expand_to_snapshots(_aggregate_daily(activity, "activity_time"), days, tasks)
        .filter("age > 0")
        .groupBy("customer_id", "snapshot")
        .agg(
            F.min("age").alias("days_unseen"),
            F.expr("sum(if(age <= 30, events, 0)) AS activities_30"),
        )
    )


def build_feature_vector(expressions: Sequence[str]) -> Column:
    """Assemble SQL expressions into an MLlib feature vector."""
    return array_to_vector(
        F.array(*(F.expr(expression).cast("double") for expression in expressions))
    )


def _aggregate_daily(events: DataFrame, time: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per customer and ``day``, so the date range bounds the row count even for skewed keys."""
    return events.groupBy("customer_id", F.to_date(time).alias("day")).agg(
        F.count("*").alias("events"), *aggregates
    )


def _expand_to_snapshots(
    daily: DataFrame, days: Sequence[date], tasks: int
) -> DataFrame:
    """Explode rows by snapshot date, repartitioning by customer first so each snapshot is held by only one task."""
    exploded = daily.repartition(tasks, "customer_id").withColumn(
        "snapshot", F.explode(F.lit(list(days)))
    )
    return exploded.withColumn("age", F.date_diff("snapshot", "day"))
