"""Streaming jobs for the order feed: live daily revenue and high-value order alerts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import LOADED_AT, ORDERS
from tillhouse.functions.thresholds import MOMENTS, exceeds_threshold, money_moments
from tillhouse.layers.anomalies import HIGH_VALUE, to_anomaly_records
from tillhouse.layers.anomaly_log import append_anomalies
from tillhouse.layers.validation import get_latest_rows, get_first_valid_rows
from tillhouse.operators.joins import (
    filter_by_keys,
    prune_by_batch_keys,
    skew_join,
    union_all,
)
from tillhouse.operators.merge import get_rows_to_insert
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.run_table import RunTable
from tillhouse.streaming.runner import read_raw_stream, start_job
from tillhouse.warehouse import Warehouse

_VALUE_ALERTS = "order_value_alerts"


def get_daily_revenue_table(warehouse: Warehouse) -> RunTable:
    """Return the output table of :func:`start_daily_revenue`."""
    schema = "order_date date, order_count bigint, revenue decimal(38,2), avg_order_value double"
    return warehouse.state("live/daily_revenue", schema)


def start_daily_revenue(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate revenue by order date, handling out-of-order, corrected and invalidated orders.

    Each batch retracts its orders' previous contributions and adds their new ones, so the totals are never
    fully recomputed. Compaction drops superseded order versions.
    """
    revenue_table = get_daily_revenue_table(warehouse)
    schema = f"{ORDERS.schema}, replaced struct<order_date: date, total_amount: decimal(10,2)>"
    versions_table = warehouse.table(
        "state/order_versions", schema, sorted_by=("order_id",)
    )

    def update_revenue(batch_df: DataFrame, run: int) -> None:
        existing_df = prune_by_batch_keys(
            versions_table.read().drop("replaced"), batch_df, "order_id"
        )
        versions_table.write(
            run, _filter_newer_orders(existing_df, get_latest_rows(batch_df, ORDERS))
        )
        changes_df = versions_table.written(run - 1, run)
        revenue_dfs = [
            revenue_table.read(run - 1),
            _to_revenue_deltas(changes_df, 1),
            _to_revenue_deltas(changes_df.select("replaced.*"), -1),
        ]
        sum_exprs = (F.sum(name).alias(name) for name in ("order_count", "revenue"))
        daily_totals_df = (
            union_all(revenue_dfs)
            .groupBy("order_date")
            .agg(*sum_exprs)
            .filter("order_count > 0")
        )
        revenue_table.replace(
            run,
            daily_totals_df.selectExpr(
                "*", "double(revenue) / order_count AS avg_order_value"
            ),
        )
        versions_table.compact_if_due(keep=lambda df: get_latest_rows(df, ORDERS))

    return start_job(
        warehouse,
        "daily_revenue",
        read_raw_stream(warehouse, ORDERS),
        update_revenue,
        [versions_table, revenue_table],
        every,
    )


def _filter_newer_orders(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming orders that are new or supersede all existing versions, with prior values in ``replaced``."""
    precedence = F.struct(LOADED_AT, *ORDERS.attributes)
    revenue_fields = F.struct("order_date", "total_amount")
    current_df = get_latest_rows(
        filter_by_keys(existing_df, incoming_df, "order_id"), ORDERS
    )
    lookup_df = current_df.select(
        "order_id", precedence.alias("rival"), revenue_fields.alias("replaced")
    )
    return incoming_df.join(lookup_df, "order_id", "left").filter(
        F.col("rival").isNull() | (precedence > F.col("rival"))
    )


def _to_revenue_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    valid_df = orders_df.filter(ORDERS.rule.passes)
    return valid_df.select(
        "order_date",
        F.lit(sign).alias("order_count"),
        (F.col("total_amount") * sign).alias("revenue"),
    )


def start_value_alerts(
    warehouse: Warehouse,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Log each newly accepted order whose amount exceeds a threshold based on all orders from earlier load dates.

    The running statistics are exact sums per load date, so thresholds do not depend on batch size.
    """
    accepted_table = _get_accepted_orders_table(warehouse)
    schema = "load_date date, amounts bigint, cents decimal(38,0), squared_cents decimal(38,0)"
    stats_table = warehouse.state("state/order_value_moments", schema)

    def detect_high_value_orders(batch_df: DataFrame, run: int) -> None:
        existing_df = prune_by_batch_keys(accepted_table.read(), batch_df, "order_id")
        accepted_table.write(
            run,
            get_rows_to_insert(
                existing_df, get_first_valid_rows(batch_df, ORDERS), "order_id"
            ),
        )
        new_orders_df = accepted_table.written(run - 1, run).withColumn(
            "load_date", F.to_date(LOADED_AT)
        )
        daily_stats_df = stats_table.read(run - 1).unionByName(
            new_orders_df.groupBy("load_date").agg(*money_moments("total_amount"))
        )
        stats_table.replace(
            run,
            daily_stats_df.groupBy("load_date").agg(
                *(F.sum(name).alias(name) for name in MOMENTS)
            ),
        )

        with_thresholds_df = skew_join(
            new_orders_df, _compute_daily_thresholds(stats_table.read(run)), "load_date"
        )
        high_value_df = with_thresholds_df.filter(
            exceeds_threshold("total_amount", F.col("threshold_value"))
        )
        anomalies_df = to_anomaly_records(
            high_value_df, F.lit("HIGH_ORDER_VALUE"), "order_id", "total_amount"
        )
        append_anomalies(warehouse, _VALUE_ALERTS, run, anomalies_df, clock())
        accepted_table.compact_if_due()

    output_tables = [accepted_table, stats_table, warehouse.anomaly_log(_VALUE_ALERTS)]
    return start_job(
        warehouse,
        _VALUE_ALERTS,
        read_raw_stream(warehouse, ORDERS),
        detect_high_value_orders,
        output_tables,
        every,
    )


def read_value_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts logged by :func:`start_value_alerts`, joined to their orders."""
    alerts_df = (
        warehouse.anomaly_log(_VALUE_ALERTS)
        .read()
        .withColumnRenamed("business_key", "order_id")
    )
    return alerts_df.join(
        _get_accepted_orders_table(warehouse).read(), "order_id"
    ).selectExpr(
        "order_id",
        f"date({LOADED_AT}) AS load_date",
        "total_amount",
        "baseline_rows AS baseline_orders",
        "threshold_value",
    )


def _get_accepted_orders_table(warehouse: Warehouse) -> RunTable:
    schema = f"order_id string, total_amount decimal(10,2), {LOADED_AT} timestamp_ntz"
    return warehouse.table("state/accepted_orders", schema, sorted_by=("order_id",))


def _compute_daily_thresholds(daily_stats_df: DataFrame) -> DataFrame:
    running_totals_df, _ = with_running_totals(
        daily_stats_df, ["load_date"], {f"running_{name}": name for name in MOMENTS}
    )
    baseline_df = running_totals_df.selectExpr(
        "load_date", *(f"running_{name} - {name} AS {name}" for name in MOMENTS)
    )
    return baseline_df.select(
        "load_date",
        F.col("amounts").alias("baseline_rows"),
        HIGH_VALUE.from_moments().alias("threshold_value"),
    )
