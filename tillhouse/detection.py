"""Anomaly detection stage: apply the anomaly rules to a warehouse and log the changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import ORDERS, USER_ACTIVITY
from tillhouse.functions.times import moment
from tillhouse.layers.anomalies import DETECTION_COLUMNS, evaluate_order_rules
from tillhouse.layers.anomaly_log import (
    findings_by_run,
    get_last_evaluated_fact_run,
    log_anomaly_changes,
    standing_findings,
)
from tillhouse.reports.outliers import (
    find_activity_anomalies,
    compute_customer_activity_levels,
)
from tillhouse.sources.run_table import NO_RUN
from tillhouse.sources.scratch import scratch_scope
from tillhouse.warehouse import Warehouse

ORDER_RULES = "order_rules"
CUSTOMER_ACTIVITY = "customer_activity"


def run_anomaly_detection(
    warehouse: Warehouse, run_time: datetime, run: int | None = None
) -> None:
    """Detect anomalies as of a fact table ``run`` (default: the latest), unless it has already been evaluated."""
    fact_table = warehouse.fact_orders
    run = fact_table.last_run() if run is None else run
    # In append mode, only the run number distinguishes duplicate fact rows.
    fact_df = (
        fact_table.written(through=run)
        if warehouse.options.append_fact
        else fact_table.read(run).select(*DETECTION_COLUMNS)
    )
    with scratch_scope():
        last_evaluated_run = get_last_evaluated_fact_run(warehouse, ORDER_RULES)
        if last_evaluated_run < run:
            detect_fact_anomalies(
                warehouse,
                fact_df,
                run_time,
                run,
                _get_changed_order_ids(warehouse, last_evaluated_run, run),
            )
        if (
            warehouse.options.flag_busy_customers
            and get_last_evaluated_fact_run(warehouse, CUSTOMER_ACTIVITY) < run
        ):
            has_orders = F.lit(not fact_df.isEmpty())
            event_dfs = (
                warehouse.validated(feed).read(run).filter(has_orders)
                for feed in (ORDERS, USER_ACTIVITY)
            )
            detect_customer_anomalies(warehouse, *event_dfs, run_time, run)


def is_up_to_date(warehouse: Warehouse) -> bool:
    """Return whether the anomaly log reflects the latest fact table run."""
    return (
        get_last_evaluated_fact_run(warehouse, ORDER_RULES)
        == warehouse.fact_orders.last_run()
    )


def detect_fact_anomalies(
    warehouse: Warehouse,
    fact_df: DataFrame,
    run_time: datetime,
    fact_run: int = NO_RUN,
    changed_orders_df: DataFrame | None = None,
) -> None:
    """Apply the three order rules to a materialized ``fact_df``. Skip if it is empty and no run has been logged."""
    if warehouse.anomaly_log(ORDER_RULES).last_run() != NO_RUN or not fact_df.isEmpty():
        anomalies_df, thresholds = evaluate_order_rules(fact_df)
        log_anomaly_changes(
            warehouse,
            ORDER_RULES,
            anomalies_df,
            run_time,
            thresholds,
            fact_run,
            changed_orders_df,
        )


def detect_customer_anomalies(
    warehouse: Warehouse,
    orders_df: DataFrame,
    activity_df: DataFrame,
    run_time: datetime,
    fact_run: int = NO_RUN,
) -> DataFrame:
    """Log customers with unusually high activity or order counts, and return the counts for all customers."""
    activity_levels_df = compute_customer_activity_levels(orders_df, activity_df)
    anomalies_df = find_activity_anomalies(activity_levels_df)
    thresholds = dict(
        anomalies_df.groupBy("anomaly_type").agg(F.max("threshold_value")).collect()
    )
    log_anomaly_changes(
        warehouse, CUSTOMER_ACTIVITY, anomalies_df, run_time, thresholds, fact_run
    )
    return activity_levels_df


def logged_order_anomalies(warehouse: Warehouse) -> DataFrame:
    """Return the open order anomalies, or those from every run if ``all_anomaly_runs`` is enabled."""
    return (
        findings_by_run if warehouse.options.all_anomaly_runs else standing_findings
    )(warehouse, ORDER_RULES)


def summarize_anomaly_history(
    warehouse: Warehouse, last_run_time: datetime
) -> DataFrame:
    """Summarize each order and customer anomaly: run count, detection times, latest values and open status."""
    order_anomalies_df = findings_by_run(warehouse, ORDER_RULES).withColumn(
        "detail", F.col("order_item_id")
    )
    metric_name = F.expr(
        "if(anomaly_type = 'HIGH_CUSTOMER_ORDERS', 'orders', 'activities')"
    )
    customer_anomalies_df = findings_by_run(warehouse, CUSTOMER_ACTIVITY).withColumns(
        {"detail": metric_name, "anomaly_type": F.lit("HIGH_CUSTOMER_ACTIVITY")}
    )
    return (
        order_anomalies_df.unionByName(customer_anomalies_df)
        .groupBy("anomaly_type", "business_key", "detail")
        .agg(
            F.count("*").cast("int").alias("runs_flagged"),
            F.min("detected_at").alias("first_detected"),
            F.max("detected_at").alias("last_detected"),
            *(
                F.max_by(name, "detected_at").alias(name)
                for name in ("metric_value", "threshold_value")
            ),
            (F.max("detected_at") == moment(last_run_time)).alias("still_open"),
        )
    )


def _get_changed_order_ids(
    warehouse: Warehouse, after_run: int, through_run: int
) -> DataFrame | None:
    """Return the IDs of orders with fact rows written in the run range, or None if all orders may have changed."""
    fact_table = warehouse.fact_orders
    if (
        after_run == NO_RUN
        or warehouse.options.append_fact
        or fact_table.was_replaced(after=after_run)
    ):
        return None
    return fact_table.written(after_run, through_run).select("order_id")
