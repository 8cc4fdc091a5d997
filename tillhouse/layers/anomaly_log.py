"""Read and write the anomaly log shared by all detectors.

A detector that repeatedly evaluates a whole table logs only changes: an entry flagged YES when a finding appears,
and one flagged NO when it is resolved. Thresholds drift slightly between runs, so they are recorded once per run.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import moment
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.sources.run_table import NO_RUN, RUN
from tillhouse.warehouse import Warehouse

Thresholds = Mapping[str, float | None]

_ANOMALY_KEY_COLUMNS = ("anomaly_type", "business_key", "order_item_id", "metric_value")
_COLUMNS = (
    "anomaly_id",
    *_ANOMALY_KEY_COLUMNS,
    "threshold_value",
    "anomaly_flag",
    "anomaly_reason",
    "detected_at",
)
_SIGN = "if(anomaly_flag = 'YES', 1, -1)"


def append_anomalies(
    warehouse: Warehouse,
    detector: str,
    run: int,
    findings: DataFrame,
    run_time: datetime,
) -> None:
    """Append a detector's findings to the anomaly log, once per run."""
    audit_columns = {"anomaly_id": F.expr("uuid()"), "detected_at": moment(run_time)}
    entries = findings.withColumns(audit_columns).withColumn(
        "threshold_value",
        _apply_threshold_rounding(warehouse, F.col("threshold_value")),
    )
    warehouse.anomaly_log(detector).write(run, entries)


def log_anomaly_changes(
    warehouse: Warehouse,
    detector: str,
    findings: DataFrame,
    run_time: datetime,
    thresholds: Thresholds | None = None,
    fact_run: int = NO_RUN,
    changed_keys: DataFrame | None = None,
) -> None:
    """Log the changes that make ``findings`` the active set, as the detector's next run. A rerun adds no entries.

    ``changed_keys`` optionally lists the keys whose rows changed since the last completed run. Only their findings,
    and those between a rule's old and new threshold, are then shuffled for comparison with the log.
    """
    log = warehouse.anomaly_log(detector)
    runs = warehouse.anomaly_runs(detector)
    run = log.next_run()
    if run > 1:
        reversals = log.read().select(
            *_ANOMALY_KEY_COLUMNS, "anomaly_reason", (-F.expr(_SIGN)).alias("change")
        )
        deltas = union_all([findings.withColumn("change", F.lit(1)), reversals])
        # If the previous run stopped between the two writes below, the log reflects thresholds that were never recorded.
        if changed_keys is not None and runs.last_run() == run - 1:
            deltas = _filter_change_candidates(
                deltas,
                changed_keys,
                runs.written(after=run - 2).first().thresholds,
                thresholds,
            )
        findings = _balance(deltas)
    append_anomalies(warehouse, detector, run, findings, run_time)
    run_metadata = warehouse.spark.sql(
        "SELECT ? AS fact_run, from_json(?, 'map<string, double>') AS thresholds",
        [fact_run, json.dumps(thresholds)],
    )
    runs.write(run, run_metadata.withColumn("detected_at", moment(run_time)))


def get_last_evaluated_fact_run(warehouse: Warehouse, detector: str) -> int:
    """Return the fact table run that the detector last evaluated."""
    runs = warehouse.anomaly_runs(detector)
    last_run = runs.last_run()
    return (
        NO_RUN
        if last_run == NO_RUN
        else runs.written(after=last_run - 1).first().fact_run
    )


def standing_findings(warehouse: Warehouse, detector: str) -> DataFrame:
    """Return all findings active in the detector's last completed run, with that run's timestamp and thresholds."""
    runs = warehouse.anomaly_runs(detector)
    last_run = runs.last_run()
    entries = warehouse.anomaly_log(detector).written(through=last_run)
    if last_run <= 1:
        return entries.select(*_COLUMNS)
    key_window = Window.partitionBy(*_ANOMALY_KEY_COLUMNS)
    recency_rank = F.row_number().over(
        key_window.orderBy(F.expr(_SIGN).desc(), F.desc(RUN), "anomaly_id")
    )
    active = entries.withColumn(
        "stands", recency_rank <= F.sum(F.expr(_SIGN)).over(key_window)
    ).filter("stands")
    run_metadata = (
        runs.written(after=last_run - 1)
        .select(F.struct("detected_at", "thresholds"))
        .scalar()
    )
    return _format_log_entries(warehouse, active.withColumn("record", run_metadata))


def findings_by_run(warehouse: Warehouse, detector: str) -> DataFrame:
    """Return the detector's findings, repeated for every completed run in which they were active."""
    log = warehouse.anomaly_log(detector)
    detail_aggs = (
        F.max(name).alias(name)
        for name in ("anomaly_id", "anomaly_reason", "threshold_value")
    )
    run_deltas = (
        log.written()
        .groupBy(*_ANOMALY_KEY_COLUMNS, RUN)
        .agg(F.sum(F.expr(_SIGN)).alias("change"), *detail_aggs)
    )
    history_window = Window.partitionBy(*_ANOMALY_KEY_COLUMNS).orderBy(RUN)
    end_run = F.coalesce(F.lead(RUN).over(history_window), F.lit(log.next_run()))
    active_intervals = run_deltas.withColumns(
        {"copies": F.sum("change").over(history_window), "until": end_run}
    ).filter("copies > 0")
    findings = (
        active_intervals.withColumn(RUN, F.explode(F.sequence(RUN, F.col("until") - 1)))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .withColumns(
            {
                "anomaly_id": F.concat_ws("-", "anomaly_id", RUN, "copy"),
                "anomaly_flag": F.lit("YES"),
            }
        )
    )
    run_metadata = F.struct("detected_at", "thresholds").alias("record")
    return _format_log_entries(
        warehouse,
        skew_join(
            findings,
            warehouse.anomaly_runs(detector).written().select(RUN, run_metadata),
            RUN,
        ),
    )


def _filter_change_candidates(
    findings: DataFrame,
    changed_keys: DataFrame,
    old_thresholds: Thresholds,
    new_thresholds: Thresholds,
) -> DataFrame:
    """Keep findings that may be new or resolved, dropping those whose row is unchanged and above both thresholds."""
    is_stable = F.lit(False)
    for anomaly_type, threshold in new_thresholds.items():
        if threshold is not None and old_thresholds.get(anomaly_type) is not None:
            exceeds_both = F.col("metric_value") > max(
                threshold, old_thresholds[anomaly_type]
            )
            is_stable |= (F.col("anomaly_type") == anomaly_type) & exceeds_both
    changed = (
        changed_keys.toDF("business_key")
        .distinct()
        .withColumn("is_changed", F.lit(True))
    )
    return skew_join(findings, changed, "business_key", "left").filter(
        F.col("is_changed") | ~is_stable
    )


def _balance(terms: DataFrame) -> DataFrame:
    """Sum ``change`` per finding and emit one YES or NO entry per unit of net change. Duplicates count separately."""
    detail_aggs = (
        F.max(name).alias(name)
        for name in ("anomaly_reason", "threshold_value", "baseline_rows")
    )
    net_changes = terms.groupBy(*_ANOMALY_KEY_COLUMNS).agg(
        F.sum("change").alias("change"), *detail_aggs
    )
    flags = F.expr("array_repeat(if(change > 0, 'YES', 'NO'), int(abs(change)))")
    return net_changes.withColumn("anomaly_flag", F.explode(flags))


def _format_log_entries(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    # Rank-based rules record their cutoff in the run metadata, but their threshold_value stays null.
    threshold = F.expr(
        "nvl2(threshold_value, coalesce(record.thresholds[anomaly_type], threshold_value), NULL)"
    )
    run_columns = {
        "threshold_value": _apply_threshold_rounding(warehouse, threshold),
        "detected_at": F.col("record.detected_at"),
    }
    return entries.withColumns(run_columns).select(*_COLUMNS)


def _apply_threshold_rounding(warehouse: Warehouse, threshold: Column) -> Column:
    return F.round(threshold) if warehouse.options.whole_money else threshold
