"""Anomaly detection rules for the orders fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.thresholds import SigmaRule
from tillhouse.operators.ranking import build_top_ntile_filter
from tillhouse.sources.run_table import RUN

DETECTION_COLUMNS = ("order_id", "order_item_id", "quantity", "total_amount")

# Outlier thresholds for order amounts and quantities.
HIGH_VALUE = SigmaRule(sigmas=2, fallback=1.5)
HIGH_QUANTITY = SigmaRule(sigmas=2, fallback=2)

# Maps each anomaly type to the reason recorded in the anomaly log.
REASONS = {
    "HIGH_ORDER_VALUE": "Order value anomaly",
    "HIGH_QUANTITY": "Quantity anomaly",
    "TOP_10_PERCENT_ORDERS": "Top 10% highest orders",
    "HIGH_CUSTOMER_ACTIVITIES": "Unusually many activities",
    "HIGH_CUSTOMER_ORDERS": "Unusually many orders",
    "HIGH_QUANTITY_FOR_PRODUCT": "Quantity far above the product's usual one",
}

_OPTIONAL_COLUMNS = {
    "order_item_id": "string",
    "threshold_value": "double",
    "baseline_rows": "bigint",
}


def to_anomaly_records(
    df: DataFrame, anomaly_type: Column, key_col: str, metric_col: str
) -> DataFrame:
    """Convert flagged rows to the anomaly log schema, filling missing optional columns with null."""
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMNS.items()
        if name not in df.columns
    }
    reasons = F.map_from_arrays(F.lit(list(REASONS)), F.lit(list(REASONS.values())))
    return df.withColumns(missing_columns).select(
        anomaly_type.alias("anomaly_type"),
        F.col(key_col).alias("business_key"),
        F.col(metric_col).cast("decimal(38,2)").alias("metric_value"),
        *_OPTIONAL_COLUMNS,
        F.lit("YES").alias("anomaly_flag"),
        reasons[anomaly_type].alias("anomaly_reason"),
    )


def find_order_anomalies(fact_df: DataFrame) -> DataFrame:
    """Return one anomaly per fact row and matching rule. ``fact_df`` should be materialized."""
    return evaluate_order_rules(fact_df)[0]


def evaluate_order_rules(
    fact_df: DataFrame,
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return the order anomalies and the threshold for each anomaly type.

    Thresholds are computed first, then all three rules are applied in a single scan. ``fact_df`` is never shuffled
    but is read several times, so it should be materialized.
    """
    thresholds_df = fact_df.agg(
        HIGH_VALUE.aggregate("total_amount"), HIGH_QUANTITY.aggregate("quantity")
    )
    key_cols = [
        name for name in ("order_id", "order_item_id", RUN) if name in fact_df.columns
    ]
    (value_threshold, quantity_threshold), (is_top_decile, top_decile_threshold) = (
        run_concurrently(
            fact_df.sparkSession,
            [
                thresholds_df.first,
                lambda: build_top_ntile_filter(fact_df, 10, "total_amount", key_cols),
            ],
        )
    )
    is_high_value = F.col("total_amount") > value_threshold
    is_high_quantity = F.col("quantity") > quantity_threshold
    rule_matches = F.array(
        F.when(
            is_high_value,
            _rule_match_struct("HIGH_ORDER_VALUE", "total_amount", value_threshold),
        ),
        F.when(
            is_high_quantity,
            _rule_match_struct("HIGH_QUANTITY", "quantity", quantity_threshold),
        ),
        F.when(
            is_top_decile,
            _rule_match_struct("TOP_10_PERCENT_ORDERS", "total_amount", None),
        ),
    )
    flagged_df = fact_df.filter(
        is_high_value | is_high_quantity | is_top_decile
    ).select("order_id", "order_item_id", F.inline(rule_matches))
    anomalies_df = to_anomaly_records(
        flagged_df.dropna(subset="rule"), F.col("rule"), "order_id", "metric"
    )
    thresholds = {
        "HIGH_ORDER_VALUE": value_threshold,
        "HIGH_QUANTITY": quantity_threshold,
        "TOP_10_PERCENT_ORDERS": top_decile_threshold,
    }
    return anomalies_df, {
        rule: None if threshold is None else float(threshold)
        for rule, threshold in thresholds.items()
    }


def with_anomaly_flags(fact_df: DataFrame, anomalies_df: DataFrame) -> DataFrame:
    """Add one boolean flag column per order rule to the fact table."""
    flags = {
        "high_order_value": "HIGH_ORDER_VALUE",
        "high_quantity": "HIGH_QUANTITY",
        "top_10_percent": "TOP_10_PERCENT_ORDERS",
    }
    flags_df = anomalies_df.groupBy(
        "business_key", F.col("order_item_id").alias("flagged_item")
    ).agg(
        *(
            F.bool_or(F.col("anomaly_type") == anomaly_type).alias(name)
            for name, anomaly_type in flags.items()
        )
    )
    joined_df = fact_df.join(
        flags_df,
        F.expr("order_id = business_key AND order_item_id <=> flagged_item"),
        "left",
    )
    return joined_df.select(*fact_df.columns, *flags).fillna(False, list(flags))


def _rule_match_struct(rule: str, metric_col: str, threshold: float | None) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.col(metric_col).cast("decimal(38,2)").alias("metric"),
        F.lit(threshold).cast("double").alias("threshold_value"),
    )
