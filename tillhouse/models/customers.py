"""Customer models for segmentation, churn prediction and spend prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.layers.analytics import CHURN_DAYS
from tillhouse.models.snapshots import (
    build_activity_snapshots,
    build_feature_vector,
    build_order_snapshots,
    get_snapshot_dates,
    estimate_snapshot_partitions,
)
from tillhouse.sources.scratch import materialize

_CHURN_FEATURES = (
    "ln(days_inactive)",
    "least(days_inactive, 730) / 365",
    "ln(least(days_known, 730))",
    "log1p(orders_30)",
    "log1p(orders_90)",
    "log1p(orders_365)",
    "ln(coalesce(days_unseen, greatest(days_known, 365)))",
    "log1p(coalesce(activities_30, 0))",
)
_SPEND_FEATURES = ("orders_30", "orders_90", "orders_365", "spend_90", "spend_365")


def assign_clusters(
    rfm_measures: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Add a ``cluster_id`` from k-means fitted on log-transformed, standardised recency, frequency and spend."""
    customers = materialize(rfm_measures)
    log_exprs = [
        f"log1p(greatest({name}, 0))"
        for name in ("recency_days", "order_count", "spend")
    ]
    stats_exprs = (
        f"if(min({x}) < max({x}), array(avg({x}), stddev({x})), NULL)"
        for x in log_exprs
    )
    feature_stats = customers.selectExpr(*stats_exprs).first()
    scaled_exprs = [
        f"({x} - {stats[0]!r}D) / {stats[1]!r}D"
        for x, stats in zip(log_exprs, feature_stats)
        if stats
    ]
    if not scaled_exprs:
        return customers.withColumn("cluster_id", F.lit(0))
    features = customers.withColumn("features", build_feature_vector(scaled_exprs))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
    ).fit(features)
    return model.transform(features).drop("features")


def predict_churn(
    customers: DataFrame,
    orders: DataFrame,
    activity: DataFrame,
    cutoff: date,
    horizon_days: int = CHURN_DAYS,
) -> DataFrame:
    """Return each prior buyer's churn probability from logistic regression, along with the actual outcome.

    Churn means placing no order in the ``horizon_days`` starting at ``cutoff``.
    """
    snapshot_dates = get_snapshot_dates(orders, cutoff, horizon_days)
    num_partitions = estimate_snapshot_partitions(customers, snapshot_dates)
    join_keys = ["customer_id", "snapshot"]
    order_snapshots = build_order_snapshots(
        customers, orders, snapshot_dates, horizon_days, num_partitions
    ).drop("spend_90", "spend_365", "next_spend")
    activity_snapshots = build_activity_snapshots(
        activity, snapshot_dates, num_partitions
    )
    joined = order_snapshots.repartition(num_partitions, *join_keys).join(
        activity_snapshots.repartition(num_partitions, *join_keys).hint("merge"),
        join_keys,
        "left",
    )
    snapshots = materialize(joined).withColumns(
        {
            "features": build_feature_vector(_CHURN_FEATURES),
            "label": F.expr("double(next_orders = 0)"),
        }
    )
    train_df, scoring_df = _split_at_cutoff(snapshots, cutoff)
    if _has_label_variance(train_df):
        scored = (
            GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
            .fit(train_df)
            .transform(scoring_df)
        )
    else:
        # Without training examples of both classes, fall back to a heuristic that increases with inactivity.
        scored = scoring_df.withColumn(
            "prediction",
            F.col("days_inactive") / (F.col("days_inactive") + horizon_days),
        )
    return scored.selectExpr(
        "customer_id",
        "days_inactive",
        "prediction AS churn_probability",
        "next_orders = 0 AS churned",
    )


def predict_spend(customers: DataFrame, orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each prior buyer's spend in the 90 days before ``cutoff``, and predicted and actual spend in the next 90.

    The model is linear, so it extrapolates to accounts much larger than those in the training data. Rows are weighted
    because spend variance grows with order count; this also prevents one very large account from dominating the fit.
    """
    horizon_days = 90
    snapshot_dates = get_snapshot_dates(orders, cutoff, horizon_days)
    snapshots = materialize(
        build_order_snapshots(
            customers,
            orders,
            snapshot_dates,
            horizon_days,
            estimate_snapshot_partitions(customers, snapshot_dates),
        )
    )
    model_columns = {
        "features": build_feature_vector(_SPEND_FEATURES),
        "label": F.col("next_spend").cast("double"),
        "weight": 1 / (1 + F.col("orders_365")),
    }
    train_df, scoring_df = _split_at_cutoff(
        snapshots.withColumns(model_columns), cutoff
    )
    if _has_label_variance(train_df):
        scored = (
            GeneralizedLinearRegression(weightCol="weight", regParam=1e-3)
            .fit(train_df)
            .transform(scoring_df)
        )
    else:
        scored = scoring_df.withColumn("prediction", F.col("spend_90").cast("double"))
    return scored.selectExpr(
        "customer_id",
        "cast(spend_90 AS decimal(38,2)) AS prior_spend",
        "greatest(prediction, 0) AS predicted_spend",
        "cast(next_spend AS decimal(38,2)) AS actual_spend",
    )


def _split_at_cutoff(snapshots: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("snapshot") < F.lit(cutoff)
    return snapshots.filter(is_before_cutoff), snapshots.filter(~is_before_cutoff)


def _has_label_variance(train_df: DataFrame) -> bool:
    return bool(train_df.agg(F.min("label") < F.max("label")).first()[0])
