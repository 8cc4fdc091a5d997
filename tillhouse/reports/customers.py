"""Customer reports: segmentation, churn trends, cohort retention, RFM scores and win-back lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import month_of
from tillhouse.layers.analytics import (
    CHURN_DAYS,
    best_sellers,
    value_segment,
    with_churn,
    with_segments,
)
from tillhouse.operators.joins import filter_by_keys, skew_join
from tillhouse.operators.ranking import with_row_number, with_running_totals
from tillhouse.sources.scratch import materialize


def compute_segment_distribution(totals: DataFrame, as_of: date) -> DataFrame:
    """Aggregate customer count, spend and churn by value and frequency segment. Scans ``totals`` twice."""
    segments = (
        with_churn(with_segments(totals), as_of)
        .groupBy("value_segment", "frequency_segment")
        .agg(
            F.count("*").alias("customer_count"),
            F.expr("count_if(total_orders = 0) AS without_orders"),
            F.sum("total_spent").alias("total_spent"),
            F.expr("count_if(churn_status = 'CHURNED') AS churned_count"),
        )
    )
    share = (F.col("customer_count") / totals.agg(F.count("*")).scalar()).alias(
        "customer_share"
    )
    return segments.select(
        "value_segment",
        "frequency_segment",
        "customer_count",
        share,
        "without_orders",
        "total_spent",
        "churned_count",
    )


def compute_segment_migration(
    customers: DataFrame, sales: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Return buyer counts and incremental spend for each value segment transition from ``since`` to ``as_of``."""
    amount = F.col("total_amount") * F.col("weight")
    spend = (
        sales.filter(F.col("order_date") <= F.lit(as_of))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(F.col("order_date") <= F.lit(since), amount)).alias("earlier"),
            F.sum(amount).alias("later"),
        )
        .join(customers, "customer_id", "left_semi")
    )
    start_spend = F.col("earlier")
    end_spend = F.col("later")
    from_segment = F.when(start_spend.isNull(), "NO ORDERS").otherwise(
        value_segment(start_spend)
    )
    return spend.groupBy(
        from_segment.alias("from_segment"), value_segment(end_spend).alias("to_segment")
    ).agg(
        F.count("*").alias("customer_count"),
        F.sum(end_spend - F.coalesce(start_spend, F.lit(0))).alias("added_spend"),
    )


def backtest_best_sellers(
    dim_products: DataFrame, fact: DataFrame, cutoff: date
) -> DataFrame:
    """Compute the recommendation hit rate of each product that was a best seller before ``cutoff``.

    A product is offered to every pre-cutoff buyer who had not yet bought it, and a later purchase is a hit.
    Offer counts are derived by subtraction, so individual offers are never enumerated.
    """
    sales = materialize(
        fact.select("customer_id", "product_id", "order_date", "quantity").dropna(
            subset="product_id"
        )
    )
    is_before_cutoff = F.col("order_date") < F.lit(cutoff)
    top_products = best_sellers(dim_products, sales.filter(is_before_cutoff))
    buyers = sales.filter(is_before_cutoff).select("customer_id").dropna().distinct()
    outcomes = (
        filter_by_keys(sales, top_products, "product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_date").alias("order_date"))
        .join(buyers, "customer_id", "left_semi")
        .groupBy("product_id")
        .agg(
            F.count_if(is_before_cutoff).alias("owned_by"),
            F.count_if(~is_before_cutoff).alias("bought_by"),
        )
    )
    offered_to = (buyers.agg(F.count("*")).scalar() - F.col("owned_by")).alias(
        "offered_to"
    )
    offers = (
        top_products.join(outcomes, "product_id", "left")
        .fillna(0)
        .select(*top_products.columns, offered_to, "bought_by")
    )
    return offers.withColumn("hit_rate", F.try_divide("bought_by", "offered_to"))


def win_back_list(
    totals: DataFrame, top_products: DataFrame, fact: DataFrame, as_of: date
) -> DataFrame:
    """Return churned medium- and high-value buyers with their highest-ranked unpurchased item in ``top_products``."""
    churned = with_churn(with_segments(totals), as_of).filter(
        "churn_status = 'CHURNED' AND value_segment <> 'LOW VALUE' AND total_orders > 0"
    )
    ranking, _ = with_row_number(top_products, [F.desc("units"), "product_id"], "place")
    purchased = (
        skew_join(fact, ranking, "product_id").select("customer_id", "place").distinct()
    )
    # A customer's best unpurchased rank is either 1 or a purchased rank + 1, regardless of the ranking's length.
    candidates = churned.selectExpr("customer_id", "1 AS place").union(
        purchased.selectExpr("customer_id", "place + 1")
    )
    offer_ranks = (
        candidates.subtract(purchased)
        .groupBy("customer_id")
        .agg(F.min("place").alias("place"))
    )
    offers = skew_join(
        offer_ranks, ranking.selectExpr("place", "product_id AS offer_product"), "place"
    )
    columns = (
        "customer_id",
        "name",
        "value_segment",
        "total_spent",
        "days_inactive",
        "offer_product",
    )
    return churned.join(offers, "customer_id", "left").select(*columns)


def compute_monthly_churn_trend(
    customers: DataFrame,
    sales: DataFrame,
    start_date: date,
    end_date: date,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Snapshot churn on the first day of each month, with counts of newly churned and reactivated customers."""
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    # Snapshot 0 is the month before the start date and only serves as a baseline for comparison.
    base_month = F.add_months(F.lit(start_date.replace(day=1)), -1)

    # Only the last order before each snapshot matters, which bounds the array collected per customer.
    next_snapshot = F.greatest(
        F.add_months(month_of(F.date_sub("order_date", 1)), 1), base_month
    ).alias("next_check")
    order_days = (
        sales.filter(F.col("order_date") <= F.lit(end_date))
        .groupBy("customer_id", next_snapshot)
        .agg(F.max("order_date").alias("order_date"))
        .groupBy("customer_id")
        .agg(F.collect_list("order_date").alias("order_days"))
    )

    def is_churned(month_offset: Column) -> Column:
        snapshot_date = F.add_months(base_month, month_offset)
        last_order = F.array_max(
            F.filter("order_days", lambda order_day: order_day <= snapshot_date)
        )
        last_seen = F.coalesce(
            last_order,
            F.when(F.col("signup_date") <= snapshot_date, F.col("signup_date")),
        )
        return F.date_diff(snapshot_date, last_seen) > churn_days

    histories = customers.join(order_days, "customer_id", "left").select(
        F.transform(F.sequence(F.lit(0), F.lit(num_months)), is_churned).alias(
            "churned"
        )
    )
    states = histories.selectExpr(
        f"explode(sequence(1, {num_months})) AS id", "churned"
    ).selectExpr("id", "churned[id] AS is_churned", "churned[id - 1] AS was_churned")
    counts = states.groupBy("id").agg(
        F.count("is_churned").alias("customer_count"),
        F.count_if("is_churned").alias("churned_count"),
        F.expr("count_if(is_churned AND NOT was_churned) AS newly_churned"),
        F.expr("count_if(was_churned AND NOT is_churned) AS reactivated"),
    )
    snapshots = (
        customers.sparkSession.range(1, num_months + 1, numPartitions=1)
        .join(counts, "id", "left")
        .fillna(0)
    )
    return snapshots.select(
        F.add_months(base_month, F.col("id").cast("int")).alias("check_date"),
        *counts.columns[1:],
    )


def churn_rule_backtest(
    customers: DataFrame, sales: DataFrame, as_of: date, thresholds: Sequence[int]
) -> DataFrame:
    """Count churn events and reactivations up to ``as_of`` for each inactivity threshold, given in days."""
    order_days = (
        sales.filter(F.col("order_date") <= F.lit(as_of))
        .select("customer_id", "order_date")
        .distinct()
    )
    next_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    order_gaps = order_days.join(customers, "customer_id", "left_semi").select(
        F.date_diff(F.coalesce(next_date, F.lit(as_of)), "order_date").alias("days"),
        next_date.isNotNull().alias("ended"),
    )
    outcomes = (
        F.struct(
            F.lit(threshold).alias("churn_days"),
            F.count_if(F.col("days") > threshold).alias("times_churned"),
            F.count_if((F.col("days") > threshold) & F.col("ended")).alias(
                "times_returned"
            ),
        )
        for threshold in thresholds
    )
    per_threshold = order_gaps.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return per_threshold.withColumn(
        "return_rate", F.try_divide("times_returned", "times_churned")
    )


def compute_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute buyers, revenue and retention by signup cohort and months since signup."""
    cohorts = customers.select(
        "customer_id", month_of("signup_date").alias("cohort_month")
    ).dropna()
    spend = orders.groupBy(
        "customer_id", month_of("order_date").alias("order_month")
    ).agg(F.sum("total_amount").alias("amount"))
    cohort_metrics = (
        spend.join(cohorts, "customer_id")
        .filter("order_month >= cohort_month")
        .groupBy(
            "cohort_month",
            F.months_between("order_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(
            F.count("*").alias("buyers"),
            F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        )
    )
    return cohort_metrics.join(
        cohorts.groupBy("cohort_month").count(), "cohort_month"
    ).selectExpr(
        "cohort_month",
        "months_since",
        "count AS cohort_size",
        "buyers",
        "revenue",
        "buyers / count AS retention",
    )


def compute_rfm_measures(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer with a dated order."""
    measures = (
        orders.dropna(subset="order_date")
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            F.sum("total_amount").cast("decimal(38,2)").alias("spend"),
        )
    )
    return measures.join(customers, "customer_id", "left_semi")


def compute_rfm_scores(measures: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each RFM measure from 1 to ``num_buckets`` by the fraction of customers who rank strictly worse."""
    rank_exprs = {
        "recency_score": "-recency_days",
        "frequency_score": "order_count",
        "spend_score": "spend",
    }
    customers = materialize(measures)
    rank_values = F.array(
        *(F.expr(expr).cast("decimal(38,2)") for expr in rank_exprs.values())
    )
    histogram = (
        customers.select(F.posexplode(rank_values).alias("measure", "merit"))
        .groupBy("measure", "merit")
        .count()
    )

    # Rank all measures together: each covers every customer, so its offset is a multiple of the customer count.
    cumulative, totals = with_running_totals(
        histogram, ["measure", "merit"], {"so_far": "count"}
    )
    num_customers = max(totals["so_far"] // len(rank_exprs), 1)
    score = F.expr(
        f"int(1 + {num_buckets} * ((so_far - count) % {num_customers}) div {num_customers}) AS score"
    )
    # Scores are non-decreasing in the ranked value, so collecting the few bucket boundaries avoids a join.
    bounds = (
        cumulative.groupBy("measure", score)
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score(measure_idx: int, expr: str) -> Column:
        scores = (
            F.when(F.expr(expr) >= bound.merit, bound.score)
            for bound in bounds
            if bound.measure == measure_idx
        )
        return F.array_max(F.array(F.lit(1), *scores))

    return customers.withColumns(
        {
            name: build_score(i, expr)
            for i, (name, expr) in enumerate(rank_exprs.items())
        }
    )
