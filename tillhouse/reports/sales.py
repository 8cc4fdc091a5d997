"""Sales dashboard reports: KPIs, revenue trend, product rankings and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import month_of
from tillhouse.layers.marts import aggregate_spend
from tillhouse.operators.joins import filter_by_keys, skew_join
from tillhouse.operators.ranking import top_with_ties, with_running_totals
from tillhouse.sources.scratch import materialize

# Time grains of the revenue trend, mapped to their SQL intervals.
_GRAINS = {"day": "1 DAY", "month": "1 MONTH", "quarter": "3 MONTH", "year": "1 YEAR"}


def compute_kpi_totals(customer_mart: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row of KPIs. Revenue counts each order once; ``mart_row_revenue`` counts it once per item."""
    customer_spend = aggregate_spend(sales, ["customer_id"], summed=["total_amount"])
    return customer_mart.join(customer_spend, "customer_id", "left").agg(
        F.sum("total_amount").cast("decimal(38,2)").alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.count("*").alias("total_customers"),
        F.count("orders").alias("buying_customers"),
        (F.sum("total_amount").cast("double") / F.sum("orders")).alias(
            "avg_order_value"
        ),
        F.sum("amount").alias("mart_row_revenue"),
    )


def compute_revenue_trend(customer_mart: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by day, month, quarter and year, with the previous period's revenue."""
    period_starts = (
        F.col("order_date") if grain == "day" else F.trunc("order_date", grain)
        for grain in _GRAINS
    )
    exploded_periods = F.explode(
        F.map_from_arrays(F.lit(list(_GRAINS)), F.array(*period_starts))
    ).alias("grain", "period_start")
    period_totals = (
        filter_by_keys(sales, customer_mart, "customer_id")
        .select(exploded_periods, "customer_id", "total_amount")
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
        )
    )
    previous_row = F.lag(F.struct("period_start", "revenue")).over(
        Window.partitionBy("grain").orderBy("period_start")
    )
    previous_start = F.coalesce(
        *(
            F.expr(f"if(grain = '{grain}', period_start - INTERVAL {interval}, NULL)")
            for grain, interval in _GRAINS.items()
        )
    )
    previous_revenue = F.when(
        previous_row["period_start"] == previous_start, previous_row["revenue"]
    ).when(previous_start.isNotNull(), 0)
    return period_totals.withColumn("previous_revenue", previous_revenue)


def compute_product_performance(sales_insights: DataFrame) -> DataFrame:
    """Compute each sold product's revenue rank, share and cumulative share. Tied products get the same values."""
    sold_products = materialize(
        sales_insights.filter("total_revenue IS NOT NULL").drop("avg_revenue_per_day")
    )
    revenue_groups = sold_products.groupBy("total_revenue").agg(
        F.count("*").alias("products"), F.sum("total_revenue").alias("revenue")
    )
    running_total_columns = {"products_so_far": "products", "revenue_so_far": "revenue"}
    running_totals, grand_totals = with_running_totals(
        revenue_groups, [F.desc("total_revenue")], running_total_columns
    )
    overall_revenue = F.lit(float(grand_totals["revenue_so_far"]))
    return skew_join(sold_products, running_totals, "total_revenue").select(
        *sold_products.columns,
        F.expr("products_so_far - products + 1 AS revenue_rank"),
        F.try_divide("total_revenue", overall_revenue).alias("revenue_share"),
        F.try_divide("revenue_so_far", overall_revenue).alias("cumulative_share"),
    )


def get_top_products_per_category(
    dim_products: DataFrame, fact: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by units sold per category and month, including ties."""
    monthly_units = (
        fact.dropna(subset=["product_id", "order_date"])
        .groupBy(month_of("order_date").alias("sales_month"), "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    with_category = monthly_units.join(dim_products, "product_id").select(
        "sales_month", "category", "product_id", "units"
    )
    return top_with_ties(
        materialize(with_category),
        k,
        "units",
        ["sales_month", "category"],
        "units_rank",
    )


def compute_revenue_by_city_category(
    order_mart: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, units and revenue by city and category, including all subtotals.

    Each order's total is allocated to its items pro rata by list value, so every breakdown sums to the same revenue.
    """
    order_categories = (
        skew_join(
            order_mart, products.select("product_id", "category", "price"), "product_id"
        )
        .groupBy("order_id", "customer_id", "total_amount", "category")
        .agg(
            F.sum("quantity").alias("units"),
            F.expr("sum(double(quantity) * double(price)) AS list_value"),
        )
    )
    # The grain is now one row per order and category. Flag each order's first row so sums can count distinct orders.
    order_window = Window.partitionBy("order_id")
    allocated_revenue = order_categories.withColumns(
        {
            "revenue": F.col("total_amount")
            * (F.col("list_value") / F.sum("list_value").over(order_window)),
            "is_first": F.row_number().over(order_window.orderBy("category")) == 1,
        }
    )
    with_city = skew_join(
        allocated_revenue, customers.select("customer_id", "city"), "customer_id"
    )
    city_category_totals = with_city.groupBy("city", "category").agg(
        F.count("*").alias("orders"),
        F.count_if("is_first").alias("first_orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    totals = city_category_totals.cube("city", "category").agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'city_category', 'city', 'category', 'total') AS breakdown"
        ),
        F.expr(
            "if(grouping(category) = 0, sum(orders), sum(first_orders)) AS order_count"
        ),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.select(
        "breakdown", "city", "category", "order_count", "units", "revenue"
    )
