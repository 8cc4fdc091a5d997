"""Checks for constraints that Parquet does not enforce: unique keys, SCD2 continuity and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, ORDER_ITEMS, ORDERS
from tillhouse.operators.dedup import find_duplicate_keys
from tillhouse.operators.history import CURRENT, END, START
from tillhouse.operators.joins import filter_by_keys, union_all
from tillhouse.warehouse import Warehouse


def run_integrity_checks(warehouse: Warehouse) -> DataFrame:
    """Return one row per table and constraint with its ``violations`` count, which is 0 when the check passes.

    All tables are read as of the fact table's latest run, so an in-progress load does not cause false positives.
    """
    run = warehouse.fact_orders.last_run()
    validated = {feed: warehouse.validated(feed).read(run) for feed in FEEDS}
    customers = warehouse.dim_customers.read(run)
    products = warehouse.dim_products.read(run)
    fact = warehouse.fact_orders.read(run)
    orders = validated[ORDERS]

    current_versions = customers.groupBy("customer_id").agg(
        F.count_if(CURRENT).alias("versions")
    )
    version_ends = customers.select("customer_id", F.col(END).alias(START))
    ordered_items = filter_by_keys(validated[ORDER_ITEMS], orders, "order_id")
    violations = {
        (f"validated_{feed.name}", "unique_id"): find_duplicate_keys(
            df.filter(feed.has_id), feed.key
        )
        for feed, df in validated.items()
    } | {
        ("dim_customers", "unique_surrogate_key"): find_duplicate_keys(
            customers, "customer_sk"
        ),
        ("dim_customers", "one_current_version"): current_versions.filter(
            "versions <> 1"
        ),
        ("dim_customers", "no_gap_after_a_version"): _find_missing_keys(
            version_ends, customers, "customer_id", START
        ),
        ("dim_products", "unique_surrogate_key"): find_duplicate_keys(
            products, "product_sk"
        ),
        ("dim_products", "unique_id"): find_duplicate_keys(products, "product_id"),
        ("fact_orders", "holds_every_order"): _find_missing_keys(
            orders, fact, "order_id"
        ),
        ("fact_orders", "holds_every_ordered_item"): _find_missing_keys(
            ordered_items, fact, "order_item_id"
        ),
        ("fact_orders", "customer_keys_resolve"): _find_missing_keys(
            fact, customers, "customer_sk", "customer_id"
        ),
        ("fact_orders", "product_keys_resolve"): _find_missing_keys(
            fact, products, "product_sk", "product_id"
        ),
    }
    if not warehouse.options.append_fact:
        violations["fact_orders", "unique_order_and_item"] = find_duplicate_keys(
            fact, "order_id", "order_item_id"
        )
    return union_all(
        df.agg(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.count("*").alias("violations"),
        )
        for (table, check), df in violations.items()
    )


def _find_missing_keys(df: DataFrame, reference_df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys in ``df`` that are missing from ``reference_df``, ignoring keys that contain a null."""
    return (
        df.select(*keys)
        .dropna()
        .distinct()
        .join(reference_df.select(*keys).distinct(), list(keys), "left_anti")
    )
