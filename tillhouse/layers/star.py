"""Build the order fact table and incrementally load the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed
from tillhouse.layers.dimensions import customer_changes, product_changes
from tillhouse.layers.validation import prepare_raw_rows, get_valid_rows
from tillhouse.operators.history import CURRENT
from tillhouse.operators.joins import (
    has_hot_key,
    filter_by_keys,
    filter_referenced_rows,
    skew_join,
    union_all,
    left_join_children,
)
from tillhouse.sources.run_table import NO_RUN, RUN, RunTable
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.warehouse import Warehouse

_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_sk",
    "product_sk",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "total_amount",
)


def order_fact(
    orders: DataFrame,
    items: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    huge_orders: bool = True,
) -> DataFrame:
    """Build one fact row per order item, or one per order with no items. The order total repeats on each row.

    Customer and product keys missing from their dimension are set to null so that no order is dropped. If the
    items are not skewed on ``order_id``, set ``huge_orders`` to False to save a pass over them.
    """
    headers = _resolve_surrogate_key(
        orders.select(*ORDERS.columns),
        dim_customers.filter(CURRENT),
        "customer_id",
        "customer_sk",
    )
    line_items = _resolve_surrogate_key(
        items.select(*ORDER_ITEMS.columns), dim_products, "product_id", "product_sk"
    )
    return left_join_children(headers, line_items, "order_id", huge_orders).select(
        *_FACT_COLUMNS
    )


def load_star(
    warehouse: Warehouse,
    run: int,
    run_time: datetime,
    raw: Mapping[Feed, DataFrame] | None = None,
) -> None:
    """Incrementally load both dimensions, then the fact table, from the validated tables as of ``run``.

    With ``track_corrections`` enabled, the dimensions are loaded from the ``raw`` rows, which must include ``run_no``.
    """
    if warehouse.fact_orders.last_run() >= run:
        return
    options = warehouse.options
    if options.track_corrections and raw is None:
        raise ValueError("tracking corrections needs the raw customer and product rows")

    def get_unprocessed_rows(dimension: RunTable, feed: Feed) -> DataFrame:
        since = dimension.last_run(run - 1)
        if options.track_corrections:
            return get_valid_rows(
                prepare_raw_rows(
                    raw[feed].filter(F.col(RUN).between(since + 1, run)), feed, options
                ),
                feed,
            )
        return warehouse.validated(feed).written(since, run).drop(RUN)

    def load_customers() -> None:
        table = warehouse.dim_customers
        customers = get_unprocessed_rows(table, CUSTOMERS)
        table.write(
            run,
            customer_changes(
                table.read(), customers, run_time, options.null_is_a_change
            ),
        )

    def load_products() -> None:
        table = warehouse.dim_products
        table.write(
            run, product_changes(table.read(), get_unprocessed_rows(table, PRODUCTS))
        )

    with scratch_scope():
        run_concurrently(warehouse.spark, [load_customers, load_products])
        _load_fact(warehouse, run)


def rebuild_fact(warehouse: Warehouse, run: int, affected_orders: DataFrame) -> None:
    """Rebuild the fact table from the validated tables and dimensions as of ``run``.

    Only ``affected_orders`` are recomputed, so it must include every order whose fact rows may have changed.
    """
    fact = warehouse.fact_orders
    filtered_dfs = (
        filter_by_keys(warehouse.validated(feed).read(run), affected_orders, "order_id")
        for feed in (ORDERS, ORDER_ITEMS)
    )
    orders, items = run_concurrently(
        warehouse.spark, (partial(materialize, df) for df in filtered_dfs)
    )
    rebuilt_rows = _build_fact_rows(
        warehouse,
        orders,
        items,
        warehouse.dim_customers.read(run),
        warehouse.dim_products.read(run),
    )
    fact.replace(
        run,
        skew_join(
            fact.read(run - 1), affected_orders, "order_id", "left_anti"
        ).unionByName(rebuilt_rows),
    )


def with_change_type(fact: DataFrame, previous_fact: DataFrame) -> DataFrame:
    """Label each row as ADDED since ``previous_fact``, REPAIRED by a late-arriving dimension row, or KEPT."""
    resolved_key_count = F.expr(
        "int(customer_id IS NOT NULL) + int(product_id IS NOT NULL)"
    )
    previous_counts = previous_fact.select(
        "order_id", "order_item_id", resolved_key_count
    ).toDF("same_order", "same_item", "parents")
    joined_df = fact.join(
        previous_counts,
        F.expr("order_id = same_order AND order_item_id <=> same_item"),
        "left",
    )
    change_type = (
        F.when(F.col("parents").isNull(), "ADDED")
        .when(resolved_key_count > F.col("parents"), "REPAIRED")
        .otherwise("KEPT")
    )
    return joined_df.select(*fact.columns, change_type.alias("change_kind"))


def _resolve_surrogate_key(
    df: DataFrame, dimension: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    lookup_df = dimension.select(key, surrogate_key, F.lit(True).alias("is_known"))
    return (
        skew_join(df, lookup_df, key, "left")
        .withColumn(key, F.when(F.col("is_known"), F.col(key)))
        .drop("is_known")
    )


def _load_fact(warehouse: Warehouse, run: int) -> None:
    orders, items = (
        warehouse.validated(feed).read(run) for feed in (ORDERS, ORDER_ITEMS)
    )
    customers = warehouse.dim_customers.read(run).filter(CURRENT)
    products = warehouse.dim_products.read(run)
    since = warehouse.fact_orders.last_run()
    if since != NO_RUN and not warehouse.options.append_fact:
        # Filter all four tables to the affected rows, so a small run scans them without shuffling them.
        reopened = materialize(_find_orders_to_reprocess(warehouse, since, run))
        filter_tasks = [
            partial(_get_affected_rows, warehouse.validated(feed), reopened, since, run)
            for feed in (ORDERS, ORDER_ITEMS)
        ]
        orders, items = run_concurrently(warehouse.spark, filter_tasks)
        customers = filter_referenced_rows(customers, orders, "customer_id")
        products = filter_referenced_rows(products, items, "product_id")
    warehouse.fact_orders.write(
        run, _build_fact_rows(warehouse, orders, items, customers, products)
    )


def _build_fact_rows(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    fact = order_fact(orders, items, *dimensions, has_hot_key(items, "order_id"))
    return (
        fact.withColumn("total_amount", F.round("total_amount"))
        if warehouse.options.whole_money
        else fact
    )


def _get_affected_rows(
    table: RunTable, reopened: DataFrame, since: int, run: int
) -> DataFrame:
    """Return the order or item rows written after run ``since``, plus the existing rows of ``reopened`` orders."""
    existing_rows = materialize(filter_by_keys(table.read(since), reopened, "order_id"))
    return table.written(since, run).drop(RUN).unionByName(existing_rows)


def _find_orders_to_reprocess(warehouse: Warehouse, since: int, run: int) -> DataFrame:
    """Return IDs of existing orders that have new rows or reference a customer or product with a new surrogate key.

    Entirely new orders are excluded, so the result is usually small enough to broadcast even for a large run.
    """
    tables = [warehouse.validated(feed) for feed in (ORDERS, ORDER_ITEMS)]
    orders, items = (table.read(since) for table in tables)
    incoming_order_ids = union_all(
        table.written(since, run).select("order_id") for table in tables
    ).distinct()
    changed_customer_ids = (
        warehouse.dim_customers.written(since, run).select("customer_id").distinct()
    )
    max_product_sk = (
        warehouse.dim_products.read(since).agg(F.max("product_sk")).scalar()
    )
    is_new_product = F.col("product_sk") > F.coalesce(max_product_sk, F.lit(0))
    affected_dfs = [
        filter_by_keys(
            union_all(df.select("order_id") for df in (orders, items)),
            incoming_order_ids,
            "order_id",
        ),
        filter_by_keys(orders, changed_customer_ids, "customer_id"),
        filter_by_keys(
            items,
            warehouse.dim_products.written(since, run).filter(is_new_product),
            "product_id",
        ),
    ]
    return union_all(df.select("order_id") for df in affected_dfs).distinct()
