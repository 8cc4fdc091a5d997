"""Roll back bad loads in a warehouse managed by the task chain, whose insert-only tables would otherwise retain them.

A rollback is a separate run. It first records its time range, so that an interrupted rollback is completed before any
other work, and then rewrites the validated and curated tables. The raw tables retain the rows for auditing.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.detection import run_anomaly_detection
from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Feed,
)
from tillhouse.functions.times import moment
from tillhouse.layers.star import rebuild_fact
from tillhouse.layers.validation import get_first_valid_rows
from tillhouse.operators.joins import filter_by_keys, union_all
from tillhouse.operators.merge import get_rows_to_insert
from tillhouse.shop import stored_raw
from tillhouse.sources.run_table import NO_RUN, RUN, RunTable
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.warehouse import Warehouse

_FACT_VALUE_COLUMNS = (
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "total_amount",
)


def roll_back_loads(
    warehouse: Warehouse, start: datetime, end: datetime, run_time: datetime
) -> DataFrame:
    """Roll back the loads from ``start`` (inclusive) to ``end`` (exclusive) and return the changed fact rows.

    Each rolled-back row is replaced by the valid row from its key's earliest remaining load, or deleted if none exists.
    Call this only while the task chain is stopped. It is idempotent: repeated calls return the same rows.
    """
    if (
        not warehouse.is_kept_by_task_chain()
        or warehouse.options.track_corrections
        or warehouse.options.append_fact
    ):
        raise ValueError(
            "loads can only be withdrawn from a task chain that neither tracks corrections nor appends"
        )
    rollback_log = warehouse.withdrawn_loads
    fact = warehouse.fact_orders
    finish_rollback(warehouse, run_time)
    run = {
        (row.loaded_from, row.loaded_before): row[RUN]
        for row in rollback_log.written().collect()
    }.get((start, end))
    if run is None:
        run = fact.next_run()
        if any(warehouse.validated(feed).holds(run) for feed in FEEDS):
            raise ValueError(
                f"the task chain of {warehouse.root} was stopped inside a run; let it finish first"
            )
        time_range = warehouse.spark.range(1).select(moment(start), moment(end))
        rollback_log.write(run, time_range.toDF("loaded_from", "loaded_before"))
        finish_rollback(warehouse, run_time)
    affected_orders = _find_affected_orders(warehouse, run, is_rolled_back(warehouse))
    return diff_fact_rows(
        *(
            filter_by_keys(fact.read(as_of_run), affected_orders, "order_id")
            for as_of_run in (run - 1, run)
        )
    )


def finish_rollback(warehouse: Warehouse, run_time: datetime) -> None:
    """Apply the latest rollback to any layers it has not yet updated."""
    run = warehouse.withdrawn_loads.last_run()
    if run == NO_RUN:
        return
    if warehouse.fact_orders.last_run() < run:
        withdrawn = is_rolled_back(warehouse)
        repair_tasks = [
            partial(_repair_validated, warehouse, feed, run, withdrawn)
            for feed in FEEDS
        ]
        with scratch_scope():
            run_concurrently(warehouse.spark, repair_tasks)
            _repair_dimension(
                warehouse.dim_customers, warehouse.validated(CUSTOMERS), CUSTOMERS, run
            )
            _repair_dimension(
                warehouse.dim_products, warehouse.validated(PRODUCTS), PRODUCTS, run
            )
            rebuild_fact(
                warehouse, run, _find_affected_orders(warehouse, run, withdrawn)
            )
    run_anomaly_detection(warehouse, run_time, run)


def is_rolled_back(warehouse: Warehouse) -> Column:
    """Return a predicate matching rows loaded within any rolled-back time range."""
    time_ranges = (
        warehouse.withdrawn_loads.read().collect()
        if warehouse.withdrawn_loads.runs()
        else []
    )
    conditions = (
        (F.col(LOADED_AT) >= moment(start)) & (F.col(LOADED_AT) < moment(end))
        for start, end in time_ranges
    )
    return reduce(lambda acc, condition: acc | condition, conditions, F.lit(False))


def diff_fact_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return REMOVED fact rows with their old values, and ADDED or CHANGED rows with their new values."""
    row_id = F.struct("order_id", "order_item_id").alias("row_id")
    old = before.select(row_id, F.struct(*_FACT_VALUE_COLUMNS))
    new = after.select(row_id, F.struct(*_FACT_VALUE_COLUMNS))
    diffs = (
        old.toDF("row_id", "old")
        .join(new.toDF("row_id", "new"), "row_id", "full")
        .filter("NOT old <=> new")
    )
    change_kind = "CASE WHEN new IS NULL THEN 'REMOVED' WHEN old IS NULL THEN 'ADDED' ELSE 'CHANGED' END AS change_kind"
    changes = diffs.selectExpr("row_id", change_kind, "coalesce(new, old) AS shown")
    return changes.select("row_id.*", "change_kind", "shown.*")


def _find_affected_orders(
    warehouse: Warehouse, run: int, withdrawn: Column
) -> DataFrame:
    """Return the ids of orders that lose their order row, an item, customer or product in a rollback, or gain an item."""

    def get_rolled_back_rows(feed: Feed) -> DataFrame:
        return warehouse.validated(feed).read(run - 1).filter(withdrawn)

    def find_orphaned_facts(parent: Feed) -> DataFrame:
        deleted_keys = get_rows_to_insert(
            warehouse.validated(parent).read(run),
            get_rolled_back_rows(parent).select(parent.key),
            parent.key,
        )
        return filter_by_keys(
            warehouse.fact_orders.read(run - 1), materialize(deleted_keys), parent.key
        )

    def find_replacement_items() -> DataFrame:
        item_ids = materialize(
            get_rolled_back_rows(ORDER_ITEMS).select(ORDER_ITEMS.key)
        )
        return filter_by_keys(
            warehouse.validated(ORDER_ITEMS).read(run), item_ids, ORDER_ITEMS.key
        )

    lookup_tasks = [
        partial(find_orphaned_facts, CUSTOMERS),
        partial(find_orphaned_facts, PRODUCTS),
        find_replacement_items,
    ]
    affected_dfs = [
        get_rolled_back_rows(ORDERS),
        get_rolled_back_rows(ORDER_ITEMS),
        *run_concurrently(warehouse.spark, lookup_tasks),
    ]
    return materialize(
        union_all(df.select("order_id") for df in affected_dfs).distinct()
    )


def _repair_validated(
    warehouse: Warehouse, feed: Feed, run: int, withdrawn: Column
) -> None:
    table = warehouse.validated(feed)
    previous_rows = table.read(run - 1)
    # Materialize the keys so Spark knows this side of the join is small before it shuffles the raw table.
    rolled_back_keys = materialize(previous_rows.filter(withdrawn).select(feed.key))
    candidate_rows = filter_by_keys(
        stored_raw(warehouse, feed).filter(~withdrawn), rolled_back_keys, feed.key
    )
    table.replace(
        run,
        previous_rows.filter(~withdrawn).unionByName(
            get_first_valid_rows(candidate_rows, feed)
        ),
    )


def _repair_dimension(
    dimension: RunTable, validated: RunTable, feed: Feed, run: int
) -> None:
    """Refresh a dimension from the validated table, preserving the surrogate keys of the remaining rows."""
    remaining_rows = (
        dimension.read(run - 1)
        .drop(*feed.attributes)
        .join(validated.read(run), feed.key)
    )
    dimension.replace(
        run,
        remaining_rows.withColumns(
            dict.fromkeys(("first_loaded", "last_loaded"), F.col(LOADED_AT))
        ),
    )
