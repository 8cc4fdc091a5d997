"""Streaming jobs that incrementally update the validated and curated layers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.detection import run_anomaly_detection
from tillhouse.feeds import CUSTOMERS, FEEDS, PRODUCTS, Feed
from tillhouse.layers.dimensions import customer_history_changes, product_changes
from tillhouse.layers.exception_log import log_failures_by_load
from tillhouse.layers.star import load_star
from tillhouse.layers.validation import (
    get_first_valid_rows,
    insert_first_valid,
    get_valid_rows_per_load,
)
from tillhouse.operators.joins import prune_by_batch_keys
from tillhouse.operators.merge import get_rows_to_insert
from tillhouse.rollback import finish_rollback, is_rolled_back
from tillhouse.sources.run_table import RUN
from tillhouse.streaming.runner import (
    read_raw_stream,
    union_raw_streams,
    split_by_feed,
    start_job,
)
from tillhouse.warehouse import TASK_CHAIN, Warehouse


def start_task_chain(
    warehouse: Warehouse,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
    log_exceptions: bool = True,
) -> StreamingQuery:
    """Process new raw rows from any feed with :func:`run_chain`, skipping rolled-back loads."""

    def process_batch(batch_df: DataFrame, run: int) -> None:
        run_chain(
            warehouse, run, split_by_feed(batch_df, FEEDS), clock(), log_exceptions
        )

    warehouse.record_options()
    finish_rollback(warehouse, clock())
    star_tables = [
        warehouse.dim_customers,
        warehouse.dim_products,
        warehouse.fact_orders,
    ]
    output_tables = [
        *map(warehouse.validated, FEEDS),
        *star_tables,
        warehouse.dq_exception_log,
    ]
    stream_df = union_raw_streams(warehouse, FEEDS).filter(~is_rolled_back(warehouse))
    return start_job(
        warehouse,
        TASK_CHAIN,
        stream_df,
        process_batch,
        output_tables,
        every,
        repairs=warehouse.withdrawn_loads,
    )


def run_chain(
    warehouse: Warehouse,
    run: int,
    raw_dfs: Mapping[Feed, DataFrame],
    run_time: datetime,
    log_exceptions: bool = True,
) -> None:
    """Validate new raw rows per load, update the star schema, then log the anomalies that changed."""
    pending_feeds = [feed for feed in FEEDS if not warehouse.validated(feed).holds(run)]
    run_concurrently(
        warehouse.spark,
        (
            partial(insert_first_valid, warehouse, feed, run, raw_dfs[feed])
            for feed in pending_feeds
        ),
    )
    dfs_with_run = {
        feed: df.withColumn(RUN, F.lit(run)) for feed, df in raw_dfs.items()
    }
    tasks = [partial(load_star, warehouse, run, run_time, dfs_with_run)]
    if log_exceptions:
        tasks.append(partial(log_failures_by_load, warehouse, run, raw_dfs, run_time))
    run_concurrently(warehouse.spark, tasks)
    run_anomaly_detection(warehouse, run_time, run)
    warehouse.compact_if_due()


def start_validation(
    warehouse: Warehouse, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Validate each load of one feed, inserting the first valid row per key into the validated table."""
    table = warehouse.validated(feed)

    def validate_batch(batch_df: DataFrame, run: int) -> None:
        table.write(
            run,
            get_rows_to_insert(
                prune_by_batch_keys(table.read(), batch_df, feed.key),
                get_first_valid_rows(batch_df, feed),
                feed.key,
            ),
        )
        table.compact_if_due()

    return start_job(
        warehouse,
        f"validate_{feed.name}",
        read_raw_stream(warehouse, feed),
        validate_batch,
        [table],
        every,
    )


def start_customer_history(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track each change to a customer's name or city as an SCD Type 2 version, effective from its load time."""
    dim_table = warehouse.dim_customers

    def apply_changes(batch_df: DataFrame, run: int) -> None:
        dim_table.write(
            run,
            customer_history_changes(
                dim_table.read(), batch_df, warehouse.options.null_is_a_change
            ),
        )
        dim_table.compact_if_due()

    return start_job(
        warehouse,
        "customer_history",
        read_raw_stream(warehouse, CUSTOMERS),
        apply_changes,
        [dim_table],
        every,
    )


def start_product_upsert(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert valid product rows into the product dimension (SCD Type 1)."""
    dim_table = warehouse.dim_products

    def upsert_batch(batch_df: DataFrame, run: int) -> None:
        dim_table.write(
            run,
            product_changes(
                dim_table.read(), get_valid_rows_per_load(batch_df, PRODUCTS)
            ),
        )
        dim_table.compact_if_due()

    return start_job(
        warehouse,
        "product_upsert",
        read_raw_stream(warehouse, PRODUCTS),
        upsert_batch,
        [dim_table],
        every,
    )
