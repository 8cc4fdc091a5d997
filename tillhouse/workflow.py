"""Run the warehouse pipeline end to end or stage by stage: ingest, validate, curate, detect anomalies, publish.

Each stage starts only after the previous one succeeds, and resumes from the progress recorded in its own tables.
A rerun therefore completes an interrupted run, processes new files, or is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import LayerAndName, register_catalog_tables, publish_views
from tillhouse.concurrency import run_concurrently
from tillhouse.detection import run_anomaly_detection
from tillhouse.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tillhouse.layers.dimensions import build_date_dimension
from tillhouse.layers.exception_log import build_exception_records, log_failures_by_load
from tillhouse.layers.star import load_star
from tillhouse.layers.validation import FeedBatch, validate_new_rows
from tillhouse.operators.joins import union_all
from tillhouse.sources.landing import FILES_PER_BATCH
from tillhouse.sources.run_table import NO_RUN
from tillhouse.sources.scratch import scratch_scope
from tillhouse.streaming.landing import start_ingest
from tillhouse.streaming.runner import BACKFILL_RUN
from tillhouse.warehouse import Warehouse


def run_all(
    warehouse: Warehouse,
    landing_dir: str,
    run_time: datetime,
    manifest: DataFrame | None = None,
) -> dict[LayerAndName, DataFrame]:
    """Process new files through every layer and publish the views as of ``run_time``."""
    warehouse.record_options()
    start_ingest(warehouse, landing_dir, manifest=manifest).awaitTermination()
    return refresh_layers(warehouse, run_time)


def start_continuous_pipeline(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = "1 minute",
    clock: Callable[[], datetime] = datetime.now,
    manifest: DataFrame | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Poll for new files, process them through every layer, and refresh all published tables and views.

    A load consists of a feed's files with the same arrival time, and each key keeps the valid row from its earliest
    load. To avoid validating a partial load, the backlog is fully ingested first and later batches read all new files.
    If ``every`` is ``None``, the job stops after processing the available files.
    """

    def refresh() -> None:
        refresh_layers(warehouse, clock(), by_load=True)
        register_catalog_tables(warehouse)

    warehouse.record_options()
    start_ingest(
        warehouse, landing_dir, manifest=manifest, files_per_batch=files_per_batch
    ).awaitTermination()
    refresh()
    return start_ingest(
        warehouse,
        landing_dir,
        every,
        manifest=manifest,
        after_load=refresh,
        files_per_batch=None,
    )


def backfill_raw(warehouse: Warehouse, history: Mapping[Feed, DataFrame]) -> None:
    """Backfill the raw tables with historical rows loaded elsewhere. Must run before the first file is ingested."""
    write_tasks = (
        partial(warehouse.raw(feed).write, BACKFILL_RUN, df)
        for feed, df in history.items()
    )
    run_concurrently(warehouse.spark, write_tasks)


def refresh_layers(
    warehouse: Warehouse, run_time: datetime, by_load: bool = False
) -> dict[LayerAndName, DataFrame]:
    """Refresh all downstream layers and their session views from the raw tables."""
    validate(warehouse, run_time, by_load)
    curate(warehouse, run_time)
    run_anomaly_detection(warehouse, run_time)
    warehouse.compact_if_due()
    return publish_views(warehouse, run_time.date())


def curate(warehouse: Warehouse, run_time: datetime) -> None:
    """Update the dimension and fact tables through the last completed validation run."""
    _check_not_managed_by_task_chain(warehouse)
    run = warehouse.dq_exception_log.last_run()
    if run != NO_RUN:
        tracked_feeds = (
            (CUSTOMERS, PRODUCTS) if warehouse.options.track_corrections else ()
        )
        raw_dfs = {
            feed: warehouse.raw(feed).written(after=warehouse.fact_orders.last_run())
            for feed in tracked_feeds
        }
        tasks = [
            partial(load_star, warehouse, run, run_time, raw_dfs),
            partial(_fill_calendar, warehouse, run),
        ]
        run_concurrently(warehouse.spark, tasks)


def validate(warehouse: Warehouse, run_time: datetime, by_load: bool = False) -> None:
    """Validate each feed's unprocessed raw rows and log the failures.

    The exception log is written last, so its runs serve as commit markers for this stage.
    """
    _check_not_managed_by_task_chain(warehouse)
    dq_log = warehouse.dq_exception_log
    run = warehouse.last_delivery()
    last_validated_run = dq_log.last_run()
    if run <= last_validated_run:
        return
    after_run = NO_RUN if warehouse.options.reread_idle_feeds else last_validated_run
    raw_dfs = {feed: warehouse.raw(feed).written(after=after_run) for feed in FEEDS}

    def find_failures(batch: FeedBatch) -> DataFrame:
        feed = batch.feed
        parent_dfs = {
            relation.parent: warehouse.validated(relation.parent).read(run)
            for relation in feed.relations
        }
        failures_df = build_exception_records(
            feed, batch.raw, batch.latest, parent_dfs, run_time, screened=True
        )
        return failures_df.limit(0) if batch.used_fallback else failures_df

    with scratch_scope():
        batches = validate_new_rows(
            warehouse, run, raw_dfs, last_validated_run, by_load
        )
        if by_load:
            new_dfs = {
                batch.feed: batch.raw.limit(0) if batch.used_fallback else batch.raw
                for batch in batches
            }
            latest_dfs = {
                batch.feed: (
                    batch.latest.limit(0) if batch.used_fallback else batch.latest
                )
                for batch in batches
            }
            log_failures_by_load(warehouse, run, new_dfs, run_time, latest_dfs)
        else:
            dq_log.write(
                run,
                union_all(
                    run_concurrently(
                        warehouse.spark,
                        (partial(find_failures, batch) for batch in batches),
                    )
                ),
            )


def _check_not_managed_by_task_chain(warehouse: Warehouse) -> None:
    if warehouse.is_kept_by_task_chain():
        raise ValueError(
            f"{warehouse.root} is kept by the task chain, which numbers its runs in another way"
        )


def _fill_calendar(warehouse: Warehouse, run: int) -> None:
    table = warehouse.dim_date
    if table.last_run() < run:
        new_dates_df = (
            warehouse.validated(ORDERS)
            .written(table.last_run(), run)
            .select("order_date")
        )
        table.replace(
            run, build_date_dimension(new_dates_df.union(table.read().select("date")))
        )
