"""Jobs that ingest the archived CSV files."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import workflow
from tillhouse.catalog import read_data_tables, build_inventory
from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
    Feed,
)
from tillhouse.layers.ingest import validate_lines, file_report, rejected_lines
from tillhouse.layers.quarantine import replay_quarantine
from tillhouse.plans.shop import open_shop
from tillhouse.reports.deliveries import (
    summarize_rejected_patterns,
    find_duplicate_files,
)
from tillhouse.reports.quality import summarize_daily_loads
from tillhouse.sources.exports import read_landing_archive
from tillhouse.sources.landing import (
    extract_archived_lines,
    resolve_feed,
    build_manifest,
    restore_files,
)
from tillhouse.streaming.archive import land_and_load, get_landing_dir
from tillhouse.streaming.replay import DEFAULT_DELIVERIES, build_time_slice_filters
from tillhouse.warehouse import Warehouse


def retail_end_to_end(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Build the full warehouse from the raw export and landed files; return an inventory of its tables and views."""
    warehouse = Warehouse(spark, warehouse_dir)
    archive_df = read_landing_archive(spark, data_dir)
    landing_dir = get_landing_dir(warehouse)
    raw_tables = open_shop(spark, data_dir).raw_tables()
    setup_tasks = [
        partial(workflow.backfill_raw, warehouse, raw_tables),
        partial(restore_files, archive_df, landing_dir),
    ]
    run_concurrently(spark, setup_tasks)
    views = workflow.run_all(
        warehouse, landing_dir, run_time, build_manifest(archive_df)
    )
    return build_inventory(
        read_data_tables(warehouse) | views, ["total_amount", "total_revenue"]
    )


def ingest_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each customer file into the raw layer exactly once, casting types and skipping malformed lines."""
    return _ingest_feed(Warehouse(spark, warehouse_dir), data_dir, CUSTOMERS)


def ingest_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each product file into the raw layer exactly once, casting types and skipping malformed lines."""
    return _ingest_feed(Warehouse(spark, warehouse_dir), data_dir, PRODUCTS)


def ingest_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each order file into the raw layer exactly once, casting types and skipping malformed lines."""
    return _ingest_feed(Warehouse(spark, warehouse_dir), data_dir, ORDERS)


def ingest_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each order item file into the raw layer exactly once, casting types and skipping malformed lines."""
    return _ingest_feed(Warehouse(spark, warehouse_dir), data_dir, ORDER_ITEMS)


def ingest_user_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each activity file into the raw layer exactly once, casting types and skipping malformed lines."""
    return _ingest_feed(Warehouse(spark, warehouse_dir), data_dir, USER_ACTIVITY)


def stream_ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay files in arrival order through streaming ingestion of all five feeds; return daily load counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    archive_df = read_landing_archive(spark, data_dir)
    for slice_filter in build_time_slice_filters([archive_df], "landed_at", deliveries):
        land_and_load(warehouse, archive_df, archive_df.filter(slice_filter))
    return summarize_daily_loads({feed: warehouse.raw(feed).read() for feed in FEEDS})


def ingest_rejected_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine every archived line that ingestion rejects, with its source location and invalid value."""
    warehouse = Warehouse(spark, warehouse_dir)
    # Ingestion appends to its own quarantine table on each run; this one always covers the full archive.
    quarantine_table = warehouse.table(
        "governance/archive_quarantine", warehouse.quarantine.schema
    )
    lines_df = extract_archived_lines(read_landing_archive(spark, data_dir))
    quarantine_table.replace(
        quarantine_table.next_run(), rejected_lines(validate_lines(lines_df))
    )
    return quarantine_table.read().drop("landed_at")


def quarantine_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest all files, then replay quarantined lines with known format errors (e.g. $19.99) exactly once."""
    warehouse = Warehouse(spark, warehouse_dir)
    archive_df = read_landing_archive(spark, data_dir)
    land_and_load(warehouse, archive_df, archive_df)
    return replay_quarantine(warehouse)


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived file's matching feed, if any, and its counts of loaded, rejected, short and long lines."""
    archive_df = read_landing_archive(spark, data_dir)
    files_df = archive_df.select(
        "file_path", resolve_feed(F.col("file_path")).alias("feed")
    )
    return file_report(validate_lines(extract_archived_lines(archive_df)), files_df)


def rejected_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected value formats per feed, with counts and an example to share with the data producer."""
    return summarize_rejected_patterns(
        rejected_lines(
            validate_lines(
                extract_archived_lines(read_landing_archive(spark, data_dir))
            )
        )
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed files that duplicate an earlier file under a different path, each paired with its original."""
    return find_duplicate_files(read_landing_archive(spark, data_dir))


def _ingest_feed(warehouse: Warehouse, data_dir: str, feed: Feed) -> DataFrame:
    archive_df = read_landing_archive(warehouse.spark, data_dir).filter(
        F.col("file_path").startswith(f"{feed.name}/")
    )
    land_and_load(warehouse, archive_df, archive_df, [feed])
    return warehouse.raw(feed).read()
