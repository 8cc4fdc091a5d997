"""Jobs that operate a persistent warehouse: manual, continuous and scheduled runs, and load rollback."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import catalog, detection, workflow
from tillhouse.feeds import FEEDS, LOADED_AT, ORDERS
from tillhouse.options import Options
from tillhouse.plans.shop import RUN_TIME, SECOND_RUN_FROM, open_shop
from tillhouse.plans.streams import stream_task_chain
from tillhouse.rollback import roll_back_loads
from tillhouse.sources.exports import read_landing_archive
from tillhouse.sources.landing import build_manifest, restore_files
from tillhouse.sources.run_table import RUN
from tillhouse.streaming.archive import land_and_load, get_landing_dir
from tillhouse.streaming.layers import run_chain
from tillhouse.streaming.replay import build_period_filters, build_time_slice_filters
from tillhouse.warehouse import Warehouse


def warehouse_stage_by_stage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the pipeline stages manually in three rounds and return a table inventory for each.

    The rounds follow the historical backfill, ingestion of the order files, and ingestion of the remaining files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    archive_df = read_landing_archive(spark, data_dir)
    schema = (
        "layer string, object_name string, row_count bigint, amount_sum decimal(38,2)"
    )
    inventory_table = warehouse.table("governance/inventories", schema)
    raw_tables = open_shop(spark, data_dir).raw_tables()
    warehouse.record_input(
        "warehouse_stage_by_stage", [archive_df, *raw_tables.values()]
    )
    workflow.backfill_raw(warehouse, raw_tables)

    for round_no, feeds in enumerate(
        ([], [ORDERS], [feed for feed in FEEDS if feed is not ORDERS]), start=1
    ):
        if inventory_table.holds(round_no):
            continue
        for feed in feeds:
            land_and_load(
                warehouse,
                archive_df,
                archive_df.filter(F.col("file_path").startswith(f"{feed.name}/")),
                [feed],
            )
        workflow.validate(warehouse, run_time)
        workflow.curate(warehouse, run_time)
        detection.run_anomaly_detection(warehouse, run_time)
        tables = catalog.read_data_tables(warehouse)
        del tables["curated", "dim_date"], tables["governance", "dq_exception_log"]
        inventory_table.write(
            round_no, catalog.build_inventory(tables, ["total_amount", "metric_value"])
        )
    return inventory_table.written().select(
        F.col(RUN).cast("int").alias("round_no"), *inventory_table.read().columns
    )


def stream_live_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 2,
    before: datetime = RUN_TIME,
    after: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Run the continuous pipeline as files land, and snapshot the customer views before and after.

    Table and view names are prefixed with the warehouse directory name, as in ``shop_customer_360`` and
    ``shop_curated.fact_orders``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    archive_df = read_landing_archive(spark, data_dir)
    warehouse.prefix = (
        re.sub(r"\W", "_", posixpath.basename(warehouse.root), flags=re.ASCII) + "_"
    )
    schema = """moment string, customer_id string, total_orders bigint, total_spent double, last_order_date date,
        anomaly_count bigint, value_segment string, churn_status string, recommended_products array<string>"""
    snapshot_table = warehouse.table("live/customer_readings", schema)
    landing_dir = get_landing_dir(warehouse)
    raw_tables = open_shop(spark, data_dir).raw_tables()
    warehouse.record_input(
        "stream_live_warehouse", [archive_df, *raw_tables.values()], before, after
    )

    def process_available_data(run_time: datetime) -> None:
        workflow.start_continuous_pipeline(
            warehouse, landing_dir, None, lambda: run_time, build_manifest(archive_df)
        ).awaitTermination()

    if not snapshot_table.holds(1):
        workflow.backfill_raw(warehouse, raw_tables)
        process_available_data(before)
        snapshot_table.write(1, _read_through_views(warehouse, "BEFORE"))
    else:
        # An interrupted run may have left a partial delivery, so restore all files before resuming ingestion.
        deliveries = 1
    for slice_filter in build_time_slice_filters([archive_df], "landed_at", deliveries):
        restore_files(archive_df.filter(slice_filter), landing_dir)
        process_available_data(after)
    snapshot_table.write(2, _read_through_views(warehouse, "AFTER"))
    return snapshot_table.read()


def scheduled_anomaly_engine(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = (SECOND_RUN_FROM, datetime(2024, 12, 31), RUN_TIME),
) -> DataFrame:
    """Evaluate all four anomaly rules at each run time and report which anomalies are new, ongoing or resolved.

    Each run validates and curates the rows loaded since the previous run; the last processes all remaining rows.
    """
    warehouse = Warehouse(spark, warehouse_dir, Options(flag_busy_customers=True))
    raw_tables = open_shop(spark, data_dir).raw_tables()
    schedule = sorted(set(run_times))
    warehouse.record_input("scheduled_anomaly_engine", raw_tables.values(), schedule)
    for run, (run_time, period_filter) in enumerate(
        zip(schedule, build_period_filters(LOADED_AT, schedule[:-1])), start=1
    ):
        run_chain(
            warehouse,
            run,
            {feed: df.filter(period_filter) for feed, df in raw_tables.items()},
            run_time,
            log_exceptions=False,
        )
    return detection.summarize_anomaly_history(warehouse, schedule[-1])


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = datetime(2024, 6, 3),
    end: datetime = datetime(2024, 6, 10),
) -> DataFrame:
    """Run the task chain, roll back the loads from ``start`` up to ``end``, and return the changed fact rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_task_chain(spark, data_dir, warehouse.root, deliveries=1)
    return roll_back_loads(warehouse, start, end, datetime.now())


def _read_through_views(warehouse: Warehouse, moment: str) -> DataFrame:
    view_names = (
        "customer_360",
        "customer_segmentation",
        "churn_customers",
        "recommendations",
    )
    profiles_df, segments_df, churn_df, recommendations_df = (
        warehouse.spark.table(warehouse.prefix + name) for name in view_names
    )
    product_lists_df = recommendations_df.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("recommended_product")).alias("offered")
    )
    return (
        profiles_df.join(
            segments_df.select("customer_id", "value_segment"), "customer_id"
        )
        .join(churn_df.select("customer_id", "churn_status"), "customer_id")
        .join(product_lists_df, "customer_id", "left")
        .withColumns(
            {
                "moment": F.lit(moment),
                "recommended_products": F.coalesce("offered", F.array()),
            }
        )
    )
