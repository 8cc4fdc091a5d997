"""Restore archived files to a warehouse's landing directory and ingest them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.feeds import FEEDS, Feed
from tillhouse.layers.ingest import record_report
from tillhouse.sources.landing import build_manifest, restore_files
from tillhouse.streaming.landing import start_ingest
from tillhouse.warehouse import Warehouse


def get_landing_dir(warehouse: Warehouse) -> str:
    """Return the warehouse's landing directory, where archived files are restored."""
    return f"{warehouse.root}/landing"


def land_and_load(
    warehouse: Warehouse,
    archive_df: DataFrame,
    incoming_df: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    audit: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Restore the ``incoming_df`` subset of the archive, then ingest the new files of ``feeds``."""
    landing_dir = get_landing_dir(warehouse)
    restore_files(incoming_df, landing_dir)
    start_ingest(
        warehouse,
        landing_dir,
        feeds=feeds,
        manifest=build_manifest(archive_df),
        audit=audit,
    ).awaitTermination()


def load_and_list_records(warehouse: Warehouse, archive_df: DataFrame) -> DataFrame:
    """Ingest a whole archive and return each record's line range, parsed fields and load status."""
    schema = "file_path string, line_no bigint, line_count int, feed string, fields array<string>, status string"
    audit_table = warehouse.table("governance/loaded_records", schema)
    land_and_load(
        warehouse,
        archive_df,
        archive_df,
        audit=lambda df, run: audit_table.write(run, record_report(df)),
    )
    return audit_table.read()
