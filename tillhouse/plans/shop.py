"""Input resolution (export or warehouse) and default dates for the built-in jobs."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.shop import Shop, StoredShop, stored_raw
from tillhouse.sources.exports import read_raw
from tillhouse.sources.run_table import NO_RUN
from tillhouse.warehouse import Warehouse

REPORT_DATE = date(2025, 1, 1)
RUN_TIME = datetime(2025, 1, 1)
# In two-run jobs, the first run processes the rows loaded before this timestamp.
SECOND_RUN_FROM = datetime(2024, 7, 1)


def open_shop(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> Shop:
    """Open the stored layers if ``data_dir`` is a loaded warehouse; otherwise derive them from its raw data."""
    warehouse = Warehouse.open(spark, data_dir)
    if warehouse.is_loaded():
        return StoredShop(warehouse)
    if warehouse.last_delivery() != NO_RUN:
        return Shop(partial(stored_raw, warehouse), run_time)
    return Shop(partial(read_raw, spark, data_dir), run_time)


def find_existing_warehouse(
    spark: SparkSession, warehouse_dir: str | None
) -> Warehouse | None:
    """Return the warehouse at ``warehouse_dir`` if it has raw tables, otherwise ``None``.

    Pipeline stages resume from these tables instead of reading an export.
    """
    warehouse = Warehouse.open(spark, warehouse_dir) if warehouse_dir else None
    return warehouse if warehouse and warehouse.last_delivery() != NO_RUN else None
