"""Two synthetic deliveries, small enough to compute the expected contents of every layer by hand."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import write_files
from tillhouse import Options, Warehouse, workflow

FIRST_RUN = datetime(2025, 1, 3)
SECOND_RUN = datetime(2025, 2, 3)

FIRST_DELIVERY = {
    "customers": [
        "1,Ann,Oslo,2024-01-01",
        "2.0,Bob,Rome,2024-01-02",
        "3,Cy,,2025-01-20",
        "4,,Rome,2024-01-04",
    ],
    "products": [
        "1,Kite,Toys,10",
        "2,Mug,Home,5",
        "3,Rug,Home,-1",
        *(f"{n},Unsold,Home,1" for n in range(4, 9)),
    ],
    "orders": [
        "1,1,2025-01-01,20.50",
        "2,2,2025-01-01,10",
        "3,5,2025-01-02,100",
        "4,1,2025-01-02,7",
    ],
    "order_items": ["1,1,1,1", "2,1,2,2", "3,2,1,1", "4,3,1,10", ",1,2,1"],
    "user_activity": [
        "1,1,browse,2025-01-01 10:00:00",
        "2,1,browse,",
        "3,1,browse,noon",
    ],
}
# Updates Ann's and Cy's cities and the kite's price. The customer of order 3 and the item of order 4 arrive late.
SECOND_DELIVERY = {
    "customers": [
        "1,Ann,Rome,2024-01-01",
        "3,Cy,Oslo,2025-01-20",
        "5,Di,Oslo,2024-01-05",
    ],
    "products": ["1,Kite,Toys,12"],
    "order_items": ["5,4,2,1"],
}


def write_delivery(
    base_dir: Path, delivery_number: int, delivery: dict[str, list[str]]
) -> str:
    """Write a delivery as CSV files to the landing directory under ``base_dir``, and return that directory."""
    files = {
        f"{feed}/{feed}_{delivery_number}.csv": "\n".join(["header", *lines])
        for feed, lines in delivery.items()
    }
    return write_files(base_dir / "landing", files)


def load_warehouse(
    spark: SparkSession, base_dir: Path, options: Options = Options()
) -> Warehouse:
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), options)
    workflow.run_all(warehouse, write_delivery(base_dir, 1, FIRST_DELIVERY), FIRST_RUN)
    workflow.run_all(
        warehouse, write_delivery(base_dir, 2, SECOND_DELIVERY), SECOND_RUN
    )
    return warehouse
