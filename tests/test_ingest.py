"""Tests for ingesting real files from a landing directory. All content, including malformed lines, is synthetic."""

import gzip
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from tests.support import create_df, collect_sorted_rows, write_export, write_files
from tillhouse import Options, Warehouse
from tillhouse.feeds import CUSTOMERS, ORDERS
from tillhouse.layers.quarantine import replay_quarantine
from tillhouse.plans.ingest import ingest_rejected_lines
from tillhouse.sources.landing import restore_files
from tillhouse.streaming.landing import start_ingest


def test_loads_valid_lines_and_quarantines_malformed_lines(spark, warehouse, tmp_path):
    files = {
        "orders/2025/orders 1+1.csv": "header\r\n1.0,83,2020-06-28 00:00:00,844.92\r\n\r\n2,9,never,oops\r\n3\r\n",
        "orders/notes.txt": "header\n4,1,2025-01-01,1\n",
        "customers/customers.csv": 'header\n7,"Lee, Al",,2025-01-01,surplus',
    }
    landing_dir = write_files(tmp_path / "landing zone", files)
    landed_at = datetime(
        2001, 2, 3, 4, 5, tzinfo=ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    )
    os.utime(f"{landing_dir}/customers/customers.csv", (landed_at.timestamp(),) * 2)
    start_ingest(warehouse, landing_dir).awaitTermination()

    assert collect_sorted_rows(warehouse.raw(ORDERS).read(), *ORDERS.columns) == [
        ("1.0", "83", date(2020, 6, 28), Decimal("844.92")),
        ("3", None, None, None),
    ]
    assert collect_sorted_rows(warehouse.raw(CUSTOMERS).read()) == [
        (
            "7",
            "Lee, Al",
            None,
            date(2025, 1, 1),
            landed_at.replace(tzinfo=None),
            "customers/customers.csv",
        )
    ]
    assert collect_sorted_rows(
        warehouse.quarantine.read().dropna().drop("landed_at")
    ) == [
        (
            "orders/2025/orders 1+1.csv",
            4,
            "orders",
            "order_date",
            "never",
            "2,9,never,oops",
        )
    ]
    assert collect_sorted_rows(warehouse.load_history.read()) == [
        ("customers/customers.csv", "customers", "LOADED", 1, 1, 0, 0, 1),
        ("orders/2025/orders 1+1.csv", "orders", "PARTIAL", 3, 2, 1, 1, 0),
    ]


def test_loads_each_file_once_regardless_of_age_or_batching(warehouse, tmp_path):
    def run_ingest():
        start_ingest(
            warehouse, landing_dir, feeds=[ORDERS], files_per_batch=1
        ).awaitTermination()
        return (
            collect_sorted_rows(warehouse.raw(ORDERS).read(), "order_id"),
            warehouse.raw(ORDERS).last_run(),
        )

    landing_dir = write_files(
        tmp_path / "landing",
        {"orders/orders_1.csv": "h\n1", "orders/orders_2.csv": "h\n2"},
    )
    assert run_ingest() == run_ingest() == ([("1",), ("2",)], 2)
    write_files(tmp_path / "landing", {"orders/orders_0.csv": "h\n1"})
    os.utime(f"{landing_dir}/orders/orders_0.csv", (1e9, 1e9))
    assert run_ingest() == ([("1",), ("1",), ("2",)], 3)


def test_preserves_line_numbers_across_file_splits(warehouse, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    lines = [
        f"{line_no},1,2025-01-01,{'bad' if line_no % 7 == 0 else 1}"
        for line_no in range(1, 2001)
    ]
    landing_dir = write_files(
        tmp_path / "landing", {"orders/orders.csv": "\n".join(lines)}
    )
    start_ingest(warehouse, landing_dir, feeds=[ORDERS]).awaitTermination()

    rejected_lines = collect_sorted_rows(
        warehouse.quarantine.read(), "line_no", "line_text"
    )
    assert rejected_lines == [
        (line_no, lines[line_no - 1]) for line_no in range(7, 2001, 7)
    ]
    loaded_ids = sorted(
        int(order_id)
        for (order_id,) in collect_sorted_rows(warehouse.raw(ORDERS).read(), "order_id")
    )
    assert loaded_ids == [line_no for line_no in range(2, 2001) if line_no % 7]


@pytest.mark.parametrize(
    ("load_compressed", "orders"), [(False, [("1",)]), (True, [("1",), ("2",)])]
)
def test_loads_compressed_files_only_when_enabled(
    spark, tmp_path, load_compressed, orders
):
    landing_dir = write_files(tmp_path / "landing", {"orders/orders_1.csv": "h\n1"})
    Path(landing_dir, "orders/orders_2.csv.gz").write_bytes(gzip.compress(b"h\n2"))
    warehouse = Warehouse(spark, options=Options(load_compressed=load_compressed))
    start_ingest(warehouse, landing_dir, feeds=[ORDERS]).awaitTermination()
    assert collect_sorted_rows(warehouse.raw(ORDERS).read(), "order_id") == orders


def test_parses_quoted_multiline_records_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "16"})
    csv_text = '"a\nheader"\n1,"Ann\r\n\n""Lee""\n",Oslo,2024-01-01\r\n2,"B\no","Ro\nme",never\n3,Cy\n4,5" nail'
    warehouse = Warehouse(spark, options=Options(quoted_line_breaks=True))
    files = {
        "customers/customers_1.csv": csv_text,
        "customers/customers_2.csv": 'h\n5,"D\ni"',
    }
    start_ingest(warehouse, write_files(tmp_path / "landing", files)).awaitTermination()
    names = collect_sorted_rows(warehouse.raw(CUSTOMERS).read(), "customer_id", "name")
    assert names == [
        ("1", 'Ann\r\n\n"Lee"\n'),
        ("3", "Cy"),
        ("4", '5" nail'),
        ("5", "D\ni"),
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "line_no", "line_text") == [
        (7, '2,"B\no","Ro\nme",never')
    ]


def test_quarantine_replay_is_idempotent_and_does_not_block_later_files(
    warehouse, tmp_path
):
    file_contents = ['h\n1,1,17/01/2025,"12,5"\n2,1,,"$12,50"', "h\n3,1,,$7\n4,1,,4"]
    for i, csv_text in enumerate(file_contents):
        start_ingest(
            warehouse,
            write_files(tmp_path / "in", {f"orders/orders_{i}.csv": csv_text}),
        ).awaitTermination()
        replay_quarantine(warehouse)
    assert collect_sorted_rows(
        replay_quarantine(warehouse).groupBy("status").count()
    ) == [("QUARANTINED", 1), ("REPLAYED", 2)]
    assert collect_sorted_rows(
        warehouse.raw(ORDERS).read(), "order_id", "total_amount"
    ) == [("1", 12.5), ("3", 7), ("4", 4)]


def test_restore_files_prevents_path_traversal(spark, tmp_path):
    files = [("orders/orders_1.csv", "é\r\n"), ("orders/../../orders_2.csv", "outside")]
    restore_files(
        create_df(spark, files, file_path="string", content="string"),
        str(tmp_path / "landing"),
    )
    assert (tmp_path / "landing/orders/orders_1.csv").read_bytes() == "é\r\n".encode()
    assert [path.parent for path in tmp_path.rglob("*.csv")] == [
        tmp_path / "landing/orders"
    ] * 2


def test_quarantine_picks_up_files_added_to_archive(spark, warehouse, tmp_path):
    files = [
        (f"orders/orders_{value}.csv", "2025-01-01", f"h\n1,1,{value},1")
        for value in ("never", "soon")
    ]
    for num_files, expected in [(1, [("never",)]), (2, [("never",), ("soon",)])]:
        export = write_export(tmp_path / f"export_{num_files}", files[:num_files])
        assert (
            collect_sorted_rows(
                ingest_rejected_lines(spark, export, warehouse.root), "bad_value"
            )
            == expected
        )


def test_missing_checkpoint_raises_instead_of_skipping_files(
    spark, warehouse, tmp_path
):
    warehouse.quarantine.write(1, warehouse.quarantine.read())
    with pytest.raises(ValueError, match="was lost"):
        start_ingest(
            warehouse,
            write_files(tmp_path / "landing", {"orders/orders_1.csv": "h\n1"}),
        )
