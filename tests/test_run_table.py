import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, physical_plan, collect_sorted_rows
from tillhouse.sources import run_table
from tillhouse.sources.run_table import NO_RUN, RunTable
from tillhouse.sources.scratch import materialize, scratch_scope, get_scratch_dir

SCHEMA = "id string, n int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, id="string", n="int")


def test_table_without_runs_is_empty_with_declared_schema(warehouse):
    table = warehouse.table("t", SCHEMA)
    assert (table.last_run(), table.next_run()) == (NO_RUN, 1)
    assert table.read().dtypes == [("id", "string"), ("n", "int")]
    assert table.read().isEmpty()


def test_write_is_idempotent_and_rejects_out_of_order_runs(warehouse, rows):
    table = warehouse.table("t", SCHEMA)
    table.write(2, rows(("a", 1)))
    table.write(2, rows(("b", 2)))
    assert collect_sorted_rows(table.written()) == [("a", 1, 2)]
    with pytest.raises(ValueError, match="later than 1"):
        table.write(1, rows(("c", 3)))


def test_failed_write_is_not_committed(warehouse, rows):
    table = warehouse.table("t", SCHEMA)
    with pytest.raises(PySparkException):
        table.write(
            1,
            rows(("a", 1), ("b", 0))
            .repartition(2)
            .withColumn("n", F.expr("int(1 / n)")),
        )
    assert not table.holds(1)
    table.write(1, rows(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("c", 3)]


def test_run_replaces_all_rows_for_its_keys_even_after_compaction(warehouse, rows):
    table = warehouse.table("t", SCHEMA, key=("id",))
    table.write(1, rows(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.write(2, rows(("a", 3), ("d", 1)))
    table.compact()
    table.write(10, rows(("b", 2), ("b", 3), ("d", 2)))

    assert collect_sorted_rows(table.read()) == [
        ("a", 3),
        ("b", 2),
        ("b", 3),
        ("c", 1),
        ("d", 2),
    ]
    assert collect_sorted_rows(table.read(through=1)) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]
    assert collect_sorted_rows(table.written(after=1, through=2)) == [
        ("a", 3, 2),
        ("d", 1, 2),
    ]
    assert all("snapshot=2" in path for path in table.read(through=2).inputFiles())


@pytest.mark.parametrize("fold", [2, 40])
def test_monthly_table_supports_cross_partition_updates_and_partition_pruning(
    spark, tmp_path, monkeypatch, fold
):
    monkeypatch.setattr(run_table, "RUNS_PER_FOLD", fold)
    table = RunTable(
        spark, str(tmp_path), "id string, day date", ("id",), ("day",), month_of="day"
    )
    initial_rows = [
        ("a", "2024-01-31"),
        ("b", "2024-01-01"),
        ("c", None),
        ("d", "0001-01-01"),
        ("e", "9999-12-31"),
    ]
    day_by_id = {}
    for run, changes in enumerate(
        [[], initial_rows, [], [("a", "2024-02-01")], [("c", "2024-02-29")]], 1
    ):
        table.write(
            run, create_df(spark, changes, id="string", day="date").repartition(3)
        )
        if run == 4:
            table.compact()
        day_by_id.update(changes)
        expected = collect_sorted_rows(
            create_df(spark, day_by_id.items(), id="string", day="date")
        )
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(spark.sql(table.as_sql()))
            == expected
        )

    january = table.read_with_month().filter("year_month = 202401")
    assert collect_sorted_rows(january, "id") == [("b",)]
    assert re.search(
        r"PartitionFilters: \[[^]]*year_month#\d+ = 202401", physical_plan(january)
    )
    assert len(list(tmp_path.glob("run_no=2/year_month=202401/*.parquet"))) == 1


def scanned_folders(df):
    return {Path(path).parent.name for path in df.inputFiles()}


def test_reads_scan_compacted_spans_and_preserve_run_numbers(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(run_table, "RUNS_PER_FOLD", 3)
    table = warehouse.table("t", f"{SCHEMA}, record variant")
    runs = range(0, 28, 2)
    for run in runs:
        table.write(
            run,
            rows(("a", run)).withColumn(
                "record", F.expr("to_variant_object(struct(n))")
            ),
        )

    assert scanned_folders(table.read()) == {
        "run_no=0",
        "span=2_18",
        "span=20_24",
        "run_no=26",
    }
    assert scanned_folders(table.written(4, 22)) == {
        "run_no=6",
        "span=8_12",
        "span=14_18",
        "run_no=20",
        "run_no=22",
    }
    assert collect_sorted_rows(table.written(4, 22), "n", "run_no") == [
        (run, run) for run in range(6, 23, 2)
    ]
    assert (
        collect_sorted_rows(table.read(), "n")
        == collect_sorted_rows(spark.sql(table.as_sql()), "n")
        == [(run,) for run in runs]
    )


def test_read_returns_latest_run_per_key_within_span(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr(run_table, "RUNS_PER_FOLD", 3)
    table = warehouse.table("t", SCHEMA, key=("id",))
    for run, ids in enumerate(["abcd", "bcd", "cd", "", "d"]):
        table.write(run, rows(*((row_id, run) for row_id in ids)))
    assert "span=1_3" in scanned_folders(table.read())
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.sql(table.as_sql()))
        == [("a", 0), ("b", 1), ("c", 2), ("d", 4)]
    )
    assert collect_sorted_rows(table.read(through=1)) == [
        ("a", 0),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]


def test_large_table_is_compacted_only_after_sufficient_growth(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(run_table, "RUNS_PER_FOLD", 2)
    table = warehouse.table("t", SCHEMA)
    uncompacted_run_counts = []
    for run, size in enumerate([20_000, 1, 1, 1, 10_000, 1]):
        table.write(
            run,
            spark.range(0, size, numPartitions=1).selectExpr(
                "md5(string(id)) AS id", "1 AS n"
            ),
        )
        table.compact_if_due()
        uncompacted_run_counts.append(len(table.runs_since_snapshot()))
    assert (
        uncompacted_run_counts == [1, 2, 3, 4, 5, 0] and table.read().count() == 30_004
    )


def test_replace_drops_all_earlier_rows(warehouse, rows):
    table = warehouse.table("t", SCHEMA)
    table.write(1, rows(("a", 1)))
    table.replace(2, rows(("b", 2)))
    table.write(3, rows(("b", 2)))
    assert collect_sorted_rows(table.read()) == [("b", 2), ("b", 2)]


def test_state_table_retains_only_last_two_snapshots(warehouse, rows):
    table = warehouse.state("t", SCHEMA)
    for run in range(1, 5):
        table.replace(run, rows(("a", run)))
    assert sorted(path.name for path in Path(table.path).glob("snapshot=*")) == [
        "snapshot=3",
        "snapshot=4",
    ]


def test_rejects_filesystem_without_atomic_rename(spark, rows):
    with pytest.raises(ValueError, match="atomically"):
        RunTable(spark, "s3a://example/t", SCHEMA).write(1, rows())


def test_scratch_scope_cleans_up_only_its_own_results(spark, rows):
    outer_df = materialize(rows(("a", 1)))
    with scratch_scope():
        inner_path = Path(urlparse(materialize(rows(("b", 2))).inputFiles()[0]).path)
        assert (
            inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_path.exists()
        )
    assert not inner_path.exists()
    assert collect_sorted_rows(outer_df) == [("a", 1)]


def test_scratch_dir_does_not_fall_back_to_local_disk_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
