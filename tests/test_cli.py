import shutil

import pytest

from tests import corner_shop
from tests.support import assert_matches_definition, collect_sorted_rows, write_export
from tillhouse import Warehouse
from tillhouse.cli import main


@pytest.fixture
def copy(spark, loaded, tmp_path):
    """Return a copy of the loaded warehouse that a test can safely modify."""
    return Warehouse(spark, shutil.copytree(loaded.root, str(tmp_path / "copy")))


def test_load_backfills_history_and_persists_options(spark, tmp_path, capsys):
    history_dir = write_export(
        tmp_path / "history", customers=[("7.0", "Ann", None, None, "2024-01-01")]
    )
    landing_dir = corner_shop.write_delivery(
        tmp_path, 1, {"orders": ["1,7,2025-01-01,5"]}
    )
    root = str(tmp_path / "warehouse")
    main(
        [
            "load",
            "--warehouse",
            root,
            "--landing",
            landing_dir,
            "--history",
            history_dir,
            "--repair-ids",
        ]
    )

    warehouse = Warehouse.open(spark, root)
    assert warehouse.options.repair_ids
    assert collect_sorted_rows(
        warehouse.fact_orders.read(), "order_id", "customer_id"
    ) == [("1", "7")]
    assert "raw_orders" in capsys.readouterr().out


def test_sql_reads_tables_and_views(spark, loaded, tmp_path):
    query = "SELECT DISTINCT name FROM churn_customers JOIN fact_orders USING (customer_id) WHERE days_inactive = 3"
    main(
        [
            "sql",
            query,
            "--warehouse",
            loaded.root,
            "--as-of=2025-01-05",
            f"--output={tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("Ann",),
        ("Di",),
    ]


def test_published_views_persist_across_sessions_and_are_replaced(spark, copy):
    for as_of, expected_churned in [("2025-01-05", 1), ("2026-01-01", 4)]:
        main(
            [
                "publish",
                "--warehouse",
                copy.root,
                "--as-of",
                as_of,
                "--prefix",
                "corner_",
            ]
        )
        churn_df = spark.newSession().table("corner_analytics.churn_customers")
        assert churn_df.filter("churn_status = 'CHURNED'").count() == expected_churned
    assert spark.table("corner_datamart.order_mart").count() == 4


def test_compact_preserves_rows_and_check_detects_data_loss(copy, loaded):
    main(["compact", "--warehouse", copy.root])
    assert collect_sorted_rows(copy.fact_orders.read()) == collect_sorted_rows(
        loaded.fact_orders.read()
    )
    main(["check", "--warehouse", copy.root])

    copy.fact_orders.replace(3, copy.fact_orders.read().limit(1))
    with pytest.raises(SystemExit, match="checks failed"):
        main(["check", "--warehouse", copy.root])


def test_run_executes_plan_on_export(spark, exports, tmp_path):
    main(["run", "feed_lateness", exports["odd"], "--output", f"{tmp_path}/out"])
    assert_matches_definition(
        spark.read.parquet(f"{tmp_path}/out").toArrow(), "feed_lateness", exports["odd"]
    )


def test_run_executes_plan_on_warehouse_with_parameters(spark, loaded, tmp_path):
    parameters = ["--as-of", "2025-01-12", "--limits", "0", "9", "10"]
    main(
        [
            "run",
            "churn_rule_backtest",
            loaded.root,
            *parameters,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    actual = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        "churn_days",
        "times_churned",
        "times_returned",
    )
    assert actual == [(0, 3, 1), (9, 2, 0), (10, 0, 0)]


def test_invalid_warehouse_path_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no loaded warehouse"):
        main(["sql", "SELECT 1", "--warehouse", str(tmp_path)])
