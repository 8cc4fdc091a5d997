from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests import corner_shop
from tests.odd_shop import write_edge_case_export
from tests.support import physical_plan, sample_dir, write_export
from tillhouse import Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("databases")),
        # A time zone with daylight saving time exposes any conversion of timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def exports(tmp_path_factory):
    """Return three export directories by name: a realistic sample, an edge-case dataset and an empty dataset."""
    return {
        "sample": sample_dir("sf0.01"),
        "odd": write_edge_case_export(tmp_path_factory.mktemp("odd")),
        "empty": write_export(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def loaded(spark, tmp_path_factory):
    """Return a warehouse with default options, loaded with both ``corner_shop`` deliveries."""
    return corner_shop.load_warehouse(spark, tmp_path_factory.mktemp("corner_shop"))


@pytest.fixture(scope="module")
def started(request, spark, work):
    """Submit the module's ``work`` for each selected test that uses ``outcome``, and yield the futures by node id.

    Jobs on small inputs keep only one core busy, so the cases run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "outcome" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {test.nodeid: pool.submit(work, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started):
    """Return the result of the module's ``work`` for this test's parameters."""
    return started[request.node.nodeid].result()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def write_plans(monkeypatch):
    """Record the physical plans of the test's Parquet writes, and return a function to get them by path substring."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans.append((path, physical_plan(writer._df)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda substring="": "\n".join(
        plan for path, plan in plans if substring in path
    )


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
