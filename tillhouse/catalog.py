"""Register warehouse tables and views in the Spark SQL catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.detection import ORDER_RULES, logged_order_anomalies
from tillhouse.feeds import FEEDS
from tillhouse.operators.joins import union_all
from tillhouse.shop import StoredShop
from tillhouse.sources.folders import Folder
from tillhouse.sources.run_table import RunTable
from tillhouse.views import Views
from tillhouse.warehouse import Warehouse

LayerAndName = tuple[str, str]


def get_data_tables(warehouse: Warehouse) -> dict[LayerAndName, RunTable]:
    """Return the business data, exception and anomaly tables, excluding the load audit tables."""
    return {
        **{("raw", feed.name): warehouse.raw(feed) for feed in FEEDS},
        **{("validated", feed.name): warehouse.validated(feed) for feed in FEEDS},
        ("curated", "dim_customers"): warehouse.dim_customers,
        ("curated", "dim_products"): warehouse.dim_products,
        ("curated", "dim_date"): warehouse.dim_date,
        ("curated", "fact_orders"): warehouse.fact_orders,
        ("governance", "dq_exception_log"): warehouse.dq_exception_log,
        ("governance", "anomaly_log"): warehouse.anomaly_log(ORDER_RULES),
    }


def publish_tables(warehouse: Warehouse) -> None:
    """Register the stored tables as temp views. Feed tables are named ``raw_<feed>`` and ``validated_<feed>``."""
    tables = {
        f"{layer}_{name}" if layer in ("raw", "validated") else name: table.read()
        for (layer, name), table in get_data_tables(warehouse).items()
    }
    tables["anomaly_log"] = union_all(
        warehouse.anomaly_log(detector)
        .written()
        .withColumn("detector", F.lit(detector))
        for detector in warehouse.detectors() or [ORDER_RULES]
    )
    tables["fact_orders_by_month"] = warehouse.fact_orders.read_with_month()
    tables["quarantine"] = warehouse.quarantine.written()
    tables["load_history"] = warehouse.load_history.written()
    tables["validation_history"] = warehouse.validation_history.written()
    for name, df in tables.items():
        df.createOrReplaceTempView(warehouse.prefix + name)


def register_catalog_tables(warehouse: Warehouse) -> list[str]:
    """Point lasting names in the catalog, such as ``curated.fact_orders``, at the tables as they are now."""
    audit_table_names = (
        "quarantine",
        "replayed_lines",
        "load_history",
        "validation_history",
    )
    tables = get_data_tables(warehouse) | {
        ("governance", name): getattr(warehouse, name) for name in audit_table_names
    }
    tables["governance", "anomaly_runs"] = warehouse.anomaly_runs(ORDER_RULES)
    _create_databases(warehouse, tables)
    tasks = (
        partial(_register_catalog_table, warehouse, *identifier, table)
        for identifier, table in tables.items()
    )
    return run_concurrently(warehouse.spark, tasks)


def publish_views(warehouse: Warehouse, as_of: date) -> dict[LayerAndName, DataFrame]:
    """Register the marts and analytics views as temp views over the current snapshots, without reading fact data."""
    views = Views(StoredShop(warehouse), lazily=True).by_name(as_of)
    for (_, name), view in views.items():
        view.createOrReplaceTempView(warehouse.prefix + name)
    return views


def materialize_views(warehouse: Warehouse, as_of: date) -> list[str]:
    """Materialize the marts and analytics views for dashboards and return their qualified catalog names.

    The databases are ``<prefix>datamart`` and ``<prefix>analytics``. Each catalog view is replaced only after its
    new data is fully written, so readers never see partial results.
    """
    views = Views(StoredShop(warehouse)).by_name(as_of)
    _create_databases(warehouse, views)

    def materialize_view(layer: str, name: str, view: DataFrame) -> str:
        table = warehouse.state(f"{layer}/{name}", view.schema.toDDL())
        table.replace(table.next_run(), view)
        return _register_catalog_table(warehouse, layer, name, table)

    return run_concurrently(
        warehouse.spark,
        (
            partial(materialize_view, *identifier, view)
            for identifier, view in views.items()
        ),
    )


def read_data_tables(warehouse: Warehouse) -> dict[LayerAndName, DataFrame]:
    """Read the tables from :func:`get_data_tables`, using :func:`logged_order_anomalies` for the anomaly log."""
    tables = {
        identifier: table.read()
        for identifier, table in get_data_tables(warehouse).items()
    }
    return tables | {("governance", "anomaly_log"): logged_order_anomalies(warehouse)}


def build_inventory(
    datasets: Mapping[LayerAndName, DataFrame], amount_cols: Sequence[str]
) -> DataFrame:
    """Return each table's or view's row count and amount total, summing the first of ``amount_cols`` it contains."""

    def summarize(layer: str, name: str, df: DataFrame) -> DataFrame:
        amount_col = next(
            (column for column in amount_cols if column in df.columns), None
        )
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            (F.sum(amount_col) if amount_col else F.lit(None))
            .cast("decimal(38,2)")
            .alias("amount_sum"),
        )

    return union_all(summarize(*identifier, df) for identifier, df in datasets.items())


def _create_databases(
    warehouse: Warehouse, identifiers: Iterable[LayerAndName]
) -> None:
    for layer in {layer for layer, _ in identifiers}:
        # Use a separate location so that dropping the database cannot delete table data.
        location = Folder(warehouse.spark, f"{warehouse.root}/catalog/{layer}").uri
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{warehouse.prefix}{layer}` LOCATION {location!r}"
        )


def _register_catalog_table(
    warehouse: Warehouse, layer: str, name: str, table: RunTable
) -> str:
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW `{warehouse.prefix}{layer}`.{name} AS {table.as_sql()}"
    )
    return f"{warehouse.prefix}{layer}.{name}"
