"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS, LOADED_AT, Feed
from tillhouse.plans.sql import load_query

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(10,2)": (pa.decimal128(10, 2), lambda value: Decimal(str(value))),
}

# Plans whose SQL definition is named after their output table.
_DEFINITION_ALIASES = {
    "load_curated_layer": "fact_orders",
    "detect_anomalies": "order_anomalies",
}
# Columns with implementation-defined values: surrogate keys (mapped to their natural keys), unique IDs and free text.
_SURROGATE_KEYS = {
    "customer_sk": ("customer_id", "effective_start"),
    "product_sk": ("product_id",),
}
_LOG_ID_COLUMNS = ("anomaly_id", "error_id")
_FREE_TEXT_COLUMNS = ("error_message", "error_record")


def sample_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def arrow_table(column_types: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. Dates, timestamps and decimals may be given as strings."""
    rows = list(rows)
    columns = {}
    for i, (name, dtype) in enumerate(column_types.items()):
        arrow_type, parse = _TYPES[dtype]
        columns[name] = pa.array(
            [None if row[i] is None else parse(row[i]) for row in rows], arrow_type
        )
    return pa.table(columns)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return spark.createDataFrame(arrow_table(column_types, rows), schema)


def create_raw_df(
    spark: SparkSession, feed: Feed, rows: Iterable[Sequence]
) -> DataFrame:
    return create_df(spark, rows, **feed.types, **{LOADED_AT: "timestamp_ntz"})


def write_export(
    output_dir: Path, files: Iterable[Sequence] = (), **raw: Iterable[Sequence]
) -> str:
    """Write an export from rows per feed name and archived (path, landed_at, content) files. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for feed in FEEDS:
        table = arrow_table(
            {**feed.types, LOADED_AT: "timestamp_ntz"}, raw.get(feed.name, ())
        )
        pq.write_table(table, output_dir / f"{feed.raw_table}.parquet")
    archive = arrow_table(
        {"file_path": "string", "landed_at": "timestamp_ntz", "content": "string"},
        files,
    )
    pq.write_table(archive, output_dir / "landing_files.parquet")
    return str(output_dir)


def read_export(data_dir: str, feed: Feed) -> pa.Table:
    return pq.read_table(f"{data_dir}/{feed.raw_table}.parquet")


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files at paths relative to ``output_dir``, preserving line endings."""
    for path, text in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(text.encode())
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the export's tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in [*(feed.raw_table for feed in FEEDS), "landing_files"]:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def expected_result(query_name: str, data_dir: str) -> pa.Table:
    """Run a SQL definition against an export in DuckDB and return the result."""
    return pa.table(connect_duckdb(data_dir).sql(load_query(query_name)))


def expected_inventory(data_dir: str, temp_dir: Path) -> list[tuple]:
    """Return (layer, name, row count, total amount) per table or view after one run on raw rows and landing files."""
    connection = connect_duckdb(data_dir)
    write_export(temp_dir)
    tables = {}
    for feed in FEEDS:
        ingest_sql = (
            f"SELECT * EXCLUDE (file_path) FROM ({load_query(f'ingest_{feed.name}')})"
        )
        tables["raw", feed.name] = pa.table(
            connection.sql(f"FROM {feed.raw_table} UNION ALL {ingest_sql}")
        )
        pq.write_table(tables["raw", feed.name], temp_dir / f"{feed.raw_table}.parquet")

    layers = {
        "validated": [feed.name for feed in FEEDS],
        "curated": ["dim_customers", "dim_products", "dim_date", "fact_orders"],
        "governance": ["dq_exception_log", "anomaly_log"],
        "datamart": [
            "customer_mart",
            "order_mart",
            "product_mart",
            "customer_activity_mart",
            "anomaly_mart",
        ],
        "analytics": [
            "customer_360",
            "customer_segmentation",
            "sales_insights",
            "churn_customers",
            "recommendations",
        ],
    }
    query_aliases = {feed.name: f"validate_{feed.name}" for feed in FEEDS}
    query_aliases.update(
        dim_customers="customer_mart",
        dim_products="validate_products",
        anomaly_log="order_anomalies",
    )
    for layer, names in layers.items():
        tables.update(
            {
                (layer, name): expected_result(
                    query_aliases.get(name, name), str(temp_dir)
                )
                for name in names
            }
        )

    def sum_amounts(table: pa.Table) -> Decimal | None:
        columns = {"total_amount", "total_revenue"}.intersection(table.column_names)
        return pc.sum(table[columns.pop()]).as_py() if columns else None

    return sorted(
        (*table_key, table.num_rows, sum_amounts(table))
        for table_key, table in tables.items()
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, using float columns as the last sort keys."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_definition(result: pa.Table, plan_name: str, data_dir: str) -> None:
    """Assert that the schema and rows match a plan's SQL definition, and validate the generated columns it omits."""
    expected = expected_result(_DEFINITION_ALIASES.get(plan_name, plan_name), data_dir)
    generated_columns = [
        name
        for name in result.column_names
        if name in (*_SURROGATE_KEYS, *_LOG_ID_COLUMNS, *_FREE_TEXT_COLUMNS)
    ]
    assert _column_types(result.drop_columns(generated_columns)) == _column_types(
        expected
    )
    assert_same_rows(result.drop_columns(generated_columns), expected)

    for name in generated_columns:
        if name in _SURROGATE_KEYS:
            natural_key = [
                column
                for column in _SURROGATE_KEYS[name]
                if column in result.column_names
            ]
            key_mappings = set(collect_sorted_rows(result, name, *natural_key)) - {
                (None, None)
            }
            assert (
                len({row[0] for row in key_mappings})
                == len({row[1:] for row in key_mappings})
                == len(key_mappings)
            )
            assert all(row[0] > 0 and None not in row for row in key_mappings)
        else:
            assert result[name].null_count == 0
            assert (
                name in _FREE_TEXT_COLUMNS
                or len(result[name].unique()) == result.num_rows
            )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``. After an action on ``df``, it shows the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
