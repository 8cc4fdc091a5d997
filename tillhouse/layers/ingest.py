"""Parse CSV lines into raw rows. Malformed lines are quarantined without failing the rest of the file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import FEEDS, LOADED_AT, Feed
from tillhouse.functions.csv_fields import parse_field, field_text, split_fields
from tillhouse.warehouse import Warehouse

_NUM_FIELDS = 4
_COUNT_COLUMNS = (
    "data_lines",
    "rows_loaded",
    "rows_rejected",
    "short_lines",
    "long_lines",
)
_IS_DATA_LINE = "line_no > 1 AND NOT is_blank"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line_text`` and find the first field that does not match the schema of the line's ``feed``.

    Adds ``field_<i>``, ``field_count``, ``is_blank`` and ``fault``, which is null for a valid line. Missing fields
    are null and extra fields are ignored.
    """
    split_lines = lines.withColumn(
        "fields", _evaluate_once(split_fields(F.col("line_text")))
    )
    field_texts = F.struct(
        *(
            field_text(F.get("fields", i)).alias(f"field_{i}")
            for i in range(_NUM_FIELDS)
        )
    )
    parsed = split_lines.withColumn("texts", _evaluate_once(field_texts)).select(
        *lines.columns,
        "texts.*",
        F.size("fields").alias("field_count"),
        (F.trim("line_text") == "").alias("is_blank"),
    )
    return with_parse_errors(parsed).drop("line_text")


def with_parse_errors(parsed: DataFrame) -> DataFrame:
    """Set ``fault`` to each line's first parse error, based on its ``feed``, ``line_text`` and ``field_<i>``."""
    parse_errors = (
        F.when(F.col("feed") == feed.name, _first_parse_error(feed)) for feed in FEEDS
    )
    return parsed.withColumn("fault", F.coalesce(*parse_errors))


def to_raw_rows(validated_lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's valid data lines into its declared schema, adding the source file path and arrival time."""
    valid_lines = validated_lines.filter(F.col("feed") == feed.name).filter(
        f"{_IS_DATA_LINE} AND fault IS NULL"
    )
    typed_columns = (
        parse_field(F.col(f"field_{i}"), data_type).alias(name)
        for i, (name, data_type) in enumerate(feed.types.items())
    )
    return valid_lines.select(
        *typed_columns, F.col("landed_at").alias(LOADED_AT), "file_path"
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected data lines with their file path, line number and invalid value."""
    rejected = validated_lines.filter(f"{_IS_DATA_LINE} AND fault IS NOT NULL")
    return rejected.select("file_path", "line_no", "feed", "fault.*", "landed_at")


def record_report(validated_lines: DataFrame) -> DataFrame:
    """Report each data record's line range, text fields and load status."""
    fields = F.array(*(f"field_{i}" for i in range(_NUM_FIELDS))).alias("fields")
    status = F.expr("if(fault IS NULL, 'LOADED', 'REJECTED') AS status")
    return validated_lines.filter(_IS_DATA_LINE).select(
        "file_path", "line_no", "line_count", "feed", fields, status
    )


def file_report(
    validated_lines: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Report line counts and status per file. Pass ``files`` (``file_path``, ``feed``) to include those with no lines."""
    conditions = (
        "true",
        "fault IS NULL",
        "fault IS NOT NULL",
        f"field_count < {_NUM_FIELDS}",
        f"field_count > {_NUM_FIELDS}",
    )
    counts = validated_lines.groupBy("file_path", "feed").agg(
        *(
            F.expr(f"count_if({_IS_DATA_LINE} AND {condition})").alias(name)
            for name, condition in zip(_COUNT_COLUMNS, conditions)
        )
    )
    if files is not None:
        counts = files.join(counts.drop("feed"), "file_path", "left").fillna(
            0, list(_COUNT_COLUMNS)
        )
    status = (
        F.when(F.col("feed").isNull(), "IGNORED")
        .when(F.col("data_lines") == 0, "EMPTY")
        .when(F.col("rows_rejected") == 0, "LOADED")
        .when(F.col("rows_loaded") == 0, "FAILED")
        .otherwise("PARTIAL")
    )
    return counts.select("file_path", "feed", status.alias("status"), *_COUNT_COLUMNS)


def load_lines(warehouse: Warehouse, run: int, validated_lines: DataFrame) -> None:
    """Append validated, numbered lines to the raw tables, the quarantine and the load history."""
    outputs = [
        (warehouse.raw(feed), to_raw_rows(validated_lines, feed)) for feed in FEEDS
    ]
    outputs += [
        (warehouse.quarantine, rejected_lines(validated_lines)),
        (warehouse.load_history, file_report(validated_lines)),
    ]
    run_concurrently(
        warehouse.spark, (partial(table.write, run, df) for table, df in outputs)
    )


def _first_parse_error(feed: Feed) -> Column:
    parse_errors = []
    for i, (name, data_type) in enumerate(feed.types.items()):
        if data_type != "string":
            text = F.col(f"field_{i}")
            error = F.struct(
                F.lit(name).alias("bad_column"), text.alias("bad_value"), "line_text"
            )
            parse_errors.append(
                F.when(text.isNotNull() & parse_field(text, data_type).isNull(), error)
            )
    return F.coalesce(*parse_errors)


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so Catalyst does not inline it into every filter that uses it."""
    return F.explode(F.array(value))
