"""Repair and replay quarantined lines that have known formatting errors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import FEEDS, LOADED_AT, Feed
from tillhouse.functions.csv_fields import parse_field
from tillhouse.layers.ingest import validate_lines, to_raw_rows, with_parse_errors
from tillhouse.operators.joins import union_all
from tillhouse.sources.run_table import RUN
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse

# Maps each data type to the replay report column that holds its values.
_REPORT_COLUMN_BY_TYPE = {
    "date": "date_value",
    "timestamp_ntz": "time_value",
    "decimal(10,2)": "amount",
    "bigint": "quantity",
}


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Idempotently append repairable lines to their raw tables and return a report of all quarantined lines.

    The replay is a new run of the raw tables, so the next validation picks up its rows. Do not call it during a load.
    """
    finish_replay(warehouse)
    quarantine = warehouse.quarantine.read()
    replayed = warehouse.replayed_lines
    validated_lines = _repair_and_revalidate(quarantine)
    pending_lines = validated_lines.filter("fault IS NULL").join(
        replayed.read(), ["file_path", "line_no"], "left_anti"
    )
    if not pending_lines.isEmpty():
        tables = [
            *map(warehouse.raw, FEEDS),
            warehouse.quarantine,
            warehouse.load_history,
        ]
        if len({max(table.last_run(), replayed.last_run()) for table in tables}) > 1:
            raise ValueError(
                f"a load into {warehouse.root} was stopped; let it finish first"
            )
        replayed.write(warehouse.last_delivery() + 1, pending_lines)
        finish_replay(warehouse)
    return union_all(_build_replay_report(validated_lines, feed) for feed in FEEDS)


def finish_replay(warehouse: Warehouse) -> None:
    """Append the lines of the last recorded replay to any raw tables that are still missing them."""
    run = warehouse.replayed_lines.last_run()
    if warehouse.last_delivery() < run:
        validated_lines = _repair_and_revalidate(
            warehouse.replayed_lines.written(after=run - 1).drop(RUN)
        )
        write_tasks = (
            partial(warehouse.raw(feed).write, run, to_raw_rows(validated_lines, feed))
            for feed in FEEDS
        )
        run_concurrently(warehouse.spark, write_tasks)


def repair_field(text: Column, data_type: str) -> Column:
    """Fix at most one formatting error: a day-first date, a decimal comma, a leading '$' or a trailing ' pcs'."""
    if data_type == "string":
        return text
    if data_type in ("date", "timestamp_ntz"):
        return F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")
    without_unit = F.regexp_replace(
        text, r" pcs\z" if data_type == "bigint" else r"\A\$", ""
    )
    return F.when(
        text.rlike(r"\A[+-]?\d+,\d\d?\z"), F.translate(text, ",", ".")
    ).otherwise(without_unit)


def _repair_and_revalidate(lines: DataFrame) -> DataFrame:
    repairs_by_field: dict[str, list[Column]] = {}
    for feed in FEEDS:
        for i, data_type in enumerate(feed.types.values()):
            repaired = F.when(
                F.col("feed") == feed.name, repair_field(F.col(f"field_{i}"), data_type)
            )
            repairs_by_field.setdefault(f"field_{i}", []).append(repaired)
    parsed = validate_lines(lines).withColumn("line_text", F.col("fault.line_text"))
    return materialize(
        with_parse_errors(
            parsed.withColumns(
                {name: F.coalesce(*cases) for name, cases in repairs_by_field.items()}
            )
        )
    )


def _build_replay_report(validated_lines: DataFrame, feed: Feed) -> DataFrame:
    fields = [
        (F.col(f"field_{i}"), data_type)
        for i, data_type in enumerate(feed.types.values())
    ]
    report_columns = {
        "text_values": F.array(
            *(text for text, data_type in fields if data_type == "string")
        )
    }
    report_columns |= {
        name: F.lit(None).cast(data_type)
        for data_type, name in _REPORT_COLUMN_BY_TYPE.items()
    }
    report_columns |= {
        _REPORT_COLUMN_BY_TYPE[data_type]: parse_field(text, data_type)
        for text, data_type in fields
        if data_type != "string"
    }
    report_columns[LOADED_AT] = F.col("landed_at")
    return validated_lines.filter(F.col("feed") == feed.name).select(
        *("file_path", "line_no", "feed"),
        F.expr("if(fault IS NULL, 'REPLAYED', 'QUARANTINED') AS status"),
        "fault.bad_column",
        *(
            F.when(F.col("fault").isNull(), value).alias(name)
            for name, value in report_columns.items()
        ),
    )
