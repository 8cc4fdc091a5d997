"""Exactly-once ingestion of CSV files from the landing directory into the raw layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import FEEDS, Feed
from tillhouse.layers.ingest import validate_lines, load_lines
from tillhouse.layers.quarantine import finish_replay
from tillhouse.sources.landing import (
    COMPRESSED_SUFFIXES,
    CSV_SUFFIXES,
    FILES_PER_BATCH,
    stream_lines,
    with_line_numbers,
    with_read_order,
)
from tillhouse.sources.records import assemble_multiline_records
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.runner import start_job
from tillhouse.warehouse import Warehouse


def start_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
    manifest: DataFrame | None = None,
    after_load: Callable[[], None] | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    audit: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Ingest new files from ``landing_dir``; the checkpoint tracks the files this warehouse has already loaded.

    Successive calls for different ``feeds`` may come in any order. ``audit`` receives each run's validation results.
    """

    def ingest_batch(lines_df: DataFrame, run: int) -> None:
        lines_df = with_read_order(lines_df)
        if warehouse.options.quoted_line_breaks:
            records_df = assemble_multiline_records(
                with_line_numbers(materialize(lines_df), manifest)
            )
            validated_df = materialize(
                validate_lines(records_df), partition_by=["feed"]
            )
        else:
            records_df = lines_df.drop("ends_in_cr").withColumn("line_count", F.lit(1))
            validated_df = with_line_numbers(
                materialize(validate_lines(records_df), partition_by=["feed"]), manifest
            )
        load_lines(warehouse, run, validated_df)
        if audit:
            audit(validated_df, run)
        if after_load:
            after_load()

    finish_replay(warehouse)
    # Downstream layers reuse the run numbers assigned at ingestion.
    downstream_tables = [*map(warehouse.validated, FEEDS), warehouse.dq_exception_log]
    output_tables = [
        *map(warehouse.raw, FEEDS),
        warehouse.quarantine,
        warehouse.load_history,
        *downstream_tables,
    ]
    suffixes = (
        CSV_SUFFIXES + COMPRESSED_SUFFIXES
        if warehouse.options.load_compressed
        else CSV_SUFFIXES
    )
    stream_df = stream_lines(
        warehouse.spark, landing_dir, feeds, suffixes, files_per_batch
    )
    return start_job(
        warehouse,
        "ingest",
        stream_df,
        ingest_batch,
        output_tables,
        every,
        repairs=warehouse.replayed_lines,
    )
