"""Start streaming jobs that write each micro-batch to the target tables as a numbered run."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import LOADED_AT, Feed
from tillhouse.layers.validation import prepare_raw_rows
from tillhouse.operators.joins import union_all
from tillhouse.sources.folders import Folder
from tillhouse.sources.run_table import RunTable
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.warehouse import Warehouse

# Run 0 is reserved for historical data loaded before the first batch.
BACKFILL_RUN = 0


def read_raw_stream(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's raw table as a stream of appended rows."""
    return prepare_raw_rows(warehouse.raw(feed).stream(), feed, warehouse.options)


def union_raw_streams(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Union several raw tables into one stream so that they share micro-batches and a checkpoint."""
    return union_all(
        read_raw_stream(warehouse, feed).withColumn("feed", F.lit(feed.name))
        for feed in feeds
    )


def split_by_feed(batch_df: DataFrame, feeds: Sequence[Feed]) -> dict[Feed, DataFrame]:
    """Split a micro-batch from :func:`union_raw_streams` into one DataFrame per feed.

    Filters cannot be pushed down into a micro-batch. Each task reads one feed, so once the batch is materialized,
    Parquet statistics let readers skip other feeds' files. Partitioning by feed would make Spark sort the whole batch.
    """
    materialized_df = materialize(batch_df, compression="zstd")
    return {
        feed: materialized_df.filter(F.col("feed") == feed.name).select(
            *feed.columns, LOADED_AT
        )
        for feed in feeds
    }


def start_job(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    target_tables: Sequence[RunTable],
    trigger_interval: str | None,
    output_mode: str = "append",
    repairs: RunTable | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``apply_batch(batch_df, run)`` for each micro-batch.

    With a ``trigger_interval`` (such as ``"1 minute"``) the job keeps running; otherwise it processes the available
    data and stops. On restart, Spark retries the unfinished batch with the same rows and run number, and writes to
    ``target_tables`` are idempotent per run. Run numbers in ``repairs`` are skipped because they belong to manual
    repairs made to the same tables while the job was stopped.
    """
    checkpoint_dir = warehouse.checkpoint_dir(job_name)
    if not Folder(warehouse.spark, checkpoint_dir).exists():
        # A new stream restarts at run 1, so its batches would be mistaken for runs that are already committed.
        for table in target_tables:
            if table.last_run() > BACKFILL_RUN:
                raise ValueError(
                    f"{table.path} was written by another job, or {checkpoint_dir} was lost"
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = BACKFILL_RUN + 1 + batch_id
        for repair_run in repairs.runs() if repairs else ():
            run += repair_run <= run
        with scratch_scope():
            apply_batch(batch_df, run)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
