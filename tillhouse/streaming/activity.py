"""Streaming jobs for the user activity feed: deduplication and burst alerts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import LOADED_AT, USER_ACTIVITY
from tillhouse.functions.times import (
    to_event_time,
    from_event_time,
    to_microseconds,
    moment,
    time_bucket,
)
from tillhouse.operators.joins import filter_referenced_rows, union_all
from tillhouse.session import configured
from tillhouse.sources.run_table import RunTable
from tillhouse.streaming.runner import read_raw_stream, start_job
from tillhouse.warehouse import Warehouse

# RocksDB keeps streaming state off-heap, so a backlog cannot exhaust the executors' heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def get_deduplicated_activity_table(warehouse: Warehouse) -> RunTable:
    """Return the output table of :func:`start_activity_dedup`."""
    return warehouse.table("live/unique_activity", USER_ACTIVITY.schema)


def get_recent_activity_ids_table(warehouse: Warehouse) -> RunTable:
    """Return the state table of IDs recently seen by :func:`start_activity_dedup`."""
    return warehouse.state(
        "state/recent_activity_ids", f"activity_id string, {LOADED_AT} timestamp_ntz"
    )


def get_activity_bursts_table(warehouse: Warehouse) -> RunTable:
    """Return the output table of :func:`start_burst_alerts`."""
    schema = "customer_id string, window_start timestamp_ntz, window_end timestamp_ntz, activity_count bigint"
    return warehouse.table(
        "live/activity_bursts", schema, key=("customer_id", "window_start")
    )


def start_activity_dedup(
    warehouse: Warehouse,
    every: str | None = None,
    memory: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Deduplicate activities, dropping any whose ID was last loaded less than ``memory`` (the TTL) earlier.

    Every redelivery resets the TTL, and ties within a load are broken by the greatest attribute values. Spark's
    ``dropDuplicatesWithinWatermark`` does neither, so recently seen IDs are tracked in a state table.
    """
    output_table = get_deduplicated_activity_table(warehouse)
    state_table = get_recent_activity_ids_table(warehouse)

    def deduplicate_batch(batch_df: DataFrame, run: int) -> None:
        incoming_df = batch_df.filter(
            "activity_id IS NOT NULL AND activity_time IS NOT NULL"
        )
        state_df = state_table.read(run - 1)
        load_times_df = union_all(
            [
                incoming_df.select(LOADED_AT),
                state_df.select(F.col(LOADED_AT).alias("known")),
            ]
        )
        min_state_time, batch_start, batch_end = load_times_df.agg(
            F.min("known"), F.min(LOADED_AT), F.max(LOADED_AT)
        ).first()
        if batch_start is None:
            return
        # Only rows within one TTL of the batch start need a state lookup; only those within one of its end enter state.
        is_early = F.col(LOADED_AT) - moment(batch_start) < F.lit(memory)
        is_recent = moment(batch_end) - F.col(LOADED_AT) < F.lit(memory)
        deduped_df = _deduplicate_within_gap(
            incoming_df,
            filter_referenced_rows(
                state_df, incoming_df.filter(is_early), "activity_id"
            ),
            memory,
        )

        last_seen_df = (
            incoming_df.filter(is_recent)
            .groupBy("activity_id")
            .agg(F.max(LOADED_AT).alias(LOADED_AT))
        )
        # Evict expired IDs only once per TTL, so that small batches rarely rewrite the whole state.
        if min_state_time is not None and batch_end - min_state_time > 2 * memory:
            update_state = partial(
                state_table.replace,
                run,
                state_df.filter(is_recent).unionByName(last_seen_df),
            )
        else:
            update_state = partial(state_table.write, run, last_seen_df)
        run_concurrently(
            warehouse.spark,
            [partial(output_table.write, run, deduped_df), update_state],
        )

    stream_df = read_raw_stream(warehouse, USER_ACTIVITY)
    return start_job(
        warehouse,
        "activity_dedup",
        stream_df,
        deduplicate_batch,
        [output_table, state_table],
        every,
    )


def _deduplicate_within_gap(
    incoming_df: DataFrame, state_df: DataFrame, min_gap: timedelta
) -> DataFrame:
    """Return the incoming rows whose ID was not seen within the preceding ``min_gap``.

    Only an ID's first row in each time bucket of that width can qualify, so the rest are dropped before the shuffle.
    """
    combined_df = union_all(
        [
            incoming_df.withColumn("is_old", F.lit(False)),
            state_df.withColumn("is_old", F.lit(True)),
        ]
    )
    buckets_df = combined_df.groupBy(
        "activity_id", time_bucket(LOADED_AT, min_gap).alias("slot")
    ).agg(
        F.max(
            F.struct(
                -to_microseconds(LOADED_AT),
                "is_old",
                *USER_ACTIVITY.attributes,
                LOADED_AT,
            )
        ).alias("first"),
        F.max(LOADED_AT).alias("last_seen"),
    )
    gap = F.col(f"first.{LOADED_AT}") - F.lag("last_seen").over(
        Window.partitionBy("activity_id").orderBy("slot")
    )
    flagged_df = buckets_df.withColumn(
        "is_fresh",
        ~F.col("first.is_old") & F.coalesce(gap >= F.lit(min_gap), F.lit(True)),
    )
    return (
        flagged_df.filter("is_fresh")
        .select("activity_id", "first.*")
        .select(*incoming_df.columns)
    )


def start_burst_alerts(
    warehouse: Warehouse,
    every: str | None = None,
    min_activities: int = 10,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    max_drift: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Alert on customers with at least ``min_activities`` distinct activities in a sliding window.

    An alert is written as soon as the threshold is reached and updated as the count grows. Rows whose event time
    differs from their load time by more than ``max_drift`` are dropped as unreliable.
    """
    alerts_table = get_activity_bursts_table(warehouse)
    # One row may be ``max_drift`` early and the next ``max_drift`` late; the watermark must not drop the second.
    watermark_delay = 2 * max_drift + timedelta(seconds=1)
    counts_df = (
        read_raw_stream(warehouse, USER_ACTIVITY)
        .filter("activity_id IS NOT NULL AND customer_id IS NOT NULL")
        .filter(F.abs(F.col("activity_time") - F.col(LOADED_AT)) <= F.lit(max_drift))
        .select(
            "customer_id",
            "activity_id",
            to_event_time("activity_time").alias("event_time"),
        )
        .withWatermark(
            "event_time", f"{watermark_delay // timedelta(seconds=1)} seconds"
        )
        .select("customer_id", "activity_id", F.window("event_time", length, slide))
        # The activity ID spreads a hot customer key across state partitions; only partial counts are shuffled next.
        .dropDuplicates(["customer_id", "window", "activity_id"])
        .groupBy("customer_id", "window")
        .agg(F.count("*").alias("activity_count"))
    )
    bursts_df = counts_df.filter(F.col("activity_count") >= min_activities).withColumns(
        {
            "window_start": from_event_time("window.start"),
            "window_end": from_event_time("window.end"),
        }
    )

    def write_alerts(batch_df: DataFrame, run: int) -> None:
        if alerts_table.last_run() < run:
            alerts_table.write(run, batch_df)
        else:
            # Spark only commits state for a consumed batch, so consume it even though the output is already written.
            batch_df.write.format("noop").mode("append").save()

    with configured(warehouse.spark, _ROCKSDB_STATE_SETTINGS):
        return start_job(
            warehouse,
            "activity_bursts",
            bursts_df,
            write_alerts,
            [alerts_table],
            every,
            output_mode="update",
        )
