"""Replay recorded loads through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import LOADED_AT, Feed
from tillhouse.functions.times import moment
from tillhouse.operators.joins import union_all
from tillhouse.sources.run_table import NO_RUN, RunTable
from tillhouse.warehouse import Warehouse

DEFAULT_DELIVERIES = 3


def build_time_slice_filters(
    dfs: Sequence[DataFrame],
    column: str,
    num_slices: int,
    after: datetime | None = None,
) -> list[Column]:
    """Build filters that split the time range of ``dfs`` into ``num_slices`` equal slices, oldest first.

    Leading slices are merged as needed so that the first slice extends past ``after``.
    """
    min_ts, max_ts = (
        union_all(df.select(column) for df in dfs)
        .agg(F.min(column), F.max(column))
        .first()
    )
    boundaries = (
        []
        if min_ts == max_ts
        else [min_ts + (max_ts - min_ts) * i / num_slices for i in range(1, num_slices)]
    )
    return build_period_filters(
        column,
        [boundary for boundary in boundaries if after is None or boundary > after],
    )


def build_period_filters(column: str, boundaries: Sequence[datetime]) -> list[Column]:
    """Build filters for the ``[start, end)`` intervals before, between and after the ascending ``boundaries``."""
    starts = [
        F.lit(True),
        *(F.col(column) >= moment(boundary) for boundary in boundaries),
    ]
    ends = [*(F.col(column) < moment(boundary) for boundary in boundaries), F.lit(True)]
    return [start & end for start, end in zip(starts, ends)]


def replay(
    warehouse: Warehouse,
    raw_dfs: Mapping[Feed, DataFrame],
    start_query: Callable[[Warehouse], StreamingQuery],
    num_batches: int = DEFAULT_DELIVERIES,
) -> None:
    """Append ``raw_dfs`` to the raw tables in load order, running the job to completion after each batch.

    A load is never split across batches. The job stops between batches and resumes from its checkpoint. Each feed
    resumes after its last stored load, so a later call may include more loads or use a different ``num_batches``.
    """
    last_load_times = {
        feed: _get_last_load_time(warehouse.raw(feed), df)
        for feed, df in raw_dfs.items()
    }
    pending_dfs = {
        feed: (
            df.filter(F.col(LOADED_AT) > moment(last_load_times[feed]))
            if last_load_times[feed]
            else df
        )
        for feed, df in raw_dfs.items()
    }
    # An interruption can leave one feed ahead. The others must catch up before the job reads any of them.
    max_load_time = max(filter(None, last_load_times.values()), default=None)
    if max_load_time and all(df.isEmpty() for df in pending_dfs.values()):
        start_query(warehouse).awaitTermination()
        return

    def append_batch(feed: Feed, slice_filter: Column) -> None:
        table = warehouse.raw(feed)
        table.write(table.next_run(), pending_dfs[feed].filter(slice_filter))

    for slice_filter in build_time_slice_filters(
        list(raw_dfs.values()), LOADED_AT, num_batches, max_load_time
    ):
        run_concurrently(
            warehouse.spark,
            (partial(append_batch, feed, slice_filter) for feed in raw_dfs),
        )
        start_query(warehouse).awaitTermination()


def _get_last_load_time(table: RunTable, source_df: DataFrame) -> datetime | None:
    if table.last_run() == NO_RUN:
        return None
    last_load_time, row_count = table.read().agg(F.max(LOADED_AT), F.count("*")).first()
    if (
        last_load_time
        and source_df.filter(F.col(LOADED_AT) <= moment(last_load_time)).count()
        != row_count
    ):
        raise ValueError(
            f"the loads up to {last_load_time} differ from those that were replayed into {table.path}"
        )
    return last_load_time
