"""Validated layer: deduplicates and validates raw rows, keeping one row per id.

Deduplication runs before validation, so a newer invalid row supersedes an older valid one. Validated tables are
insert-only: once an id is stored, later rows with that id are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import LOADED_AT, ORDER_ITEMS, USER_ACTIVITY, Feed
from tillhouse.functions.text import repair_id
from tillhouse.operators.dedup import get_max_row_per_key, get_min_row_per_key
from tillhouse.operators.joins import has_hot_key, union_all
from tillhouse.operators.merge import get_rows_to_insert
from tillhouse.options import Options
from tillhouse.sources.run_table import RUN
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse

_COUNT_COLUMNS = (
    "rows_read",
    "rows_chosen",
    "rows_valid",
    "rows_inserted",
    "table_rows",
)
# Roughly the number of keys that fit within Spark's default broadcast threshold.
_BULK_ROWS = 400_000


@dataclass(frozen=True)
class FeedBatch:
    """One feed's ``raw`` rows for a run, and the ``latest`` row per id with its ``deliveries`` count.

    Rows with a null id form an extra group in ``latest``, so they are counted in the same pass.
    """

    feed: Feed
    raw: DataFrame
    latest: DataFrame
    used_fallback: bool


def with_repaired_ids(raw: DataFrame, feed: Feed) -> DataFrame:
    """Normalize the primary and foreign keys of raw rows, so that '7.0' and '7' are the same id."""
    id_columns = [feed.key, *(relation.column for relation in feed.relations)]
    return raw.withColumns({name: repair_id(name) for name in id_columns})


def prepare_raw_rows(raw: DataFrame, feed: Feed, options: Options) -> DataFrame:
    """Prepare stored raw rows for validation: drop extra metadata columns and repair ids if enabled."""
    df = raw.select(*feed.columns, LOADED_AT)
    return with_repaired_ids(df, feed) if options.repair_ids else df


def get_latest_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest row per non-null id, valid or not. Ties within a load go to the greatest row."""
    return get_max_row_per_key(raw.filter(feed.has_id), [feed.key], [LOADED_AT])


def get_valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate to the latest row per id, then keep the rows that pass the feed's validation rule."""
    return get_latest_rows(raw, feed).filter(feed.rule.passes)


def deduplicate_per_load(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the greatest row per non-null id and load, valid or not."""
    return get_max_row_per_key(raw.filter(feed.has_id), [feed.key, LOADED_AT], [])


def get_valid_rows_per_load(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the result of :func:`get_valid_rows` for each load separately, regardless of how loads are batched."""
    return deduplicate_per_load(raw, feed).filter(feed.rule.passes)


def get_first_valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the first valid row per id, as an insert-only table would store it when written one load at a time."""
    return get_min_row_per_key(
        get_valid_rows_per_load(raw, feed), [feed.key], [LOADED_AT]
    )


def insert_unseen(
    warehouse: Warehouse, feed: Feed, run: int, valid: DataFrame, is_bulk: bool = False
) -> None:
    """Insert rows with new ids into the feed's validated table. ``valid`` must have one row per id."""
    table = warehouse.validated(feed)
    table.write(run, get_rows_to_insert(table.read(), valid, feed.key, is_bulk))


def insert_first_valid(
    warehouse: Warehouse, feed: Feed, run: int, raw: DataFrame
) -> None:
    """Apply :func:`get_first_valid_rows` to stored ``raw`` rows and merge the result into the feed's validated table.

    Deduplication within loads, deduplication across loads and the merge share a single shuffle by id. If there is a
    hot key, duplicates are reduced first instead, which costs one shuffle per deduplication step.
    """
    df = (
        raw
        if has_hot_key(raw, feed.key)
        else raw.filter(feed.has_id).repartition(feed.key)
    )
    insert_unseen(
        warehouse,
        feed,
        run,
        get_first_valid_rows(df, feed),
        is_bulk=raw.count() > _BULK_ROWS,
    )


def insert_all_unseen(
    warehouse: Warehouse, run: int, valid: Mapping[Feed, DataFrame]
) -> None:
    """Run :func:`insert_unseen` for several feeds concurrently."""
    run_concurrently(
        warehouse.spark,
        (
            partial(insert_unseen, warehouse, feed, run, df)
            for feed, df in valid.items()
        ),
    )


def validate_new_rows(
    warehouse: Warehouse,
    run: int,
    raw: Mapping[Feed, DataFrame],
    finished: int,
    by_load: bool = False,
) -> list[FeedBatch]:
    """Validate the rows each feed has delivered since its last validation, and record the row counts.

    Raw rows carry the ``run_no`` that ingested them; rows after ``run`` are deferred. Only runs up to ``finished``
    advance the high-water mark, so rows from an interrupted run are reprocessed. With ``by_load``, rows are
    deduplicated per load rather than per run, and each id keeps its first valid row.
    """

    def validate_feed(feed: Feed) -> FeedBatch:
        ingested_df = raw[feed].filter(F.col(RUN) <= run)
        new_df = ingested_df.filter(
            F.col(RUN) > warehouse.validated(feed).last_run(through=finished)
        )
        use_fallback = warehouse.options.reread_idle_feeds and new_df.isEmpty()
        input_df = prepare_raw_rows(
            ingested_df if use_fallback else new_df, feed, warehouse.options
        )
        delivery_count = F.count("*").alias("deliveries")
        if by_load:
            latest_df = materialize(
                _flag_first_valid_rows(input_df, feed, delivery_count)
            )
        else:
            latest_df = materialize(
                get_max_row_per_key(input_df, [feed.key], [LOADED_AT], delivery_count)
            )
        valid_df = latest_df.filter(
            _is_eligible(feed, warehouse.options) & feed.rule.passes
        )
        insert_unseen(
            warehouse,
            feed,
            run,
            _select_first_valid_rows(valid_df, feed) if by_load else valid_df,
        )
        return FeedBatch(feed, input_df, latest_df, use_fallback)

    batches = run_concurrently(
        warehouse.spark, (partial(validate_feed, feed) for feed in raw)
    )
    warehouse.validation_history.write(
        run, _compute_run_counts(warehouse, run, batches)
    )
    return batches


def _flag_first_valid_rows(raw: DataFrame, feed: Feed, *aggs: Column) -> DataFrame:
    """Keep the greatest row per id and load, and flag each id's first valid row with ``is_first``.

    Both steps share a single shuffle by id. The flag is null where that shuffle would create a skewed partition: for
    rows with a null id, and for all rows if there is a hot key.
    """
    dedup_keys = [feed.key, LOADED_AT]
    if has_hot_key(raw, feed.key):
        return get_max_row_per_key(raw, dedup_keys, [], *aggs).withColumn(
            "is_first", F.lit(None).cast("boolean")
        )
    deduped_df = get_max_row_per_key(
        raw.filter(feed.has_id).repartition(feed.key), dedup_keys, [], *aggs
    )
    window = (
        Window.partitionBy(feed.key)
        .orderBy(LOADED_AT)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged_df = deduped_df.withColumn(
        "is_first", feed.rule.passes & (F.count_if(feed.rule.passes).over(window) == 1)
    )
    return union_all(
        [
            flagged_df,
            get_max_row_per_key(raw.filter(~feed.has_id), dedup_keys, [], *aggs),
        ]
    )


def _select_first_valid_rows(valid_df: DataFrame, feed: Feed) -> DataFrame:
    unflagged_df = valid_df.filter("is_first IS NULL")
    return valid_df.filter("is_first").unionByName(
        get_min_row_per_key(unflagged_df, [feed.key], [LOADED_AT])
    )


def _is_eligible(feed: Feed, options: Options) -> Column:
    return (
        F.lit(True)
        if options.keep_null_ids and feed in (ORDER_ITEMS, USER_ACTIVITY)
        else feed.has_id
    )


def _compute_run_counts(
    warehouse: Warehouse, run: int, batches: Sequence[FeedBatch]
) -> DataFrame:
    """Compute a run's row counts. Table sizes build on the last recorded totals to avoid recounting stored rows."""
    history = warehouse.validation_history
    previous_run = history.last_run(through=run - 1)

    def build_count_rows(batch: FeedBatch) -> DataFrame:
        feed = batch.feed
        is_eligible = _is_eligible(feed, warehouse.options)
        read_df = batch.latest.select(
            F.col("deliveries").alias("rows_read"),
            is_eligible.cast("int").alias("rows_chosen"),
            (is_eligible & feed.rule.passes).cast("int").alias("rows_valid"),
        )
        added_df = warehouse.validated(feed).written(previous_run, run)
        inserted_df = added_df.selectExpr(
            f"int({RUN} = {run}) AS rows_inserted", "1 AS table_rows"
        )
        previous_df = history.written(previous_run - 1, previous_run).filter(
            F.col("source_table") == feed.raw_table
        )
        placeholder_df = warehouse.spark.sql("SELECT 0 AS rows_read")
        labels = {
            "source_table": F.lit(feed.raw_table),
            "used_fallback": F.lit(batch.used_fallback),
        }
        return union_all(
            [read_df, inserted_df, previous_df.select("table_rows"), placeholder_df]
        ).withColumns(labels)

    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return (
        union_all(map(build_count_rows, batches))
        .groupBy("source_table", "used_fallback")
        .agg(*sums)
        .fillna(0)
    )
