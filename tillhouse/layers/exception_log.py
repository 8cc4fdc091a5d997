"""The data-quality exception log: one row per failed check, including the full source record."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.feeds import LOADED_AT, Feed
from tillhouse.functions.times import moment
from tillhouse.layers.validation import deduplicate_per_load
from tillhouse.operators.joins import (
    join_batch_to_table,
    filter_by_keys,
    skew_join,
    union_all,
)
from tillhouse.sources.run_table import RUN
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse


def build_exception_records(
    feed: Feed,
    raw: DataFrame,
    chosen: DataFrame,
    parents: Mapping[Feed, DataFrame],
    run_time: datetime,
    as_loaded: bool = False,
    screened: bool = False,
) -> DataFrame:
    """Build exception records for ``raw`` rows without an id and for deduplicated (``chosen``) rows that fail a check.

    Foreign keys are checked against the validated ``parents``, and only for otherwise valid rows. An orphan row stays
    valid, because its parent may arrive late. With ``as_loaded``, a parent must be loaded no later than its child.

    With ``screened``, the distinct foreign keys are looked up first, and rows are joined only to potential orphan keys,
    which are usually few enough to broadcast. This scans ``chosen`` several times, so use it for materialized rows.
    """
    rule = feed.rule
    chosen = chosen.filter(feed.has_id)
    checks = [
        (
            ~feed.has_id,
            _error_struct("NULL_CHECK", feed.key, f"expected {feed.key} IS NOT NULL"),
        ),
        (
            ~rule.passes,
            _error_struct(
                rule.error_type, rule.column, f"expected {rule.column} {rule.condition}"
            ),
        ),
    ]
    joined = chosen
    for relation in feed.relations:
        column = relation.column
        parent_loaded_col = f"found_{relation.column}"
        suspect_col = f"doubted_{relation.column}"
        lookup = parents[relation.parent].select(
            column, F.col(LOADED_AT).alias(parent_loaded_col)
        )
        has_parent = (
            (F.col(parent_loaded_col) <= F.col(LOADED_AT)).eqNullSafe(True)
            if as_loaded
            else F.col(parent_loaded_col).isNotNull()
        )
        if screened:
            suspect_keys = join_batch_to_table(
                _get_earliest_references(chosen, column), lookup, column, "left"
            ).filter(~has_parent)
            lookup = materialize(
                suspect_keys.select(column, parent_loaded_col)
            ).withColumn(suspect_col, F.lit(True))
            has_parent |= F.col(suspect_col).isNull()
        joined = skew_join(joined, lookup, column, "left")
        is_orphan = feed.has_id & rule.passes & F.col(column).isNotNull() & ~has_parent
        checks.append(
            (
                is_orphan,
                _error_struct(
                    "REFERENCE",
                    column,
                    f"{column} is not in validated {relation.parent.name}",
                ),
            )
        )

    candidates = union_all([joined, raw.filter(~feed.has_id)])
    errors = [F.when(is_failure, error) for is_failure, error in checks]
    failures = candidates.filter(F.coalesce(*errors).isNotNull()).select(
        F.lit(feed.raw_table).alias("source_table"),
        F.col(feed.key).alias("business_key"),
        F.inline(F.array_compact(F.array(*errors))),
        F.to_variant_object(F.struct(*feed.columns, LOADED_AT)).alias("error_record"),
        F.col(LOADED_AT).alias("loaded_at"),
    )
    return failures.withColumns(
        {"error_id": F.expr("uuid()"), "error_timestamp": moment(run_time)}
    )


def log_failures_by_load(
    warehouse: Warehouse,
    run: int,
    raw: Mapping[Feed, DataFrame],
    run_time: datetime,
    chosen: Mapping[Feed, DataFrame] | None = None,
) -> None:
    """Log validation failures per load, regardless of how loads are grouped into runs.

    The run's valid rows must already be stored. Each load's deduplicated rows are checked, but foreign keys are checked
    only for inserted rows. Callers that have materialized the deduplicated rows can pass them as ``chosen``.
    """

    def build_feed_exceptions(feed: Feed) -> DataFrame:
        inserted = warehouse.validated(feed).written(run - 1, run).drop(RUN)
        candidates = chosen[feed] if chosen else _rejected_rows(raw[feed], feed)
        rejected = candidates.filter(~feed.rule.passes).select(*inserted.columns)
        parents = {
            relation.parent: warehouse.validated(relation.parent).read(run)
            for relation in feed.relations
        }
        rows = inserted.unionByName(rejected)
        return build_exception_records(
            feed, raw[feed], rows, parents, run_time, as_loaded=True, screened=True
        )

    log = warehouse.dq_exception_log
    if not log.holds(run):
        log.write(
            run,
            union_all(
                run_concurrently(
                    warehouse.spark,
                    (partial(build_feed_exceptions, feed) for feed in raw),
                )
            ),
        )


def _rejected_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return rows that fail validation after per-load deduplication. Only ids with a failing row need deduplicating."""
    failing_keys = materialize(
        raw.filter(feed.has_id & ~feed.rule.passes).select(feed.key).distinct()
    )
    return materialize(
        deduplicate_per_load(filter_by_keys(raw, failing_keys, feed.key), feed).filter(
            ~feed.rule.passes
        )
    )


def _get_earliest_references(df: DataFrame, column: str) -> DataFrame:
    """Return the earliest load time per foreign key value, or null if any of its rows has a null load time."""
    earliest = F.when(F.count(LOADED_AT) == F.count("*"), F.min(LOADED_AT))
    return df.dropna(subset=column).groupBy(column).agg(earliest.alias(LOADED_AT))


def _error_struct(error_type: str, column: str, message: str) -> Column:
    fields = {
        "error_type": error_type,
        "error_column": column,
        "error_message": message,
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
