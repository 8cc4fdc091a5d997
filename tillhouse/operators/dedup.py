"""Deduplication by key.

Uses an aggregate rather than a window: partial aggregation reduces each task's rows to one per key, so even a
heavily duplicated key is shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import filter_by_keys


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key, with any ``extra_aggs`` computed over all of the key's rows.

    Rows are compared by ``order_by`` and then by all remaining columns, with nulls lowest and strings by code point.
    The result is therefore deterministic regardless of input order.
    """
    return _select_row_per_key(F.max, df, keys, order_by, extra_aggs)


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the minimum row per key. See :func:`get_max_row_per_key` for the ordering."""
    return _select_row_per_key(F.min, df, keys, order_by, extra_aggs)


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that have more than one row."""
    return df.groupBy(*keys).count().filter("count > 1").drop("count")


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a duplicate non-null key. There are usually few, which keeps downstream steps cheap."""
    return filter_by_keys(df, find_duplicate_keys(df, key), key)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduped = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row"), *extra_aggs
    )
    extra_cols = deduped.columns[len(keys) + 1 :]
    return deduped.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *extra_cols
    )
