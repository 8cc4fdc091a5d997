"""Join helpers that handle data skew."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BROADCAST_BYTES = 8 << 20

# A key is hot if it would fill one of 10,000 shuffle partitions by itself and meets the minimum row count.
_HOT_KEY_FRACTION = 1e-4
_HOT_KEY_MIN_ROWS = 2000
_SAMPLE_FRACTION = 0.01

_SMALL_BATCH_ROWS = 200
# Longer IN lists are pushed down to Parquet's page index only as a min/max range.
_KEYS_PER_LIST = 10


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both inputs come straight from a shuffle and no downstream operator
    relies on the join's partitioning. A plain join with a deduplicated or aggregated table, or one followed by
    a grouping on the same key, breaks these conditions, and the hot key silently ends up in one task. Adding
    a derived join key gives the join its own partitioning, which adjacent operators cannot reuse. The derived
    column is nearly constant, so it compresses well and adds almost no shuffle overhead.

    The skewed side must be on the left, unless the join is inner. A side that proves small is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    tag = F.expr(f"hash({', '.join(join_keys)}) = 0")
    return (
        left.withColumn("_tag", tag)
        .join(right.withColumn("_tag", tag), [*join_keys, "_tag"], how)
        .drop("_tag")
    )


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether any non-null value of ``key`` has too many rows for a single task.

    This is estimated from a sample of the key column. Use it only to choose between plans with the same result.
    """
    counts = (
        df.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    max_count, sample_size = counts.agg(F.max("count"), F.sum("count")).first()
    return max_count is not None and max_count >= max(
        _HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION, sample_size * _HOT_KEY_FRACTION
    )


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, is_skewed: bool
) -> DataFrame:
    """Left join ``parents``, which has one row per key, to ``children``.

    Spark cannot split one parent's children across tasks in an outer join. If ``is_skewed``, the result is the
    union of an inner join, which it can split, and the unmatched parents. That takes a second pass.
    """
    if not is_skewed:
        return parents.join(children, key, "left")
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return union_all([skew_join(parents, children, key), unmatched_parents])


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of a possibly skewed ``df`` whose key occurs in ``keys_df``, which has one row per key."""
    return skew_join(df, keys_df.select(key), key, "left_semi")


def filter_referenced_rows(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``table`` that are referenced by ``batch``. Assumes ``table`` has no hot keys.

    Spark cannot broadcast the left side of a left or anti join, and would shuffle a whole stored table to join a
    small batch with it. It can broadcast the batch's keys to filter the table first.
    """
    return table.join(batch.select(key).distinct(), key, "left_semi")


def prune_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the keys in ``batch`` if the batch is small; otherwise return it unchanged.

    Join keys are not pushed down to a Parquet scan, but literals are, so a table sorted by key reads few pages.
    """
    key_rows = batch.select(key).dropna().head(_SMALL_BATCH_ROWS + 1)
    if len(key_rows) > _SMALL_BATCH_ROWS:
        return table
    keys = sorted({row[0] for row in key_rows})
    predicates = (
        F.col(key).isin(keys[i : i + _KEYS_PER_LIST])
        for i in range(0, len(keys), _KEYS_PER_LIST)
    )
    return table.filter(reduce(operator.or_, predicates, F.lit(False)))


def join_batch_to_table(
    batch: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Left or anti join a batch to a much larger table. Both must have one row per key."""
    return batch.join(filter_referenced_rows(table, batch, key), key, how)


def cross_join_choices(
    df: DataFrame, choices: DataFrame, broadcast_bytes: int = _BROADCAST_BYTES
) -> DataFrame:
    """Cross join ``df`` with a usually small set of ``choices``, such as the best sellers.

    Ties can make ``choices`` arbitrarily large, so its size is measured first. It is broadcast if it is small;
    otherwise both sides are shuffled on a salt with as many values as there are choices. Setting ``broadcast_bytes``
    to 0 keeps the join lazy and leaves the join strategy to AQE.
    """
    if broadcast_bytes:
        row_bytes = F.octet_length(F.to_json(F.struct(*choices.columns)))
        row_count, total_bytes = choices.agg(
            F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))
        ).first()
        num_salts = F.lit(max(row_count, 1))
        is_small = total_bytes <= broadcast_bytes
    else:
        num_salts = F.greatest(choices.agg(F.count("*")).scalar(), F.lit(1))
        is_small = False
    salted = choices.withColumn("_slot", F.pmod(F.hash(*choices.columns), num_salts))
    replicated = df.withColumn("_slot", num_salts).withColumn(
        "_slot", F.explode(F.sequence(F.lit(0), F.col("_slot") - 1))
    )
    return replicated.join(F.broadcast(salted) if is_small else salted, "_slot").drop(
        "_slot"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
