"""Insert and upsert merge logic. Each function returns only the changed rows, to be written as one run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_batch_to_table

_KEY_BUCKETS = 8192


def get_rows_to_insert(
    target: DataFrame, source: DataFrame, key: str, is_bulk: bool = False
) -> DataFrame:
    """Return the source rows whose key is not in the target (insert-only merge). Null keys never match.

    Set ``is_bulk`` if the source has too many keys to broadcast; prefiltering would only compute the source twice.
    """
    if is_bulk:
        return source.join(target.select(key).hint("merge"), key, "left_anti")
    return join_batch_to_table(source, target.select(key), key, "left_anti")


def get_rows_to_upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    surrogate_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return all source rows for an upsert. Matched rows retain the target's surrogate key and ``keep`` columns."""
    existing = target.select(
        key, surrogate_col, F.struct(surrogate_col, *keep).alias("_stored")
    )
    retained_cols = {name: F.coalesce(f"_stored.{name}", name) for name in keep}
    merged = (
        join_batch_to_table(source, existing, key, "left")
        .withColumns(retained_cols)
        .drop("_stored")
    )
    return with_surrogate_keys(merged, surrogate_col, [key], target)


def with_surrogate_keys(
    df: DataFrame,
    surrogate_col: str,
    natural_key: Sequence[str],
    target: DataFrame | None = None,
) -> DataFrame:
    """Assign a positive surrogate key, greater than all keys in ``target``, to each row that lacks one.

    Rows are hashed into buckets by their unique ``natural_key``; bucket ``i`` assigns ``i``, ``i + _KEY_BUCKETS``, ...
    This avoids a global sort, leaves few gaps, and is deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(_KEY_BUCKETS))
    existing_key = (
        F.col(surrogate_col)
        if surrogate_col in df.columns
        else F.lit(None).cast("bigint")
    )
    preceding_window = (
        Window.partitionBy(bucket)
        .orderBy(*natural_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_key = (
        F.count_if(existing_key.isNull()).over(preceding_window) * _KEY_BUCKETS
        + bucket
        + 1
    )
    if target is not None:
        new_key += target.agg(F.coalesce(F.max(surrogate_col), F.lit(0))).scalar()
    return df.withColumn(surrogate_col, F.coalesce(existing_key, new_key))
