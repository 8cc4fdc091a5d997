"""Exact global ranks and running totals, without moving the table into a single partition.

Rows are range-partitioned and materialized, which fixes the sampled partition boundaries. Each partition then only
needs the totals of the preceding ones. ``order_by`` must uniquely order the rows; this also spreads a frequent value
across partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

SortOrder = Sequence[Column | str]
Total = int | Decimal

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
# Histogram buckets are about 0.4% wide, so the full 64-bit range needs fewer than 25,000 of them.
_BUCKETS_PER_LOG_UNIT = 256
# Inputs of up to this many rows use a plain top-n instead of range partitioning.
_SMALL_INPUT_ROWS = 20_000


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a global 1-based row number in the given order, and the total row count."""
    partitioned = _range_partition(df, order_by)
    (offset,), (row_count,) = _compute_partition_offsets(partitioned, [F.count("*")])
    return (
        partitioned.select(
            *df.columns, (offset + F.col("_position") + 1).alias(output_col)
        ),
        row_count,
    )


def with_running_totals(
    df: DataFrame, order_by: SortOrder, sum_cols: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Total]]:
    """Return ``df`` with an inclusive running total for each ``name: column`` in ``sum_cols``, and the grand totals."""
    partitioned = _range_partition(df, order_by)
    offsets, totals = _compute_partition_offsets(
        partitioned, [F.sum(column) for column in sum_cols.values()]
    )
    window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: offset + F.sum(column).over(window)
        for (name, column), offset in zip(sum_cols.items(), offsets)
    }
    return partitioned.withColumns(running_totals).drop("_range", "_position"), dict(
        zip(sum_cols, totals)
    )


def ntile_from_row_number(row_number: Column, row_count: int, num_tiles: int) -> Column:
    """Compute ``ntile`` from a row number: consecutive groups of nearly equal size, with the larger ones first."""
    tile_size, num_large_tiles = divmod(row_count, num_tiles)
    row_index = row_number - 1
    large_tile_index = F.call_function("div", row_index, F.lit(tile_size + 1))
    small_tile_index = F.call_function(
        "div", row_index - num_large_tiles, F.lit(max(tile_size, 1))
    )
    return (
        F.when(large_tile_index < num_large_tiles, large_tile_index).otherwise(
            small_tile_index
        )
        + 1
    ).cast("int")


def build_top_ntile_filter(
    df: DataFrame,
    num_tiles: int,
    value_col: str,
    tiebreakers: Sequence[str],
    small_input_rows: int = _SMALL_INPUT_ROWS,
) -> tuple[Column, Total | None]:
    """Return an exact predicate for the first tile of ``ntile(num_tiles)``, and the tile's minimum value, if any.

    Rows are ordered by descending ``value_col``, which must be numeric and non-null, then by ``tiebreakers``. A
    histogram locates the bucket containing the tile boundary, and only that bucket is ranked to find the cutoff row.
    """
    bucket_id = F.signum(value_col) * F.floor(
        F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    histogram = (
        df.groupBy(bucket_id)
        .agg(F.count("*").alias("size"), F.min(value_col), F.max(value_col))
        .collect()
    )
    cutoff_rank = -(-sum(bucket.size for bucket in histogram) // num_tiles)
    for _, size, low, high in sorted(histogram, reverse=True):
        if cutoff_rank <= size:
            bucket = df.filter(F.col(value_col).between(low, high)).select(
                (-F.col(value_col)).alias(value_col), *tiebreakers
            )
            cutoff_row = _get_nth_row(
                bucket, cutoff_rank, is_small=size <= small_input_rows
            )
            bound = (
                F.lit(cutoff_row[field.name]).cast(field.dataType).alias(field.name)
                for field in bucket.schema
            )
            return (
                F.struct((-F.col(value_col)).alias(value_col), *tiebreakers)
                <= F.struct(*bound),
                -cutoff_row[value_col],
            )
        cutoff_rank -= size
    return F.lit(False), None


def top_with_ties(
    df: DataFrame, k: int, value_col: str, group_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Return each group's rows whose ``rank`` by descending ``value_col`` is at most ``k``. Null is a valid group key.

    Ranks are computed from the counts of distinct values, and each task emits only the top ``k`` values per group.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    value_counts = df.groupBy(*group_cols, value_col).count()
    top_values = value_counts.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )
    rank = (F.sum("count").over(window) - F.col("count") + 1).alias(rank_col)
    group_key = F.struct(*group_cols).alias("_group")
    ranks = top_values.select(group_key, value_col, rank).filter(F.col(rank_col) <= k)
    return skew_join(df.select("*", group_key), ranks, [value_col, "_group"]).select(
        *df.columns, F.col(rank_col).cast("int")
    )


def overall_top_with_ties(
    df: DataFrame, k: int, value_col: str, taken: Column | None = None
) -> DataFrame:
    """Return the top ``k`` rows by non-null ``value_col``, including ties. ``taken``, if set, is subtracted from ``k``."""
    top_values = (
        df.select(value_col)
        .dropna()
        .orderBy(F.desc(value_col))
        .limit(k)
        .agg(F.sort_array(F.collect_list(value_col), asc=False))
    )
    limit = F.lit(k) if taken is None else F.greatest(k - taken, F.lit(0)).cast("int")
    return df.filter(
        F.col(value_col) >= F.array_min(F.slice(top_values.scalar(), 1, limit))
    )


def _get_nth_row(df: DataFrame, n: int, is_small: bool) -> Row:
    """Return the ``n``-th row (1-based) when ordered by all columns."""
    if is_small:
        return df.orderBy(*df.columns).offset(n - 1).first()
    numbered, _ = with_row_number(materialize(df), df.columns, "_place")
    return numbered.filter(F.col("_place") == n).first()


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    position = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return materialize(
        df.sort(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_position": position}
        )
    )


def _compute_partition_offsets(
    partitioned: DataFrame, aggregates: Sequence[Column]
) -> tuple[list[Column], list[Total]]:
    """Return each aggregate's offset (its sum over the preceding partitions) and grand total."""
    partition_totals = partitioned.groupBy("_range").agg(*aggregates)
    # Safe to collect: one row per shuffle partition, regardless of table size.
    totals_by_id = {row[0]: row[1:] for row in partition_totals.collect()}
    zeros = (0,) * len(aggregates)
    ordered_totals = [
        totals_by_id.get(partition_id, zeros)
        for partition_id in range(max(totals_by_id, default=0) + 1)
    ]
    offsets, totals = [], []
    for field, sums in zip(partition_totals.schema.fields[1:], zip(*ordered_totals)):
        *prefix_sums, total = accumulate(sums, initial=0)
        lookup = F.expr(f"array({', '.join(map(str, prefix_sums))})").cast(
            ArrayType(field.dataType)
        )
        offsets.append(lookup[F.col("_range")])
        totals.append(total)
    return offsets, totals
