"""Join narrow lookup tables to wide document rows while shuffling as little text as possible.

A lookup table is broadcast if its measured size is small. A larger one uses a shuffle join, with a Bloom filter on
its keys letting documents that cannot match bypass the shuffle. All documents are shuffled only when the table has
too many keys for the filter's size limit. Every strategy produces the same result.
"""

from __future__ import annotations

import operator
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
FILTER_BYTES = 64 << 20

# Size of the bitmaps built by Spark's bitmap_construct_agg. All bits for a given key fall in the same bitmap.
_BLOCK_BITS = 1 << 15
_BLOOM_NUM_HASHES = 3
# Target and minimum bits per key, giving false positive rates of 2% and 25% respectively.
_AMPLE_BITS_PER_KEY, _CROWDED_BITS_PER_KEY = 10, 3


def join_lookup(
    docs: DataFrame, key: Column, table: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join ``docs`` to a lookup ``table`` of distinct keys and their values.

    Return the joined DataFrame and the value column, which is null for unmatched keys.
    """
    joined = _join_by_size(docs, key, table, "left")
    return joined, F.col(joined.columns[-1])


def only_listed(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the ``docs`` whose key is in the single-column DataFrame ``keys`` (left semi join)."""
    return _join_by_size(docs, key, keys.distinct(), "left_semi")


def without_listed(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the ``docs`` whose key is not in the single-column DataFrame ``keys`` (left anti join)."""
    return _join_by_size(docs, key, keys.distinct(), "left_anti")


def prefilter_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Approximate :func:`only_listed` without shuffling ``df``; the result may include false positives.

    Intended for rows that are aggregated before a join.
    """
    return _join_by_size(df, key, keys.distinct(), "left_semi", exactly=False)


def _join_by_size(
    docs: DataFrame, key: Column, table: DataFrame, how: str, exactly: bool = True
) -> DataFrame:
    lookup = materialize(table)
    n_keys, size_bytes = lookup.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    lookup = lookup.toDF(*map(_unique_name, lookup.columns))
    join_condition = key == F.col(lookup.columns[0])
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return docs.join(F.broadcast(lookup), join_condition, how)

    candidates, unmatched = _split_by_bloom_filter(
        docs, key, lookup.select(lookup.columns[0]), n_keys
    )
    joined = candidates.join(lookup, join_condition, how) if exactly else candidates
    if how == "left_semi":
        return joined
    null_columns = (
        F.lit(None).cast(field.dataType)
        for field in joined.schema.fields[len(docs.columns) :]
    )
    return joined.union(unmatched.select("*", *null_columns))


def _split_by_bloom_filter(
    docs: DataFrame, key: Column, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose key may be in ``keys`` and rows whose key definitely is not."""
    if n_keys * _CROWDED_BITS_PER_KEY > 8 * FILTER_BYTES:
        return docs, docs.limit(0)
    n_blocks = -(-min(n_keys * _AMPLE_BITS_PER_KEY, 8 * FILTER_BYTES) // _BLOCK_BITS)
    block_col = _unique_name("block")
    bitmap_col = _unique_name("bitmap")
    block, bits = _bloom_positions(keys[0], n_blocks)
    # Repartition before aggregating, so the cost is a few bytes per key instead of a full filter per task.
    key_bits = keys.select(
        block.alias(block_col), F.explode(F.array(*bits)).alias("bit")
    ).repartition(block_col)
    bloom_filter = materialize(
        key_bits.groupBy(block_col).agg(F.bitmap_construct_agg("bit").alias(bitmap_col))
    )

    def is_bit_set(bit: Column) -> Column:
        byte = F.conv(
            F.hex(F.substring(bitmap_col, F.shiftright(bit, 3).cast("int") + 1, 1)),
            16,
            10,
        ).cast("int")
        return F.getbit(byte, (bit % 8).cast("int")).eqNullSafe(1)

    block, bits = _bloom_positions(key, n_blocks)
    probed = docs.join(F.broadcast(bloom_filter), block == F.col(block_col), "left")
    may_match = reduce(operator.and_, map(is_bit_set, bits))
    return probed.filter(may_match).drop(block_col, bitmap_col), probed.filter(
        ~may_match
    ).drop(block_col, bitmap_col)


def _bloom_positions(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit positions within that block.

    Keys are hashed as strings so that equal numbers of different types get the same positions.
    """
    block_hash, *bit_hashes = (
        F.xxhash64(F.lit(seed), key.cast("string"))
        for seed in range(_BLOOM_NUM_HASHES + 1)
    )
    return F.pmod(block_hash, F.lit(n_blocks)), [
        F.pmod(bit_hash, F.lit(_BLOCK_BITS)) for bit_hash in bit_hashes
    ]


def _unique_name(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"
