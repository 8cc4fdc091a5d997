"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches of text."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

_SLICE_BYTES = 8 << 20


def ensure_importable_on_workers(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH``. Remote workers need it installed or passed in ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with a few megabytes of ``text``. ``text`` must not be null."""

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch):
                yield func(batch_slice)
                # Arrow's pool would otherwise retain memory that the executor may need for another task.
                pa.default_memory_pool().release_unused()

    ensure_importable_on_workers(df.sparkSession)
    return df.mapInArrow(map_slices, schema)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, so AQE does not coalesce CPU-heavy work into few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array and return its values and list offsets."""
    return pc.list_flatten(lists), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of ``values`` as binary, which Spark transfers much faster than numeric arrays."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words. Return the vocabulary, each word's index in it, and per-text offsets into the indices."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    encoded = pc.dictionary_encode(words)
    indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    empty_positions = np.flatnonzero(
        indices == pc.index(encoded.dictionary, "").as_py()
    )
    return (
        encoded.dictionary,
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into evenly sized slices that exceed ``_SLICE_BYTES`` by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
    n_slices = offsets[-1] // _SLICE_BYTES + 1
    starts = np.searchsorted(offsets, np.arange(n_slices) * offsets[-1] // n_slices)
    split_points = np.unique(np.append(starts, len(batch))).tolist()
    return (
        batch.slice(start, end - start)
        for start, end in zip(split_points, split_points[1:])
    )
