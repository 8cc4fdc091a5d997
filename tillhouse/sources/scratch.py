"""Scratch storage for intermediate results, in a shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

_scope: ContextVar[list[Folder] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/tillhouse-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique scratch path and register it for cleanup.

    The path is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        folder, scope = Folder(spark, path), _scope.get()
        if scope is None:
            folder.file_system.deleteOnExit(folder.path)
        else:
            scope.append(folder)


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a :func:`scratch_folder` and read them back, to avoid recomputing a reused result.

    Like a checkpoint, this truncates the lineage. It also gives readers column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    with scratch_folder(spark, "scratch") as path:
        rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block, so that streaming jobs do not accumulate them."""
    created_folders: list[Folder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.file_system.delete(folder.path, True)
