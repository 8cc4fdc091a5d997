"""Spark session configuration tuned for these jobs. The library also runs on any session with AQE enabled."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution (AQE) splits skewed join partitions; see operators.joins.skew_join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Use a shuffled hash join to avoid sorting when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # By default Spark starts one task per landed file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Every micro-batch uses the same few hundred generated classes; cache and share them to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults; an omitted ``master`` is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the result of ``read_fn`` as a DataFrame in ``spark``, using ``settings`` for file listing and splitting.

    A file stream reads its defining session's configuration in every micro-batch, even after a :func:`configured`
    block has exited. The stream is therefore defined in a copy of the session and shared through a global temp view.
    """
    reader_session = spark.newSession()
    view_name = f"tillhouse_source_{uuid.uuid4().hex}"
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    read_fn(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
