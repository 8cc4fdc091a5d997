"""Event sessionization."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import time_bucket


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key and session, starting a new session after inactivity longer than ``gap``.

    ``count_conditions`` maps output columns to conditions counted per session. Events in the same time bucket of
    width ``gap`` always share a session, so they are pre-aggregated to one row per bucket. Even a hot key's window
    is then bounded by the number of buckets in the time range.
    """
    buckets = events.groupBy(key, time_bucket(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    window = Window.partitionBy(key).orderBy("slot")
    is_same_session = F.col("started_at") - F.lag("ended_at").over(window) <= F.lit(gap)
    numbered = buckets.withColumn(
        "opens", F.when(is_same_session, 0).otherwise(1)
    ).withColumn("session_no", F.sum("opens").over(window))
    return numbered.groupBy(key, "session_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )
