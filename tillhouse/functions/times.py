"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value as local time."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_of(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return F.trunc(F.to_date(column), "month")


def time_bucket(column: str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from ``datetime.min``."""
    return F.call_function("div", F.col(column) - moment(datetime.min), F.lit(width))


def to_microseconds(column: str) -> Column:
    """Return microseconds since ``datetime.min``, which can be negated to reverse the sort order within a struct."""
    return time_bucket(column, _MICROSECOND)


def to_event_time(column: str) -> Column:
    """Return a shifted timestamp for watermarks, which require a time zone and treat pre-1970 events as late."""
    return F.timestamp_micros(to_microseconds(column))


def from_event_time(column: str) -> Column:
    """Convert a :func:`to_event_time` value back to the original timestamp."""
    return moment(datetime.min) + F.unix_micros(column) * F.lit(_MICROSECOND)
