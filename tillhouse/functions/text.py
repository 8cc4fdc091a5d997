"""Normalize IDs and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_id(column: Column | str) -> Column:
    """Normalize IDs exported as decimals: '7.0' and '7.00' become '7'; '007', '7.5' and 'T7' are unchanged."""
    return F.regexp_replace(column, r"\A([0-9]+)\.0+\z", "$1")


def plain_label(column: Column | str) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))
