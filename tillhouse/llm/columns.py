"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the document id cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key(*content_cols: Column | str) -> Column:
    """Build a key for joining results back to their documents, even when ids are null or duplicated.

    Rows share a key if their id and ``content_cols`` match. The key is null-safe, as null struct fields compare equal.
    """
    return F.struct(doc_id(), F.xxhash64(*content_cols).alias("content")).alias(
        "row_key"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def get_column_refs(
    df: DataFrame, exclude: Iterable[str] = (), within: str = ""
) -> list[Column]:
    """Return escaped references to the columns of ``df``, optionally as fields of the struct column ``within``."""
    excluded = {name.lower() for name in exclude}
    prefix = f"{within}." if within else ""
    return [
        F.col(f"{prefix}`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]
