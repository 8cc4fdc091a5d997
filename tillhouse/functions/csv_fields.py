"""Split CSV lines into fields and parse them with strict type checks.

Spark's CSV reader is unsuitable here: it reports neither line numbers nor field counts, and it treats the first
non-blank line as the header. Its casts are also too permissive, accepting values such as '2025-1' or '1e3'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma followed by a quoted field (inner quotes escaped by doubling) or an unquoted field.
_FIELD_PATTERN = r', *+("(?:[^"]++|"")*+"(?= *+(?:,|\z))|[^,]*+)'

# Accepted formats: yyyy-MM-dd with an optional HH:mm:ss, and digits with an optional sign and fractional part.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_NUMBER_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving padding and quotes. Lines without quotes skip the field regex."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def field_text(field: Column) -> Column:
    """Trim and unquote a field, returning null if the result is empty."""
    trimmed = F.trim(field)
    unquoted = F.replace(
        F.substring(trimmed, 2, F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(trimmed.like('"%"'), unquoted).otherwise(trimmed), F.lit(""))


def parse_field(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``, returning null if invalid. Extra decimal places are rounded half away from zero."""
    if data_type == "string":
        return text
    if data_type in ("date", "timestamp_ntz"):
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    number = text.try_cast("decimal(19,0)") if data_type == "bigint" else text
    return F.when(text.rlike(_NUMBER_PATTERN), number.try_cast(data_type))
