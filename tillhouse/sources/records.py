"""Reassemble CSV records with line breaks in quoted fields, without reading a whole file in a single task.

A multiline record starts and ends with a line containing an odd number of double quotes. Only these boundary lines
are ranked and paired, and only the lines spanned by each pair are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_row_number

_FILE_COLUMNS = ("file_path", "feed", "landed_at")


def assemble_multiline_records(lines: DataFrame, max_lines: int = 100_000) -> DataFrame:
    """Combine numbered lines into records, each with its starting ``line_no``, ``line_count`` and full ``line_text``.

    A quote that is not closed within ``max_lines`` lines is treated as unmatched, and its lines remain separate records.
    """
    quote_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit('"'))
    )
    line_key = ["file_path", "line_no"]
    boundary_lines, _ = with_row_number(
        lines.filter(quote_count % 2 == 1).select(*line_key), line_key, "number"
    )
    first_boundaries = boundary_lines.groupBy("file_path").agg(
        F.min("number").alias("first")
    )
    spans = skew_join(boundary_lines, first_boundaries, "file_path").groupBy(
        "file_path", F.expr("(number - first) div 2")
    )
    spans = spans.agg(F.min("line_no").alias("start"), F.max("line_no").alias("end"))
    span_lines = spans.filter(F.col("end") - F.col("start") < max_lines).select(
        "file_path", "start", F.explode(F.sequence("start", "end")).alias("line_no")
    )

    tagged_lines = lines.join(span_lines, line_key, "left")
    single_line_records = tagged_lines.filter("start IS NULL").select(
        *_FILE_COLUMNS, "line_no", F.lit(1).alias("line_count"), "line_text"
    )
    terminated_line = F.expr(r"line_text || if(ends_in_cr, '\r\n', '\n')").alias("text")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", terminated_line)))["text"], ""
    )
    multiline_groups = tagged_lines.filter("start IS NOT NULL").groupBy(
        *_FILE_COLUMNS, "start"
    )
    return single_line_records.union(
        multiline_groups.agg(
            F.count("*").cast("int"), F.regexp_replace(record_text, r"\r?\n\z", "")
        )
    )
