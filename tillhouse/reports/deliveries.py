"""Data quality reports for feed providers: duplicate files, malformed values and missing daily loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import LOADED_AT, Feed
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.sources.landing import resolve_feed
from tillhouse.sources.scratch import materialize


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Find files with the same content as an earlier file in the same feed, which causes rows to be loaded again."""
    files = archive.select(
        "file_path",
        resolve_feed(F.col("file_path")).alias("feed"),
        "landed_at",
        F.octet_length("content").cast("bigint").alias("file_bytes"),
        F.sha2("content", 256).alias("digest"),
    )
    files = materialize(files.filter("feed IS NOT NULL"))
    originals = files.groupBy("feed", "digest").agg(
        F.min(F.struct("landed_at", "file_path")).alias("original")
    )
    duplicates = skew_join(files, originals, ["feed", "digest"]).filter(
        "file_path <> original.file_path"
    )
    return duplicates.selectExpr(
        "file_path",
        "feed",
        "landed_at",
        "file_bytes",
        "original.file_path AS original_path",
        "original.landed_at AS original_landed_at",
    )


def summarize_rejected_patterns(rejected_lines: DataFrame) -> DataFrame:
    """Group rejected values by pattern, masking digit runs as '9' and letter runs as 'a' ('17/01/2025' -> '9/9/9')."""
    pattern = F.regexp_replace(
        F.regexp_replace("bad_value", r"\p{L}+", "a"), "[0-9]+", "9"
    )
    return rejected_lines.groupBy(
        "feed", "bad_column", pattern.alias("value_pattern")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_path").alias("file_count"),
        F.min("bad_value").alias("example"),
    )


def compute_daily_volumes(
    raw_dfs: Mapping[Feed, DataFrame], weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Compare each feed's daily row count with the median for the same weekday over the previous ``weeks`` weeks.

    Covers every day from the feed's first load to its last. A day is LOW or HIGH if it deviates from the baseline by
    more than a factor of ``factor``, SILENT if it has no rows despite a positive baseline, and NEW if there is not
    enough history. Each window partition holds at most one row per calendar day.
    """
    loads = union_all(
        df.select(
            F.lit(feed.raw_table).alias("source_table"),
            F.to_date(LOADED_AT).alias("day"),
        )
        for feed, df in raw_dfs.items()
    )
    feed_window = Window.partitionBy("source_table")
    gap_end = F.coalesce(
        F.date_sub(F.lead("day").over(feed_window.orderBy("day")), 1), "day"
    )
    daily_counts = (
        loads.groupBy("source_table", "day")
        .count()
        .withColumn("silent_until", gap_end)
        .withColumn("load_date", F.explode(F.sequence("day", "silent_until")))
        .selectExpr(
            "source_table", "load_date", "if(load_date = day, count, 0) AS rows_loaded"
        )
    )
    lags = [
        F.lag("rows_loaded", 7 * week).over(feed_window.orderBy("load_date"))
        for week in range(1, weeks + 1)
    ]
    sorted_lags = F.sort_array(F.array(*lags))
    median = F.when(
        lags[-1].isNotNull(),
        (sorted_lags[(weeks - 1) // 2] + sorted_lags[weeks // 2]) / 2,
    )

    rows_loaded = F.col("rows_loaded")
    baseline = F.col("usual_rows")
    status = (
        F.when(baseline.isNull(), "NEW")
        .when((rows_loaded == 0) & (baseline > 0), "SILENT")
        .when(rows_loaded * factor < baseline, "LOW")
        .when(rows_loaded > baseline * factor, "HIGH")
        .otherwise("NORMAL")
    )
    return daily_counts.withColumn("usual_rows", median).withColumn("status", status)
