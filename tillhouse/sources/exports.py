"""Readers for exported shop data: one Parquet table per raw feed and an archive of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import Feed


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all raw rows of a feed, applying its schema but no validation rules."""
    return spark.read.schema(feed.schema).parquet(
        f"{data_dir}/{feed.raw_table}.parquet"
    )


def read_landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per landed file, with its path relative to the landing directory and its full content."""
    schema = "file_path string, landed_at timestamp_ntz, content string"
    return spark.read.schema(schema).parquet(f"{data_dir}/landing_files.parquet")
