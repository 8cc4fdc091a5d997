"""Stage wide rows in bucketed files so that only their narrow columns are shuffled.

Each task writes its rows in numbered blocks, and the files are bucketed by block. Results are joined back as one array
per block, so Spark shuffles only those arrays and never the wide rows, regardless of their number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import configured
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import scratch_folder

# A block has at most 65,536 rows, which bounds the size of its results array.
_BLOCK_BITS = 16
_BUCKET_LIMIT_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)
# Concurrent writers let a task keep a file open for each of its few blocks, which avoids sorting by bucket.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def stage_rows(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and its ``block``, write the rows to the shared scratch folder and read them back."""
    spark = df.sparkSession
    table_name = f"tillhouse_parked_{uuid.uuid4().hex}"
    numbered = df.withColumn("row_no", F.monotonically_increasing_id()).select(
        "*", _block()
    )
    writer = numbered.write.bucketBy(
        min(int(spark.conf.get(key)) for key in _BUCKET_LIMIT_KEYS), "block"
    )
    with scratch_folder(spark, "parked") as path, configured(
        spark, _CONCURRENT_WRITERS_CONF
    ):
        writer.saveAsTable(
            table_name, "parquet", path=Folder(spark, path).uri, compression="zstd"
        )
    staged = spark.table(table_name)
    # Spark reads bucketing metadata only from the catalog. The files and the DataFrame remain valid after the drop.
    spark.sql(f"DROP TABLE {table_name}")
    return staged


def join_results(staged: DataFrame, results: DataFrame) -> DataFrame:
    """Join ``results`` to the staged rows as the struct column ``result``. Every ``row_no`` must have one result."""
    sorted_results = F.sort_array(
        F.collect_list(F.struct("row_no", *results.drop("row_no").columns))
    )
    block_results = results.groupBy(_block()).agg(sorted_results.alias("results"))
    row_result = F.get("results", (F.col("row_no") % (1 << _BLOCK_BITS)).cast("int"))
    return (
        staged.join(block_results.hint("shuffle_hash"), "block", "left")
        .withColumn("result", row_result)
        .drop("results")
    )


def _block() -> Column:
    return F.shiftright("row_no", _BLOCK_BITS).alias("block")
