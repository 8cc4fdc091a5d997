"""Map files in the landing directory to feeds and read them as numbered lines."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, Feed
from tillhouse.operators.joins import skew_join
from tillhouse.session import read_with_settings
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize

CSV_SUFFIXES = (".csv",)
COMPRESSED_SUFFIXES = (".csv.gz", ".csv.bz2")

# Maximum files per micro-batch when loading a backlog. A restart reprocesses at most one batch, and each batch's
# block table stays small enough to broadcast, so the lines themselves are never shuffled.
FILES_PER_BATCH = 100_000

# Estimated cost of opening a file, in bytes. Spark's 4 MB default would limit a task to 32 files, however small.
_OPEN_COST = "64k"

# Up to six directories and a file with an extension, all with short ASCII names starting with a letter or digit.
_SAFE_PATH_REGEX = r"\A(?:[^\W_][\w -]{0,80}/){0,6}[^\W_][\w -]{0,160}\.[\w.]{1,20}\z"


def resolve_feed(
    file_path: Column,
    feeds: Sequence[Feed] = FEEDS,
    suffixes: Sequence[str] = CSV_SUFFIXES,
) -> Column:
    """Return a file's feed, or null. The file must be under the feed's directory and have the feed name in its name."""
    top_dir = F.substring_index(file_path, "/", 1)
    file_name = F.substring_index(file_path, "/", -1)
    has_suffix = F.array_contains(
        F.array(*(file_name.endswith(suffix) for suffix in suffixes)), True
    )
    return F.when(
        top_dir.isin([feed.name for feed in feeds])
        & file_name.contains(top_dir)
        & has_suffix,
        top_dir,
    )


def stream_lines(
    spark: SparkSession,
    landing_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    suffixes: Sequence[str] = CSV_SUFFIXES,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the lines of all existing and newly arriving feed files. Large files are read in parallel blocks.

    ``landed_at`` is the file's modification time. Compressed files are decompressed based on their extension.
    """
    settings = {
        "spark.sql.files.openCostInBytes": _OPEN_COST,
        # By default Spark starts one task per file in a batch just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return read_with_settings(
        spark,
        settings,
        lambda session: _read_line_stream(
            session, landing_dir, feeds, suffixes, files_per_batch
        ),
    )


def _read_line_stream(
    spark: SparkSession,
    landing_dir: str,
    feeds: Sequence[Feed],
    suffixes: Sequence[str],
    files_per_batch: int | None,
) -> DataFrame:
    root_uri = Folder(spark, landing_dir).uri.rstrip("/")
    lines = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        # By default Spark ignores files more than a week older than the newest file.
        .option("maxFileAge", "36500d")
        .text(f"{root_uri}/{{{','.join(feed.name for feed in feeds)}}}")
    )
    root_depth = len([part for part in root_uri.split("/") if part])
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]+/+){{{root_depth}}}", ""
    )
    file_path = _decode_uri_path(relative_path)
    return lines.select(
        file_path.alias("file_path"),
        # A batch replayed after a restart may contain files from a feed that is no longer monitored.
        resolve_feed(file_path, FEEDS, suffixes).alias("feed"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block"),
        _strip_trailing_cr("value").alias("line_text"),
        F.col("value").endswith("\r").alias("ends_in_cr"),
    ).filter("feed IS NOT NULL")


def with_read_order(lines: DataFrame) -> DataFrame:
    """Record the order in which lines are read. Call this before any shuffle and materialize the result."""
    return lines.withColumn("read_order", F.monotonically_increasing_id())


def with_line_numbers(lines: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Derive a 1-based ``line_no`` per file from the materialized output of :func:`with_read_order`.

    No file has to be moved to a single partition. Pass a ``manifest`` from :func:`build_manifest` to recover the
    original paths and arrival times of restored files.
    """
    blocks = lines.groupBy("file_path", "block").agg(
        F.min("read_order").alias("first"), F.count("*").alias("lines")
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("lines")
    blocks = blocks.select(
        "file_path", "block", (preceding_line_count + 1 - F.col("first")).alias("shift")
    )
    column_exprs = {"line_no": F.col("read_order") + F.col("shift")}
    if manifest is not None:
        blocks = blocks.join(manifest, "file_path", "left")
        column_exprs["file_path"] = F.coalesce("original_path", "file_path")
        column_exprs["landed_at"] = F.coalesce("original_time", "landed_at")
    numbered_lines = skew_join(
        lines, materialize(blocks), ["file_path", "block"]
    ).withColumns(column_exprs)
    return numbered_lines.drop(
        "block", "read_order", "shift", "original_path", "original_time"
    )


def extract_archived_lines(archive: DataFrame) -> DataFrame:
    """Explode the feed files in a landing archive into numbered lines, repartitioned to avoid skew from large files."""
    files = archive.withColumn("feed", resolve_feed(F.col("file_path"))).filter(
        "feed IS NOT NULL"
    )
    lines = files.select(
        "file_path", "feed", "landed_at", F.posexplode(F.split("content", "\n"))
    )
    return lines.repartition("file_path", "pos").select(
        "file_path",
        "feed",
        "landed_at",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        _strip_trailing_cr("col").alias("line_text"),
    )


def restore_files(archive: DataFrame, landing_dir: str) -> None:
    """Write the files in a landing archive to ``landing_dir`` from the executors, skipping existing files."""
    root_uri = Folder(archive.sparkSession, landing_dir).uri

    def write_files(batches):
        from pyarrow import fs

        if root_uri.startswith("file:"):
            file_system = fs.LocalFileSystem()
            base_path = root_uri.removeprefix("file:")
        else:
            file_system, base_path = fs.FileSystem.from_uri(
                root_uri.replace("s3a://", "s3://", 1)
            )
        for batch in batches:
            for path, content in zip(*batch.columns):
                target_path = f"{base_path}/{path.as_py()}"
                if file_system.get_file_info(target_path).type != fs.FileType.NotFound:
                    continue
                # Write to a hidden temp file first so that a running stream never reads a partial file.
                temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
                file_system.create_dir(posixpath.dirname(target_path))
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, target_path)
        yield from ()

    files = archive.select(_sanitize_path(F.col("file_path")).alias("path"), "content")
    files.mapInArrow(write_files, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def build_manifest(archive: DataFrame) -> DataFrame:
    """Map each path written by :func:`restore_files` to its original path and arrival time."""
    return archive.select(
        _sanitize_path(F.col("file_path")).alias("file_path"),
        F.col("file_path").alias("original_path"),
        F.col("landed_at").alias("original_time"),
    )


def _sanitize_path(path: Column) -> Column:
    """Return safe paths unchanged and replace unsafe ones with a hashed path that resolves to the same feed.

    Unsafe paths could escape the directory ('..'), be ignored by Spark ('_a', '.a') or be rejected by the file system.
    """
    feed = F.coalesce(resolve_feed(path), F.lit("other"))
    hashed_path = F.format_string("%s/%s~%s.csv", feed, feed, F.sha2(path, 256))
    return F.when(path.rlike(_SAFE_PATH_REGEX), path).otherwise(hashed_path)


def _decode_uri_path(uri_path: Column) -> Column:
    return F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))


def _strip_trailing_cr(column: str) -> Column:
    return F.when(
        F.col(column).endswith("\r"), F.left(column, F.length(column) - 1)
    ).otherwise(F.col(column))
