"""Directory operations using the Hadoop FileSystem API, so they work on any file system Spark can write to."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system resolved from its path. The directory need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self.path = self._java("org.apache.hadoop.fs.Path")(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self.file_system.makeQualified(self.path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def entries(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.file_system.listStatus(self.path)
        )
        # Concatenate in the JVM so that thousands of paths need one Py4J call instead of several each.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return [posixpath.basename(path) for path in listing.splitlines()]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self.file_system.getContentSummary(self.path).getLength()

    def rename(self, target: Folder) -> None:
        """Move the directory to ``target``, which must not already exist."""
        if target.exists() or not self.file_system.rename(self.path, target.path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
