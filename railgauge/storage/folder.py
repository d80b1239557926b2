"""Paths on any file system accessible to the Spark session (local, HDFS, S3, etc.)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path wrapper with metadata operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, child: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{child}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def require(self) -> Folder:
        """Raise if the path does not exist. A mistyped root read as empty would clear outputs."""
        if not self.file_system.exists(self.hadoop_path):
            raise FileNotFoundError(f"{self.path} does not exist")
        return self

    def holds(self, pattern: str) -> bool:
        """Return whether any path under the folder matches a glob pattern."""
        return len(self._matches(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """List the names of the folder's direct children that match a glob pattern."""
        matches = self._matches(pattern)
        return [matches[index].getPath().getName() for index in range(len(matches))]

    def first_name(self, pattern: str) -> str | None:
        """Return the first matching name, or None, without fetching the others."""
        matches = self._matches(pattern)
        return matches[0].getPath().getName() if len(matches) else None

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small file, such as a marker or a report."""
        stream = self.file_system.create((self / name).hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self.hadoop_path.getFileSystem(hadoop_conf)

    def _matches(self, pattern: str):
        return self.file_system.globStatus((self / pattern).hadoop_path) or ()
