"""Structured Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that takes all new files per micro-batch, or at most `files_per_batch`.

    A limit lets a large backlog be committed incrementally. Files are then processed oldest first,
    so jobs that depend on arrival order need the files to have been written in that order.
    """
    reader = spark.readStream
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory, including files added to the directory later."""
    # File sources require a directory or a glob. Using a glob also supports single-file paths.
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.schema(schema).parquet(f"{parent or '.'}/{{{name}}}")
