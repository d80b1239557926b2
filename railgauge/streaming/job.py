"""Output paths, triggers and sinks shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from railgauge.storage.scratch import scratch_path
from railgauge.storage.tables import DailyTable, PartitionedTable

_POLL_SECONDS = 5


class BatchLog(PartitionedTable):
    """An append-only table partitioned by micro-batch. A replay overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, f"{schema}, batch_id bigint", ["batch_id"])

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)))

    def entries(self) -> DataFrame:
        return self.read().drop("batch_id")


@dataclass(frozen=True)
class StreamJob:
    """The storage location and trigger interval of a streaming job.

    Tables and checkpoints must stay in sync, so they share a root and must be moved together.
    """

    spark: SparkSession
    root: str
    # For example, "1 minute". If unset, the job processes all available data and then stops.
    trigger_interval: str | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> StreamJob:
        return cls(spark, scratch_path(spark, "stream"))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def daily_table(self, name: str, schema: str, *then_by: str) -> DailyTable:
        return DailyTable(self.spark, self.path(name), schema, *then_by)

    def batch_log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, self.path(name), schema)

    def start_appending(self, df: DataFrame, table: DailyTable) -> StreamingQuery:
        """Append via Spark's file sink. Its log ensures `table.read()` sees each batch once."""
        writer = df.select(*table.schema.names).writeStream.partitionBy(
            *table.partition_by
        )
        return self._start(
            writer.format("parquet").option("path", table.folder.path), table.name
        )

    def start_batches(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch to `process_batch`, which must be idempotent to handle replays."""
        return self._start(
            df.writeStream.outputMode("update").foreachBatch(process_batch), name
        )

    def wait_for(self, *queries: StreamingQuery) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise."""
        try:
            while active_queries := [query for query in queries if query.isActive]:
                active_queries[0].awaitTermination(timeout=_POLL_SECONDS)
                if any(query.exception() for query in queries):
                    break
        finally:
            for query in queries:
                query.stop()
        for query in queries:
            query.awaitTermination()

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        if self.trigger_interval:
            writer = writer.trigger(processingTime=self.trigger_interval)
        else:
            writer = writer.trigger(availableNow=True)
        return writer.option(
            "checkpointLocation", f"{self.root}/checkpoints/{name}"
        ).start()
