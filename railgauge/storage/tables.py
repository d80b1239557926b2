"""Partitioned file-based tables with idempotent, recoverable writes.

Writes use Spark's dynamic partition overwrite, which replaces only the partitions present in the
input. That is sufficient when the input comes from another source, as a failed write can be rerun.
When it comes from the table itself (upserts, compaction), a mid-commit failure would lose the only
copy. Those rows are therefore fully staged under `_pending` first, so the next write can complete
the commit. Until then, readers load the affected partitions from staging.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Container, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgauge.days import Days, DaySet
from railgauge.operators.envelopes import snapshot_partition_key
from railgauge.session import estimate_input_bytes, create_small_df
from railgauge.storage.folder import Folder

MAX_ROWS_PER_FILE = 5_000_000
# Minimum input size per task, and therefore per output file, when writing a single day.
MIN_BYTES_PER_TASK = 4 << 20
# Each write task sorts the flattened rows of its envelopes, about 50 rows per envelope.
MIN_ENVELOPES_PER_TASK = 4_000
MAX_ENVELOPES_PER_TASK = 30_000
# Changing this requires rebuilding every `CityBucketTable`.
CITY_BUCKETS = 16

_PENDING = "_pending"
_COMPLETE_MARKER = "_COMPLETE"
_PUBLISHED_MARKER = "_PUBLISHED"


class PartitionedTable:
    """A table with an explicit schema, partitioned by low-cardinality columns such as dates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.file_format = file_format

    @property
    def name(self) -> str:
        return self.folder.name

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has never been written."""
        return self._with_pending(self._read([self.folder] if self.exists() else []))

    def read_partitions(self, partitions: Sequence[Folder]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        existing_df = self._read(
            [partition for partition in partitions if partition.holds("*")]
        )
        names = [
            partition.path.removeprefix(f"{self.folder.path}/")
            for partition in partitions
        ]
        return self._with_pending(
            existing_df, lambda rows: rows.filter(self._place().isin(names))
        )

    def partitions_of(self, rows: DataFrame) -> list[Folder]:
        """Return the partition directories for `rows`, whether or not they exist yet."""
        paths_df = rows.select(*self.partition_by).distinct().select(self._place())
        return [
            self.folder / partition_path for (partition_path,) in paths_df.collect()
        ]

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return self.folder.holds(f"{self.partition_by[0]}=*")

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one task and file each, and large ones get several."""
        return rows.hint("rebalance", *self.partition_by)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`. Call `cluster` first to avoid small files."""
        self._finish_interrupted_rewrites()
        self._write(rows)

    def upsert(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite the partitions present in `rows` with `merge_fn(existing_df, rows)`.

        Other partitions are neither read nor written. Returns the updated partitions' contents.
        """
        self._finish_interrupted_rewrites()
        if not self.exists():
            self._rewrite([], lambda existing_df: merge_fn(existing_df, rows))
            return self.read()
        rows = rows.persist()
        try:
            affected_partitions = self.partitions_of(rows)
            self._rewrite(
                affected_partitions, lambda existing_df: merge_fn(existing_df, rows)
            )
        finally:
            rows.unpersist()
        return self._read(affected_partitions)

    def _place(self) -> Column:
        path_segments = [
            F.concat(F.lit(f"{name}="), F.col(name)) for name in self.partition_by
        ]
        return F.concat_ws("/", *path_segments)

    def _with_pending(
        self,
        df: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Substitute staged data for partitions that an interrupted rewrite may have corrupted."""
        for staging_dir in self._interrupted_rewrites():
            rows = filter_fn(self._read_staged(staging_dir))
            partitions_df = rows.select(*self.partition_by).distinct()
            df = rows.unionByName(
                df.join(partitions_df, list(self.partition_by), "left_anti")
            )
        return df

    def _read(self, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*columns).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        rows = reader.load([folder.path for folder in folders], format=self.file_format)
        return rows.select(*self.schema.names)

    def _write(self, rows: DataFrame) -> None:
        (
            rows.select(*self.schema.names)
            .write.mode("overwrite")
            .options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_ROWS_PER_FILE
            )
            .partitionBy(*self.partition_by)
            .save(self.folder.path, format=self.file_format)
        )

    def _rewrite(
        self,
        partitions: Sequence[Folder],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        existing_partitions = [
            partition for partition in partitions if partition.holds("*")
        ]
        rows = transform_fn(self._read(existing_partitions)).select(*self.schema.names)
        if not existing_partitions:
            self._write(self.cluster(rows))
            return
        staging_dir = self.folder / _PENDING / uuid.uuid4().hex
        rows.write.parquet(staging_dir.path)
        staging_dir.write_text(_COMPLETE_MARKER)
        self._publish(staging_dir)
        # This call owns the directory. Delete the marker first so a partly deleted copy is ignored.
        staging_dir.file_system.delete(
            (staging_dir / _COMPLETE_MARKER).hadoop_path, False
        )
        staging_dir.file_system.delete(staging_dir.hadoop_path, True)

    def _publish(self, staging_dir: Folder) -> None:
        self._write(self.cluster(self._read_staged(staging_dir)))

    def _read_staged(self, staging_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_dir.path)

    def _interrupted_rewrites(self) -> list[Folder]:
        pending_dir = self.folder / _PENDING
        subdirs = (pending_dir / name for name in pending_dir.names("*"))
        return [
            d
            for d in subdirs
            if d.holds(_COMPLETE_MARKER) and not d.holds(_PUBLISHED_MARKER)
        ]

    def _finish_interrupted_rewrites(self) -> None:
        for staging_dir in self._interrupted_rewrites():
            self._publish(staging_dir)
            staging_dir.write_text(_PUBLISHED_MARKER)


class CityBucketTable(PartitionedTable):
    """A current-state Parquet table bucketed by city. A batch rewrites only affected buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, f"{schema}, city_bucket int", ["city_bucket"])

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "city_bucket", F.pmod(F.hash("city_id"), F.lit(CITY_BUCKETS))
        )


class DailyTable(PartitionedTable):
    """A Parquet table partitioned by `partition_date`, then by any `then_by` columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, *then_by: str
    ) -> None:
        super().__init__(spark, path, schema, ["partition_date", *then_by])

    def read_days(self, days: Container[date]) -> DataFrame:
        """Read the partitions for `days` without listing the files of any others."""

        def filter_days(rows: DataFrame) -> DataFrame:
            matching_days = DaySet(day for day in DaySet.found_in(rows) if day in days)
            return rows.filter(matching_days.holds_date(F.col("partition_date")))

        return self._with_pending(self._read(self._stored(days)), filter_days)

    def cluster_days(self, rows: DataFrame, days: Days) -> DataFrame:
        """Coalesce by input size for a single day; otherwise rebalance with `cluster`.

        A typical run thus avoids a shuffle and uses all cores, while a small day yields one file.
        """
        if _is_one_day(days):
            return rows.coalesce(
                max(estimate_input_bytes(rows) // MIN_BYTES_PER_TASK, 1)
            )
        return self.cluster(rows)

    def cluster_envelopes(
        self, envelopes_df: DataFrame, days: Days, unopened: DataFrame | None = None
    ) -> DataFrame:
        """Like `cluster_days`, but for parsed envelopes that have not been flattened yet.

        Shuffle size is a poor estimate of the flattened row count, so large multi-day loads
        allocate tasks by envelope count per day. If the raw documents are passed as `unopened`,
        they are counted instead to avoid parsing them twice.
        """
        if (
            _is_one_day(days)
            or estimate_input_bytes(envelopes_df) <= MIN_BYTES_PER_TASK
        ):
            return self.cluster_days(envelopes_df, days)
        count_source_df = envelopes_df if unopened is None else unopened
        daily_counts = dict(count_source_df.groupBy("partition_date").count().collect())
        count_per_core = (
            sum(daily_counts.values()) // self.spark.sparkContext.defaultParallelism
        )
        count_per_task = min(
            max(count_per_core, MIN_ENVELOPES_PER_TASK), MAX_ENVELOPES_PER_TASK
        )
        task_ranges, total_tasks = [], 0
        for day, count in daily_counts.items():
            num_tasks = math.ceil(count / count_per_task)
            task_ranges.append((day, total_tasks, num_tasks))
            total_tasks += num_tasks
        ranges_df = create_small_df(
            self.spark, task_ranges, "partition_date date, first_task int, tasks int"
        )
        task_id = (
            F.col("first_task") + F.pmod(snapshot_partition_key(), "tasks")
        ).cast("int")
        joined_df = envelopes_df.join(F.broadcast(ranges_df), "partition_date", "left")
        return joined_df.repartitionById(max(total_tasks, 1), task_id).select(
            *envelopes_df.columns
        )

    def rows_per_day(self, days: Container[date]) -> dict[date, int]:
        """Return daily row counts from Parquet footers, which are unaffected by task retries."""
        return dict(
            sorted(self.read_days(days).groupBy("partition_date").count().collect())
        )

    def replace_days(self, days: Container[date], rows: DataFrame) -> None:
        """Replace all data for `days` with `rows`. Every row must fall within `days`."""
        self._finish_interrupted_rewrites()
        old_files = self._sample_files(days)
        self._write(rows)
        self._empty_unwritten(old_files)

    def rewrite_days(
        self, days: Container[date], transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace all data for `days` with the result of applying `transform_fn` to it."""
        self._finish_interrupted_rewrites()
        old_files = self._sample_files(days)
        self._rewrite(list(old_files), transform_fn)
        self._empty_unwritten(old_files)

    def _stored(self, days: Container[date]) -> list[Folder]:
        return [
            self.folder / name
            for name in self.folder.names("partition_date=*")
            if date.fromisoformat(name.partition("=")[2]) in days
        ]

    def _sample_files(self, days: Container[date]) -> dict[Folder, str]:
        """Return one file name per existing date partition. Names are unique across writes."""
        samples = {
            day_dir: day_dir.first_name("*.parquet") for day_dir in self._stored(days)
        }
        return {day_dir: name for day_dir, name in samples.items() if name}

    def _empty_unwritten(self, old_files: dict[Folder, str]) -> None:
        """Overwrite days that had no new rows with an empty file; dynamic overwrite skips them."""
        for day_dir, name in old_files.items():
            if day_dir.holds(name):
                self._read([]).drop("partition_date").write.parquet(
                    day_dir.path, mode="overwrite"
                )


def _is_one_day(days: Days) -> bool:
    return days.span.is_bounded and days.span.start == days.span.end
