"""Status and disruption counts per city, aggregated over sliding windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.dataset import Dataset
from railgauge.days import DaySet
from railgauge.functions.times import utc_date
from railgauge.operators.rows import with_column_evaluated_once
from railgauge.operators.status import extract_valid_severities
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.feeds import SEVERITY_ONLY_FEED
from railgauge.storage.tables import DailyTable
from railgauge.streaming.job import BatchLog, StreamJob

_WINDOW_KEY = ["city_id", "window_start", "window_end", "partition_date"]
_WINDOWS_SCHEMA = """
    city_id bigint, window_start timestamp, window_end timestamp, statuses bigint,
    disrupted_statuses bigint, worst_severity int, last_batch_id bigint, partition_date date
"""
_SNAPSHOT_STATS_SCHEMA = """
    snapshot_id bigint, city_id bigint, ingested_at timestamp, cause string, statuses int,
    disrupted_statuses int, worst_severity int, partition_date date, batch_id bigint
"""


def windows_table(job: StreamJob) -> DailyTable:
    return job.daily_table("disruption_windows", _WINDOWS_SCHEMA)


def rejected_snapshots_log(job: StreamJob) -> BatchLog:
    """Return the per-batch log of snapshot counts rejected as `unreadable_time` or `overdue`."""
    return job.batch_log("snapshots_set_aside", "cause string, snapshots bigint")


def start_disruption_windows(
    snapshots: DataFrame,
    job: StreamJob,
    window_hours: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Deduplicate snapshots and aggregate them into sliding windows on `ingested_at`.

    There is no watermark, so files may arrive out of order. Each batch records its new snapshots
    in a daily table and checks for duplicates only in the date partitions present in that batch.
    Counts accumulate in the output table rather than in streaming state, so open windows are
    visible immediately.
    """
    table = windows_table(job)
    rejected_log = rejected_snapshots_log(job)
    seen_table = job.daily_table("seen_snapshots", _SNAPSHOT_STATS_SCHEMA, "batch_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = DaySet.found_in(batch_df)
        seen_df = seen_table.read_days(days).filter(F.col("batch_id") < batch_id)
        unseen_df = (
            _compute_snapshot_stats(batch_df, rules)
            .distinct()
            .join(seen_df, "snapshot_id", "left_anti")
        )
        seen_table.overwrite_partitions(
            seen_table.cluster(unseen_df.withColumn("batch_id", F.lit(batch_id)))
        )

        new_df = seen_table.read_days(days).filter(F.col("batch_id") == batch_id)
        rejected_by_cause = new_df.filter("cause IS NOT NULL").groupBy("cause")
        rejected_log.append(
            rejected_by_cause.agg(F.count("*").alias("snapshots")), batch_id
        )
        counts_df = _aggregate_windows(
            new_df.filter("cause IS NULL AND statuses > 0"), window_hours
        )
        table.upsert(
            counts_df.selectExpr("*", f"bigint({batch_id}) AS last_batch_id"),
            _merge_counts_idempotently,
        )

    return job.start_batches(snapshots, table.name, process_batch)


def stream_disruption_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all status snapshots and return the three-hour windows for each city."""
    job = StreamJob.in_scratch(spark)
    snapshots = Dataset(spark, data_dir).snapshot_stream(SEVERITY_ONLY_FEED)
    start_disruption_windows(snapshots, job).awaitTermination()
    return windows_table(job).read().drop("last_batch_id", "partition_date")


def _compute_snapshot_stats(snapshots: DataFrame, rules: Rules) -> DataFrame:
    """Reduce each snapshot to three metrics to avoid shuffling its records or statuses."""
    is_overdue = F.col("landed_at") > rules.deadline("ingested_at")
    rejection_cause = F.when(F.isnull("ingested_at"), "unreadable_time").when(
        is_overdue, "overdue"
    )
    return with_column_evaluated_once(
        snapshots, "severities", extract_valid_severities(F.col("records"))
    ).select(
        "snapshot_id",
        "city_id",
        "partition_date",
        "ingested_at",
        rejection_cause.alias("cause"),
        F.array_size("severities").alias("statuses"),
        F.array_size(F.filter("severities", rules.is_disrupted)).alias(
            "disrupted_statuses"
        ),
        F.array_min("severities").alias("worst_severity"),
    )


def _status_aggs() -> list[Column]:
    return [
        F.expr("sum(statuses) AS statuses"),
        F.expr("sum(disrupted_statuses) AS disrupted_statuses"),
        F.expr("min(worst_severity) AS worst_severity"),
    ]


def _aggregate_windows(stats_df: DataFrame, window_hours: int) -> DataFrame:
    window = F.window("ingested_at", f"{window_hours} hours", "1 hour")
    counts_df = stats_df.groupBy("city_id", window).agg(*_status_aggs())
    return counts_df.withColumns(
        {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "partition_date": utc_date("window.start"),
        }
    ).drop("window")


def _merge_counts_idempotently(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add a batch's counts, skipping windows whose `last_batch_id` already matches the batch."""
    unapplied_df = incoming.join(stored, [*_WINDOW_KEY, "last_batch_id"], "left_anti")
    by_window = stored.unionByName(unapplied_df).groupBy(*_WINDOW_KEY)
    return by_window.agg(*_status_aggs(), F.expr("max(last_batch_id) AS last_batch_id"))
