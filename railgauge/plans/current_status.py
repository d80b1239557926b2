"""Maintain a table of each line's current status by upserting batches of snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_CUTOFF, Dataset
from railgauge.functions.times import instant_literal
from railgauge.operators.envelopes import drop_invalid_timestamps
from railgauge.operators.status import LINE
from railgauge.storage.scratch import scratch_path
from railgauge.storage.tables import CityBucketTable

_SCHEMA = """
    city_id bigint, line_id string, first_seen timestamp, last_seen timestamp, snapshot_id bigint,
    severity int, is_disrupted boolean, reasons array<string>
"""
_STATE_COLUMNS = ["last_seen", "snapshot_id", "severity", "is_disrupted", "reasons"]


def current_status_table(spark: SparkSession, path: str) -> CityBucketTable:
    return CityBucketTable(spark, path, _SCHEMA)


def line_states(statuses: DataFrame) -> DataFrame:
    """Return each line's first-seen time and the worst severity and reasons in its latest snapshot.

    Each task first reduces its partition to the distinct statuses of each line's latest snapshot.
    This keeps duplicates from accumulating in one task, however often a snapshot was delivered.
    """
    valid_df = drop_invalid_timestamps(statuses).select(
        *LINE, "ingested_at", "snapshot_id", "severity", "is_disrupted", "reason"
    )
    latest_per_task_df = _filter_latest_snapshot(
        valid_df.withColumn("task", F.spark_partition_id()), "task"
    )
    latest_df = (
        _filter_latest_snapshot(latest_per_task_df.distinct())
        .groupBy(*LINE, F.col("ingested_at").alias("last_seen"), "snapshot_id")
        .agg(
            F.min("severity").alias("severity"),
            F.bool_or("is_disrupted").alias("is_disrupted"),
            F.sort_array(F.collect_set("reason")).alias("reasons"),
        )
    )
    return (
        valid_df.groupBy(*LINE)
        .agg(F.min("ingested_at").alias("first_seen"))
        .join(latest_df, LINE)
    )


def merge_line_status(statuses: DataFrame, table_path: str) -> None:
    """Upsert a batch of silver status rows into the current status table.

    The merge keeps the earliest `first_seen` and the latest state, so it is idempotent and
    independent of batch order. A late-arriving snapshot never overwrites newer state.
    """
    table = current_status_table(statuses.sparkSession, table_path)
    table.upsert(table.with_bucket(line_states(statuses)), _merge_states)


def current_line_status_merge(
    spark: SparkSession, data_dir: str, second_batch_from: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Merge all snapshots in two batches, split by landing time, and return current statuses."""
    statuses = Dataset(spark, data_dir).status_rows(["reason"])
    is_first_batch = F.col("landed_at") < instant_literal(second_batch_from)
    path = scratch_path(spark, "current-status")
    merge_line_status(statuses.filter(is_first_batch), path)
    merge_line_status(statuses.filter(~is_first_batch), path)
    return current_status_table(spark, path).read().drop("city_bucket")


def _filter_latest_snapshot(statuses: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep each line's latest snapshot. Spark also applies this rank filter before the shuffle."""
    line_window = Window.partitionBy(*LINE, *extra_keys)
    recency_rank = F.rank().over(
        line_window.orderBy(F.desc("ingested_at"), F.desc("snapshot_id"))
    )
    return (
        statuses.withColumn("recency", recency_rank)
        .filter("recency = 1")
        .drop("recency")
    )


def _merge_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    merged_df = (
        stored.unionByName(incoming)
        .groupBy(*LINE, "city_bucket")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct(*_STATE_COLUMNS)).alias("state"),
        )
    )
    return merged_df.select(*LINE, "first_seen", "state.*", "city_bucket")
