"""Alerts for lines that become disrupted or recover.

A *reading* is a line's minimum severity value in one snapshot. Readings are processed in arrival
order, and any that is not newer than all previous ones (a duplicate, a rerun or an out-of-order
snapshot) is ignored. A line's state is therefore its *latest reading*: the one with the newest
timestamp so far, with ties broken by earliest arrival. Readings are structs that sort latest
first, which makes the state a running minimum that Spark can compute from partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.dataset import Dataset
from railgauge.functions.times import utc_date
from railgauge.operators.envelopes import drop_invalid_timestamps, deduplicate_snapshots
from railgauge.operators.rows import union_all
from railgauge.operators.spreading import spread
from railgauge.operators.status import LINE, status_rows
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.feeds import SEVERITY_ONLY_FEED
from railgauge.storage.tables import PartitionedTable
from railgauge.streaming.job import BatchLog, StreamJob

_ALERTS_SCHEMA = """
    city_id bigint, line_id string, ingested_at timestamp, snapshot_id bigint, alert string,
    severity int, previous_severity int
"""
_LATEST_READINGS_SCHEMA = """
    city_id bigint, line_id string,
    reading struct<
        age: bigint, batch_id: bigint, landed_at: timestamp, snapshot_id: bigint, severity: int
    >,
    turn int
"""
_LINE_DAY_KEY = [*LINE, "day"]


def status_alerts(job: StreamJob) -> BatchLog:
    return job.batch_log("status_alerts", _ALERTS_SCHEMA)


def start_status_alerts(
    snapshots: DataFrame, job: StreamJob, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append each alert once. Lines start as not disrupted, and their state never expires.

    State alternates between two partitions: each batch reads the one written by the previous batch
    and writes once to the other. A replayed batch therefore starts from its original state.
    """
    alerts_log = status_alerts(job)
    state_table = PartitionedTable(
        job.spark, job.path("line_states"), _LATEST_READINGS_SCHEMA, ["turn"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_partition = batch_id % 2
        previous_state_df = (
            state_table.read().filter(F.col("turn") != write_partition).drop("turn")
        )
        # Reuse one shuffle for the daily aggregation and the comparison. A backlog gets more tasks.
        readings = _extract_readings(
            deduplicate_snapshots(batch_df), batch_id
        ).repartition(*_LINE_DAY_KEY)
        readings = spread(readings, *_LINE_DAY_KEY)
        with_previous_df = _with_previous(
            readings, _get_latest_readings(readings, *_LINE_DAY_KEY), previous_state_df
        )
        # The alert and state tables need only status changes and each day's last reading.
        updates_df = with_previous_df.filter(
            _is_status_change(rules) | F.col("ends_day")
        ).persist()
        try:
            # Rebalance to avoid small files, as Spark does not coalesce cached partitions.
            alerts_log.append(
                _build_change_alerts(updates_df, rules).hint("rebalance"), batch_id
            )
            latest_df = updates_df.select(
                *LINE, F.least("reading", "previous").alias("reading")
            )
            state_df = _get_latest_readings(
                union_all([previous_state_df, latest_df]), *LINE
            )
            state_table.overwrite_partitions(
                state_df.withColumn("turn", F.lit(write_partition))
            )
        finally:
            updates_df.unpersist()

    return job.start_batches(snapshots, alerts_log.name, process_batch)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all status snapshots and return the emitted alerts."""
    job = StreamJob.in_scratch(spark)
    snapshots = Dataset(spark, data_dir).snapshot_stream(SEVERITY_ONLY_FEED)
    start_status_alerts(snapshots, job).awaitTermination()
    return status_alerts(job).entries()


def _extract_readings(snapshots: DataFrame, batch_id: int) -> DataFrame:
    """Return one row per status.

    A line's worst status in a snapshot sorts first, so the others are treated as duplicates.
    """
    reading_expr = f"""
        struct(
            -unix_micros(ingested_at) AS age,
            {batch_id}L AS batch_id,
            landed_at,
            snapshot_id,
            severity
        ) AS reading
    """
    status_df = status_rows(drop_invalid_timestamps(snapshots)).filter(
        F.isnotnull("city_id")
    )
    return status_df.select(
        *LINE, utc_date("landed_at").alias("day"), F.expr(reading_expr)
    )


def _get_latest_readings(readings: DataFrame, *key) -> DataFrame:
    return readings.groupBy(*key).agg(F.min("reading").alias("reading"))


def _with_previous(
    readings: DataFrame, daily: DataFrame, earlier: DataFrame
) -> DataFrame:
    """Add a `previous` column with the line's state just before each reading arrived.

    Readings are windowed by line and arrival date, limiting each window partition to one line-day.
    Each day starts from the latest reading across `earlier` batches and preceding days. `ends_day`
    flags the last reading of each line-day.
    """

    def get_latest_preceding(window: WindowSpec) -> Column:
        return F.min("reading").over(window.rowsBetween(Window.unboundedPreceding, -1))

    day_window = Window.partitionBy(*LINE).orderBy("day")
    arrival_window = Window.partitionBy(*_LINE_DAY_KEY).orderBy(
        "landed_at", "snapshot_id", "severity"
    )
    day_start_df = union_all([earlier, daily]).select(
        *_LINE_DAY_KEY, get_latest_preceding(day_window).alias("carried")
    )
    intraday_df = readings.select("*", "reading.*").select(
        *readings.columns,
        get_latest_preceding(arrival_window).alias("same_day"),
        F.isnull(F.lead("age").over(arrival_window)).alias("ends_day"),
    )
    return intraday_df.join(day_start_df, _LINE_DAY_KEY, "left").select(
        *readings.columns, F.least("carried", "same_day").alias("previous"), "ends_day"
    )


def _is_status_change(rules: Rules) -> Column:
    is_disrupted = rules.is_disrupted(F.col("reading.severity"))
    was_disrupted = rules.is_disrupted(F.col("previous.severity"))
    is_accepted = F.expr(
        "day IS NOT NULL AND (previous IS NULL OR reading.age < previous.age)"
    )
    return is_accepted & (is_disrupted != was_disrupted)


def _build_change_alerts(df: DataFrame, rules: Rules) -> DataFrame:
    is_disrupted = rules.is_disrupted(F.col("reading.severity"))
    return df.filter(_is_status_change(rules)).select(
        *LINE,
        F.expr("timestamp_micros(-reading.age) AS ingested_at"),
        "reading.snapshot_id",
        F.when(is_disrupted, "disrupted").otherwise("recovered").alias("alert"),
        "reading.severity",
        F.col("previous.severity").alias("previous_severity"),
    )
