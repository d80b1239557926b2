"""Streaming alerts for lines that are disrupted during or shortly after heavy rain."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.functions.times import add_hours, instant_literal, utc_date, utc_hour
from railgauge.operators.envelopes import drop_invalid_timestamps
from railgauge.operators.rows import union_all
from railgauge.operators.status import CITY_HOUR_KEY, LINE, LINE_HOUR_KEY, status_rows
from railgauge.operators.weather import weather_rows
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.feeds import FORECAST, SEVERITY_ONLY_FEED
from railgauge.storage.tables import DailyTable
from railgauge.streaming.job import StreamJob

# Also used by the state table, where a row is a disrupted line or, with a null line_id, city rain.
_ALERTS_SCHEMA = """
    city_id bigint, line_id string, hour_utc timestamp, worst_severity int,
    max_precipitation_mm double, last_rain_hour timestamp, partition_date date
"""


def rain_alerts_table(job: StreamJob) -> DailyTable:
    return job.daily_table("rain_alerts", _ALERTS_SCHEMA)


def start_rain_alerts(
    status_snapshots: DataFrame,
    weather_snapshots: DataFrame,
    job: StreamJob,
    hours_after_rain: int = 2,
    rules: Rules = DEFAULT_RULES,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Maintain one alert per line-hour that is disrupted within `hours_after_rain` of heavy rain.

    Late data is never dropped, so a stream-stream join could never evict its state. Instead, both
    streams are upserted into a date-partitioned state table, and each batch recomputes the join
    only for the dates it changed. If `as_of` is set, rain after that time is excluded.
    """
    alerts_table = rain_alerts_table(job)
    state_table = job.daily_table("rain_evidence", _ALERTS_SCHEMA)
    cutoff = as_of and instant_literal(as_of)
    weather_df = weather_rows(drop_invalid_timestamps(weather_snapshots), cutoff, rules)
    streams = [
        _extract_disrupted_lines(status_snapshots, rules),
        _extract_heavy_rain_hours(weather_df, hours_after_rain),
    ]
    events_df = union_all(streams).withColumn("partition_date", utc_date("hour_utc"))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updated_df = state_table.upsert(batch_df, _merge_alert_state)
        alerts_table.overwrite_partitions(
            alerts_table.cluster(_join_disruptions_with_rain(updated_df))
        )

    return job.start_batches(events_df, alerts_table.name, process_batch)


def stream_rain_disruption_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Stream all status and weather snapshots and return the final rain alerts."""
    job = StreamJob.in_scratch(spark)
    dataset = Dataset(spark, data_dir)
    status_df, forecast_df = map(
        dataset.snapshot_stream, (SEVERITY_ONLY_FEED, FORECAST)
    )
    start_rain_alerts(status_df, forecast_df, job, as_of=as_of).awaitTermination()
    return rain_alerts_table(job).read().drop("partition_date")


def _extract_disrupted_lines(snapshots: DataFrame, rules: Rules) -> DataFrame:
    disrupted_df = status_rows(drop_invalid_timestamps(snapshots), rules).filter(
        "is_disrupted"
    )
    return disrupted_df.select(
        *LINE,
        utc_hour("ingested_at").alias("hour_utc"),
        F.col("severity").alias("worst_severity"),
    )


def _extract_heavy_rain_hours(df: DataFrame, hours_after: int) -> DataFrame:
    """Expand heavy rain reported for a snapshot's ingestion hour over `hours_after` more hours."""
    rain_df = df.filter(
        F.col("is_heavy_rain") & (F.col("hour_utc") == utc_hour("ingested_at"))
    )
    return rain_df.withColumn(
        "delay", F.expr(f"explode(sequence(0, {hours_after}))")
    ).select(
        "city_id",
        add_hours("hour_utc", F.col("delay")).alias("hour_utc"),
        F.col("precipitation_mm").alias("max_precipitation_mm"),
        F.col("hour_utc").alias("last_rain_hour"),
    )


def _merge_alert_state(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return (
        stored.unionByName(incoming)
        .groupBy(*LINE_HOUR_KEY, "partition_date")
        .agg(
            F.expr("min(worst_severity) AS worst_severity"),
            F.expr("max(max_precipitation_mm) AS max_precipitation_mm"),
            F.expr("max(last_rain_hour) AS last_rain_hour"),
        )
    )


def _join_disruptions_with_rain(state_df: DataFrame) -> DataFrame:
    rain_columns = ["max_precipitation_mm", "last_rain_hour"]
    rain_df = state_df.filter("line_id IS NULL").select(*CITY_HOUR_KEY, *rain_columns)
    return (
        state_df.filter("line_id IS NOT NULL")
        .drop(*rain_columns)
        .join(rain_df, CITY_HOUR_KEY)
    )
