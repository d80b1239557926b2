"""Update silver incrementally as files land, instead of reprocessing the whole day every hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.functions.json_text import is_json_object
from railgauge.functions.times import instant_literal, utc_date
from railgauge.operators.envelopes import parse_documents
from railgauge.operators.status import status_rows
from railgauge.operators.weather import (
    get_latest_weather,
    weather_rows,
    drop_superseded_forecasts,
)
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.bronze import stream_bronze
from railgauge.sources.feeds import FORECAST, LINE_STATUS
from railgauge.storage.gold import WEATHER_HOURS_SCHEMA
from railgauge.storage.silver import STATUS_SCHEMA
from railgauge.storage.tables import DailyTable
from railgauge.streaming.job import StreamJob

_CORRUPT_FILES_SCHEMA = """
    city_id bigint, object_key string, landed_at timestamp, body string, partition_date date
"""


def status_table(job: StreamJob) -> DailyTable:
    return job.daily_table("line_status", STATUS_SCHEMA)


def corrupt_files_table(job: StreamJob) -> DailyTable:
    return job.daily_table("corrupt_files", _CORRUPT_FILES_SCHEMA)


def weather_hours_table(job: StreamJob) -> DailyTable:
    return job.daily_table("weather_hours", WEATHER_HOURS_SCHEMA)


def start_status_append(
    bronze_df: DataFrame, job: StreamJob, rules: Rules = DEFAULT_RULES
) -> list[StreamingQuery]:
    """Append rows from incoming line-status files to silver and quarantine corrupt files.

    `bronze_df` comes from `stream_bronze`. Each file is partitioned by the date in its object key,
    however late it arrives. Both queries are stateless and require no shuffle.
    """
    status_df = status_rows(parse_documents(bronze_df, LINE_STATUS), rules)
    corrupt_df = bronze_df.filter(~is_json_object(F.col("body")))
    return [
        job.start_appending(status_df, status_table(job)),
        job.start_appending(corrupt_df, corrupt_files_table(job)),
    ]


def start_weather_upsert(
    snapshots: DataFrame,
    job: StreamJob,
    rules: Rules = DEFAULT_RULES,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Upsert the latest weather per city and hour, excluding hours after `as_of` if it is set.

    The newer of the existing and incoming rows is kept, so arrival order and replays do not affect
    the result.
    """
    table = weather_hours_table(job)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        cutoff = as_of and instant_literal(as_of)
        weather_df = weather_rows(drop_superseded_forecasts(batch_df), cutoff, rules)
        updates_df = weather_df.withColumn(
            "partition_date", utc_date("hour_utc")
        ).select(*table.schema.names)
        table.upsert(
            updates_df,
            lambda existing_df, incoming_df: get_latest_weather(
                existing_df.unionByName(incoming_df)
            ),
        )

    return job.start_batches(snapshots, "weather_hours", upsert_batch)


def stream_status_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of `bronze_files` into the silver status table and return its contents."""
    job = StreamJob.in_scratch(spark)
    bronze_df = stream_bronze(
        spark, Dataset(spark, data_dir).path("bronze_files"), LINE_STATUS
    )
    job.wait_for(*start_status_append(bronze_df, job))
    return status_table(job).read().drop("snapshot_id")


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Stream all forecast snapshots and return the latest weather per city and hour."""
    job = StreamJob.in_scratch(spark)
    snapshots = Dataset(spark, data_dir).snapshot_stream(FORECAST)
    start_weather_upsert(snapshots, job, as_of=as_of).awaitTermination()
    return weather_hours_table(job).read().drop("position", "partition_date")
