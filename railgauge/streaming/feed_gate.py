"""Emit a readiness signal for each city-hour once all three feeds arrive within the deadline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.dataset import Dataset
from railgauge.operators.arrivals import (
    ARRIVAL_COLUMNS,
    complete_at,
    deliveries,
    first_arrival_aggs,
)
from railgauge.operators.rows import union_all
from railgauge.operators.status import CITY_HOUR_KEY
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.feeds import FEEDS, Feed
from railgauge.streaming.job import BatchLog, StreamJob

_HOUR_KEY = [*CITY_HOUR_KEY, "partition_date"]
_ARRIVALS_SCHEMA = """
    city_id bigint, hour_utc timestamp, status_at timestamp, disruptions_at timestamp,
    weather_at timestamp
"""


def ready_signals_log(job: StreamJob) -> BatchLog:
    return job.batch_log("ready_hours", f"{_ARRIVALS_SCHEMA}, ready_at timestamp")


def start_feed_gate(
    streams: Mapping[Feed, DataFrame], job: StreamJob, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append one signal per ready city-hour, in the micro-batch where its last feed arrives.

    Arrivals are tracked in a date-partitioned table rather than in watermarked state. This lets a
    stream lag the others by any amount, and each batch touches only the dates it contains.
    """
    signals_log = ready_signals_log(job)
    arrivals_table = job.daily_table(
        "feed_arrivals",
        f"{_ARRIVALS_SCHEMA}, ready_in_batch bigint, partition_date date",
    )
    on_time_df = deliveries(streams).filter(
        F.col("landed_at") <= rules.deadline("hour_utc")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = arrivals_table.upsert(
            batch_df.groupBy(*_HOUR_KEY).agg(*first_arrival_aggs()),
            lambda existing_df, incoming_df: _merge_arrivals(
                existing_df, incoming_df, batch_id
            ),
        )
        newly_ready_df = arrivals_df.filter(F.col("ready_in_batch") == batch_id)
        signals_log.append(
            newly_ready_df.withColumn("ready_at", complete_at()), batch_id
        )

    return job.start_batches(
        on_time_df.select(*_HOUR_KEY, "feed", "landed_at"),
        signals_log.name,
        process_batch,
    )


def stream_feed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three snapshot tables and return the city-hours signalled as ready."""
    job = StreamJob.in_scratch(spark)
    dataset = Dataset(spark, data_dir)
    streams = {feed: dataset.snapshot_stream(feed) for feed in FEEDS}
    start_feed_gate(streams, job).awaitTermination()
    return ready_signals_log(job).entries()


def _merge_arrivals(
    existing_df: DataFrame, incoming_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge arrivals, recording the batch that completed each hour so replays are idempotent."""
    min_aggs = [
        F.min(name).alias(name)
        for name in (*ARRIVAL_COLUMNS.values(), "ready_in_batch")
    ]
    merged_df = union_all([existing_df, incoming_df]).groupBy(*_HOUR_KEY).agg(*min_aggs)
    ready_batch_id = F.when(complete_at().isNotNull(), batch_id)
    return merged_df.withColumn(
        "ready_in_batch", F.coalesce("ready_in_batch", ready_batch_id)
    )
