"""Deduplicate disruption notices across snapshots and publish each one once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.dataset import Dataset
from railgauge.operators.notices import notice_rows
from railgauge.sources.feeds import DISRUPTIONS
from railgauge.streaming.job import BatchLog, StreamJob
from railgauge.streaming.sightings import aggregate_first_seen

_PUBLISHED_SCHEMA = """
    city_id bigint, notice_id string, snapshot_id bigint, landed_at timestamp, category string,
    description string
"""


def published_notices(job: StreamJob) -> BatchLog:
    return job.batch_log("published_notices", _PUBLISHED_SCHEMA)


def deduplicate_notices(notices_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each valid notice in the stream."""
    earliest_expr = (
        "min(struct(landed_at, snapshot_id, position, category, description)) AS first"
    )
    key = ["city_id", "notice_id"]
    return aggregate_first_seen(
        notices_df.filter("is_valid"), key, F.expr(earliest_expr)
    ).select(*key, "first.*")


def start_notice_publishing(snapshots: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append each new notice once. Deduplication state is stored in the checkpoint."""
    log = published_notices(job)
    return job.start_batches(
        deduplicate_notices(notice_rows(snapshots)), log.name, log.append
    )


def stream_new_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all disruption snapshots and return the published notices."""
    job = StreamJob.in_scratch(spark)
    snapshots = Dataset(spark, data_dir).snapshot_stream(DISRUPTIONS)
    start_notice_publishing(snapshots, job).awaitTermination()
    return published_notices(job).entries()
