"""Land API responses in the bronze zone as JSON envelopes, partitioned by hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.functions.object_keys import FOLDER_LEVELS, key_folders, object_key
from railgauge.operators.envelopes import (
    ENVELOPE_KEY,
    FETCH_ORDER,
    with_envelope_header,
    build_envelopes,
)
from railgauge.operators.rows import get_latest_per_key, union_all
from railgauge.session import map_concurrently
from railgauge.sources.feeds import FEEDS, FORECAST, TRANSIT_FEEDS, Feed
from railgauge.storage.scratch import scratch_path
from railgauge.storage.tables import PartitionedTable

_HOUR_FILE_SCHEMA = "body string, year string, month string, day string, hour string"
_REPORT_COLUMNS = ["city_id", "object_key", "response_id", "ingested_at", "source"]


def land_feeds(
    responses: DataFrame, bronze_root: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Upsert the valid responses for `feeds` and return their envelopes, read back from bronze.

    Envelopes are deduplicated by city and object key, keeping the latest fetch across all runs.
    Only hour partitions with changes are rewritten, and their other keys are preserved.
    """
    spark = responses.sparkSession
    return union_all(
        map_concurrently(
            spark, lambda feed: _land_feed(responses, bronze_root, feed), feeds
        )
    )


def land_transit_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all line-status and disruption responses and return the record count per envelope."""
    responses = Dataset(spark, data_dir).api_responses()
    landed = land_feeds(responses, scratch_path(spark, "bronze"), TRANSIT_FEEDS)
    return landed.select(*_REPORT_COLUMNS, "data_type", "record_count")


def land_weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all forecast responses and return the number of forecast hours per envelope."""
    responses = Dataset(spark, data_dir).api_responses()
    landed = land_feeds(responses, scratch_path(spark, "bronze"), [FORECAST])
    parsed_body = F.from_json(
        "body", "records struct<hourly: struct<time: array<string>>>"
    )
    forecast_hours = F.array_size(parsed_body["records"]["hourly"]["time"])
    return landed.select(*_REPORT_COLUMNS, forecast_hours.alias("forecast_hours"))


def _land_feed(responses: DataFrame, bronze_root: str, feed: Feed) -> DataFrame:
    table = PartitionedTable(
        responses.sparkSession,
        f"{bronze_root}/{feed.prefix}",
        _HOUR_FILE_SCHEMA,
        FOLDER_LEVELS,
        file_format="text",
    )
    envelopes = build_envelopes(responses, feed)
    if table.exists():
        partition_columns = key_folders(object_key(F.lit(feed.prefix), "scheduled_at"))
        partitions = table.partitions_of(responses.withColumns(partition_columns))
        table.upsert(
            _filter_newer_envelopes(envelopes, table.read_partitions(partitions)),
            _merge_envelopes,
        )
        stored = table.read_partitions(partitions)
    else:
        stored = table.upsert(envelopes, _merge_envelopes)
    return with_envelope_header(stored).join(
        responses.select("response_id").distinct(), "response_id", "left_semi"
    )


def _filter_newer_envelopes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep only new or more recent envelopes, so unchanged hour partitions are not rewritten."""
    fetch_order = F.struct(*FETCH_ORDER)
    stored_versions = with_envelope_header(stored).select(
        *ENVELOPE_KEY, fetch_order.alias("landed")
    )
    joined = incoming.join(stored_versions, ENVELOPE_KEY, "left")
    return joined.filter(F.isnull("landed") | (fetch_order > F.col("landed"))).drop(
        "landed"
    )


def _merge_envelopes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    envelopes = (
        with_envelope_header(stored).select(*incoming.columns).unionByName(incoming)
    )
    return get_latest_per_key(envelopes, ENVELOPE_KEY, FETCH_ORDER)
