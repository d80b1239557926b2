"""Wrap API responses in envelopes for the bronze zone, and parse stored envelopes.

Every flattening step takes *parsed* envelopes as input: `snapshot_id`, `city_id`,
`partition_date`, `ingested_at` as a timestamp (null if unparseable) and typed `records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.days import Days
from railgauge.functions.json_text import (
    is_json_object,
    json_array_size,
    extract_json_elements,
    to_single_line,
    parse_json_object,
)
from railgauge.functions.object_keys import key_folders, object_key
from railgauge.functions.times import format_instant, parse_instant, utc_date
from railgauge.operators.rows import with_column_evaluated_once
from railgauge.sources.feeds import Feed
from railgauge.sources.schemas import NOTICE_RECORDS_TYPE

MIN_HTTP_ERROR_STATUS = 400
# Envelopes are deduplicated per city and object key, keeping the latest by FETCH_ORDER.
ENVELOPE_KEY = ["city_id", "object_key"]
FETCH_ORDER = ["fetched_at", "response_id"]

# The first four fields identify the envelope on each line, since many cities share a file.
_HEADER_SCHEMA = """
    city_id bigint, object_key string, response_id bigint, fetched_at timestamp,
    ingested_at string, source string, data_type string, record_count bigint
"""
_RECORDS_FIELD = ',"records":'


def response_record_count(expects_list: Column) -> Column:
    """Return a response's record count (1 for a single object), or null if it is invalid.

    A valid response has a non-error status and a body that is one JSON value of the expected type.
    """
    body = F.col("body")
    size = F.when(expects_list, json_array_size(body)).when(is_json_object(body), 1)
    return F.when(F.col("http_status") < MIN_HTTP_ERROR_STATUS, size)


def build_envelopes(responses: DataFrame, feed: Feed) -> DataFrame:
    """Build a JSON line (`body`) per valid feed response, with key, order and partition columns.

    The response is embedded as text to preserve unknown fields and number formatting. The key
    and `ingested_at` come from the scheduled time, so a rerun overwrites the original run.
    """
    feed_responses = responses.filter(F.col("feed") == feed.name)
    counted = with_column_evaluated_once(
        feed_responses, "record_count", response_record_count(F.lit(feed.returns_list))
    )
    valid = counted.filter(F.col("record_count").isNotNull()).withColumn(
        "object_key", object_key(F.lit(feed.prefix), "scheduled_at")
    )
    list_fields = (
        [F.lit(feed.name).alias("data_type"), "record_count"]
        if feed.returns_list
        else []
    )
    header = F.struct(
        "city_id",
        "object_key",
        "response_id",
        format_instant("fetched_at").alias("fetched_at"),
        format_instant("scheduled_at").alias("ingested_at"),
        F.lit(feed.source).alias("source"),
        *list_fields,
    )
    json_prefix = F.rtrim(F.to_json(header), F.lit("}"))
    line = F.concat(
        json_prefix, F.lit(_RECORDS_FIELD), to_single_line(F.col("body")), F.lit("}")
    )
    partition_columns = [
        value.alias(level) for level, value in key_folders("object_key").items()
    ]
    return valid.select(
        *ENVELOPE_KEY, *FETCH_ORDER, line.alias("body"), *partition_columns
    )


def with_envelope_header(lines: DataFrame) -> DataFrame:
    """Add the header fields of JSON lines from `build_envelopes`, without parsing their records."""
    header_text = F.concat(F.substring_index("body", _RECORDS_FIELD, 1), F.lit("}"))
    return lines.select(
        "*", F.inline(F.array(F.from_json(header_text, _HEADER_SCHEMA)))
    )


def parse_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Parse bronze documents. `is_corrupt` flags bodies that are not a single JSON object.

    `snapshot_id` is a hash of the document's city and key, so it is stable across storage layouts.
    """
    if feed.records_type == NOTICE_RECORDS_TYPE:
        schema = "ingested_at string"
        records = F.when(
            F.isnotnull("envelope"), extract_json_elements(F.col("body"), "records")
        )
    else:
        schema = f"ingested_at string, records {feed.records_type}"
        records = F.col("envelope.records")
    parsed = with_column_evaluated_once(
        documents, "envelope", parse_json_object(F.col("body"), schema)
    )
    return parsed.withColumns(
        {
            "snapshot_id": F.xxhash64("city_id", "object_key"),
            "is_corrupt": F.col("envelope").isNull(),
            "ingested_at": parse_instant(F.col("envelope.ingested_at")),
            "records": records,
        }
    ).drop("body", "envelope")


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse snapshot table rows, keeping the raw timestamp string in `ingested_at_text`."""
    return snapshots.withColumns(
        {
            "ingested_at_text": F.col("ingested_at"),
            "ingested_at": parse_instant(F.col("ingested_at")),
            "partition_date": utc_date("folder_hour"),
        }
    )


def filter_by_folder_date(snapshots: DataFrame, days: Days) -> DataFrame:
    """Filter on the stored `folder_hour`, not the derived date, to allow predicate pushdown."""
    return snapshots.filter(days.holds_instant(F.col("folder_hour")))


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by `snapshot_id`. Run before flattening to shuffle only one row per envelope.

    Equivalent to `dropDuplicates`, but Spark rewrites that separately for each plan branch that
    reads it, and then recomputes the stages that the branches share.
    """
    aggs = [
        F.first(name).alias(name) for name in snapshots.columns if name != "snapshot_id"
    ]
    return snapshots.groupBy("snapshot_id").agg(*aggs).select(*snapshots.columns)


def snapshot_partition_key() -> Column:
    """Return a repartition key for parsed envelopes that co-locates a city's hourly snapshots.

    These are highly redundant, so they compress and deduplicate well together. A city polled more
    often gets a key per minute of the hour. Snapshots without a timestamp are hashed individually.
    """
    return F.xxhash64("city_id", F.coalesce(F.minute("ingested_at"), "snapshot_id"))


def drop_invalid_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows whose `ingested_at` could not be parsed."""
    return df.filter(F.col("ingested_at").isNotNull())
