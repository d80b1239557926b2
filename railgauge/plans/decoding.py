"""Decode the bronze zone into the snapshot tables used by audit, restatement and streaming jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from railgauge.dataset import Dataset
from railgauge.days import ALL_DAYS, Days
from railgauge.functions import json_text
from railgauge.functions.object_keys import key_hour
from railgauge.operators.rows import union_all, with_column_evaluated_once
from railgauge.operators.weather import hourly_array
from railgauge.session import map_concurrently
from railgauge.sources import schemas
from railgauge.sources.bronze import read_bronze, scan_bronze_files
from railgauge.sources.feeds import FEEDS, Feed, Feeds
from railgauge.storage.scratch import scratch_path
from railgauge.storage.tables import DailyTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DecodeReport:
    snapshots_per_day: dict[str, dict[date, int]]
    # Counts of files outside any hourly partition and files whose body is not a single JSON object.
    stray_files: int
    corrupt_files: int


def snapshot_table(spark: SparkSession, data_dir: str, feed: Feed) -> DailyTable:
    """Return a feed's snapshot table under `data_dir`, using the layout that `Dataset` reads."""
    schema = f"""
        snapshot_id bigint, city_id bigint, folder_hour timestamp, landed_at timestamp,
        {_header_fields(feed)}, records {feed.records_type}, partition_date date
    """
    return DailyTable(spark, Dataset(spark, data_dir).path(feed.snapshot_table), schema)


def decode_bronze(
    spark: SparkSession,
    bronze_root: str,
    out_dir: str,
    days: Days,
    feeds: Feeds = FEEDS,
) -> DecodeReport:
    """Overwrite `days` in the three snapshot tables under `out_dir` with one snapshot per file.

    No cleaning is applied: duplicates, misplaced files and invalid timestamps are kept. Values of
    the wrong type become null, except numeric severities, which are cast to strings. Corrupt files
    and files outside any hourly partition are counted but not loaded.
    """

    def decode_feed(feed: Feed) -> tuple[dict[date, int], int]:
        table = snapshot_table(spark, out_dir, feed)
        observation = Observation()
        decoded_df = _decode_documents(
            read_bronze(spark, bronze_root, [feed], days), feed
        )
        observed_df = table.cluster_days(decoded_df, days).observe(
            observation, F.count_if("is_corrupt").alias("corrupt")
        )
        table.replace_days(days, observed_df.filter("NOT is_corrupt"))
        return table.rows_per_day(days), observation.get.get("corrupt", 0)

    snapshot_counts, corrupt_counts = zip(
        *map_concurrently(spark, decode_feed, feeds), strict=True
    )
    is_unpartitioned = key_hour(F.col("object_key"), feeds.prefixes).isNull()
    unpartitioned_count = (
        scan_bronze_files(spark, bronze_root, feeds, days)
        .filter(is_unpartitioned)
        .count()
    )
    counts_by_feed = {
        feed.name: daily_counts
        for feed, daily_counts in zip(feeds, snapshot_counts, strict=True)
    }
    report = DecodeReport(counts_by_feed, unpartitioned_count, sum(corrupt_counts))
    log.info("decoded %s into %s: %s", bronze_root, out_dir, report)
    return report


def bronze_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all of `bronze_files` and return each snapshot's entry and non-null value counts."""
    out_dir = scratch_path(spark, "snapshots")
    decode_bronze(
        spark, Dataset(spark, data_dir).path("bronze_files"), out_dir, ALL_DAYS
    )

    def summarise_feed(feed: Feed, entries: Column, *value_arrays: Column) -> DataFrame:
        non_null_count = sum(
            F.coalesce(F.array_size(F.array_compact(array)), F.lit(0))
            for array in value_arrays
        )
        snapshots = snapshot_table(spark, out_dir, feed).read()
        return snapshots.select(
            F.lit(feed.name).alias("feed"),
            "*",
            F.array_size(entries).cast("bigint").alias("entries"),
            non_null_count.cast("bigint").alias("filled_values"),
        ).drop("records", "partition_date")

    records = F.col("records")
    measure_fields = (*schemas.WEATHER_FIELDS, schemas.HUMIDITY_FIELD)
    severities = F.flatten(F.array_compact("records.lineStatuses"))[
        schemas.SEVERITY_FIELD.name
    ]
    times, *measure_arrays = (
        hourly_array(field.name) for field in (schemas.TIME_FIELD, *measure_fields)
    )
    return union_all(
        [
            summarise_feed(FEEDS.line_status, records, severities),
            summarise_feed(FEEDS.disruptions, records, records),
            summarise_feed(FEEDS.forecast, times, *measure_arrays),
        ]
    )


def _header_fields(feed: Feed) -> str:
    list_fields = ", data_type string, record_count bigint" if feed.returns_list else ""
    return f"ingested_at string, source string{list_fields}"


def _decode_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    keep_raw_json = feed.records_type == schemas.NOTICE_RECORDS_TYPE
    schema_ddl = _header_fields(feed) + (
        "" if keep_raw_json else f", records {feed.records_type}"
    )
    # Parse as variant to preserve the JSON type; a string field would coerce any value to text.
    parsed = json_text.parse_json_object(
        F.col("body"), schema_ddl.replace("string", "variant")
    )
    envelope = json_text.map_fields(
        parsed, StructType.fromDDL(schema_ddl), _cast_variants_to_strings
    )

    folder_hour = key_hour(F.col("object_key"), [feed.prefix])
    with_hour_df = with_column_evaluated_once(
        documents, "folder_hour", folder_hour
    ).filter("folder_hour IS NOT NULL")
    decoded_df = with_column_evaluated_once(
        with_hour_df, "envelope", envelope
    ).selectExpr(
        "*", "envelope.*", "file_id AS snapshot_id", "envelope IS NULL AS is_corrupt"
    )
    if keep_raw_json:
        decoded_df = decoded_df.withColumn(
            "records", json_text.extract_json_elements(F.col("body"), "records")
        )
    return decoded_df.drop("body", "envelope")


def _cast_variants_to_strings(value: Column, field: StructField) -> Column:
    """Recursively convert variants to strings wherever `field` declares a string type."""
    data_type = field.dataType
    if "string" not in data_type.simpleString():
        return value
    if isinstance(data_type, StructType):
        return json_text.map_fields(value, data_type, _cast_variants_to_strings)
    if isinstance(data_type, ArrayType):
        element_field = StructField(field.name, data_type.elementType)
        return F.transform(
            value, lambda element: _cast_variants_to_strings(element, element_field)
        )
    if field.name == schemas.SEVERITY_FIELD.name:
        return F.coalesce(
            json_text.variant_number_to_string(value), json_text.variant_string(value)
        )
    return json_text.variant_string(value)
