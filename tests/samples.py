"""Builders for small test inputs. All generated values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railgauge.operators.envelopes import parse_snapshots
from railgauge.sources import schemas
from railgauge.sources.feeds import FEEDS, Feed

TABLE_SCHEMAS = {
    "api_responses": schemas.API_RESPONSES_SCHEMA,
    "bronze_files": schemas.BRONZE_FILES_SCHEMA,
    "weather_archive": schemas.RAW_WEATHER_ARCHIVE_SCHEMA,
    **{feed.snapshot_table: schemas.snapshots(feed.records_type) for feed in FEEDS},
}


def utc(iso_timestamp: str) -> datetime:
    """Parse an ISO timestamp as a timezone-aware UTC datetime for input rows."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def clock(iso_timestamp: str) -> datetime:
    """Parse a naive datetime, matching how `records` returns UTC and local timestamps."""
    return datetime.fromisoformat(iso_timestamp)


def line(
    line_id: str | None, *severities: object, reason: str | None = None, **overrides
) -> dict:
    statuses = [
        {
            "id": 0,
            "statusSeverity": severity,
            "statusSeverityDescription": "-",
            "reason": reason,
        }
        for severity in severities
    ]
    return {
        "id": line_id,
        "name": "Line",
        "modeName": "metro",
        "lineStatuses": statuses,
        **overrides,
    }


def hourly(start_hour: str, hours: int, **overrides: list | None) -> dict:
    """Build an hourly weather payload with every measure set to 1 unless overridden."""
    timestamps = (clock(start_hour) + timedelta(hours=n) for n in range(hours))
    defaults = {field.name: [1] * hours for field in schemas.HOURLY_FIELDS}
    return {
        "hourly": {
            **defaults,
            "time": [f"{timestamp:%Y-%m-%dT%H:%M}" for timestamp in timestamps],
            **overrides,
        }
    }


def snapshot(
    snapshot_id: int, scheduled_iso: str, records: object, **overrides
) -> dict:
    """Build a snapshot row for city 1 that landed one minute after its scheduled time."""
    scheduled_at = utc(scheduled_iso)
    return {
        "snapshot_id": snapshot_id,
        "city_id": 1,
        "folder_hour": scheduled_at.replace(minute=0, second=0, microsecond=0),
        "landed_at": scheduled_at + timedelta(minutes=1),
        "ingested_at": scheduled_at.isoformat(),
        "record_count": len(records) if isinstance(records, list) else None,
        "records": records,
        **overrides,
    }


def make_response(
    response_id: int, feed: Feed, scheduled_iso: str, payload: object, **overrides
) -> dict:
    """Build a successful API response row for city 1. A string payload is used as the raw body."""
    return {
        "response_id": response_id,
        "city_id": 1,
        "feed": feed.name,
        "scheduled_at": utc(scheduled_iso),
        "attempt": 1,
        "fetched_at": utc(scheduled_iso) + timedelta(minutes=1),
        "http_status": 200,
        "body": payload if isinstance(payload, str) else json.dumps(payload),
        **overrides,
    }


def make_object_key(feed: Feed, scheduled_iso: str) -> str:
    return f"{feed.prefix}/{utc(scheduled_iso):year=%Y/month=%m/day=%d/hour=%H/%Y%m%d_%H%M%S}.json"


def make_bronze_file(
    feed: Feed, scheduled_iso: str, records: object, **overrides
) -> dict:
    """Build a bronze file row for city 1 that landed one minute after its scheduled time."""
    return {
        "file_id": 0,
        "city_id": 1,
        "object_key": make_object_key(feed, scheduled_iso),
        "landed_at": utc(scheduled_iso) + timedelta(minutes=1),
        "body": json.dumps(
            {"ingested_at": utc(scheduled_iso).isoformat(), "records": records}
        ),
        **overrides,
    }


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def opened(spark: SparkSession, feed: Feed, *snapshots: Mapping) -> DataFrame:
    return parse_snapshots(make_df(spark, feed.snapshot_table, *snapshots))


def add_parquet_file(
    data_dir: Path, table: str, rows: Iterable[Mapping] | pa.Table
) -> str:
    """Add one Parquet file to a table's directory and return the directory path."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(table_dir)


def write_loose_files(root: str, *files: Mapping, city_folders: bool = True) -> None:
    for file in files:
        base_dir = (
            Path(root, f"city_id={file['city_id']}") if city_folders else Path(root)
        )
        path = base_dir / file["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(file["body"])
