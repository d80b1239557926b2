"""Explicit schemas for all inputs, and mappings from feed fields to silver columns.

Schemas are never inferred: inference reads the data twice, and would drop the reason column on
days when no line reports a reason.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A feed field's JSON name, silver column name and data type."""

    name: str
    column: str
    type: str


LINE_FIELDS = (
    Field("id", "line_id", "string"),
    Field("name", "line_name", "string"),
    Field("modeName", "mode_name", "string"),
)
# Read as a string to distinguish invalid values from missing ones.
SEVERITY_FIELD = Field("statusSeverity", "severity_text", "string")
STATUS_FIELDS = (
    Field("id", "status_id", "bigint"),
    SEVERITY_FIELD,
    Field("statusSeverityDescription", "severity_description", "string"),
    Field("reason", "reason", "string"),
)
# Status columns that no row-level rule depends on. Readers may omit any of them.
STATUS_DETAILS = (
    "line_name",
    "mode_name",
    "status_id",
    "severity_description",
    "reason",
)

WEATHER_FIELDS = (
    Field("temperature_2m", "temperature_c", "double"),
    Field("precipitation", "precipitation_mm", "double"),
    Field("wind_speed_10m", "wind_speed_kmh", "double"),
    Field("visibility", "visibility_m", "double"),
    Field("weather_code", "weather_code", "bigint"),
    Field("cloud_cover", "cloud_cover_pct", "double"),
)
TIME_FIELD = Field("time", "time_text", "string")
HUMIDITY_FIELD = Field("relative_humidity_2m", "humidity_pct", "double")
HOURLY_FIELDS = (TIME_FIELD, *WEATHER_FIELDS, HUMIDITY_FIELD)

WEATHER_MEASURES = tuple(field.column for field in WEATHER_FIELDS)
CONTINUOUS_MEASURES = tuple(
    field.column for field in WEATHER_FIELDS if field.type == "double"
)
# Measures used for forecast verification and by the simplest models.
MAIN_MEASURES = ("temperature_c", "precipitation_mm", "wind_speed_kmh")

NOTICE_RECORDS_TYPE = "array<string>"
WEATHER_RECORDS_TYPE = "struct<hourly: struct<{}>>".format(
    ", ".join(f"{field.name}: array<{field.type}>" for field in HOURLY_FIELDS)
)

API_RESPONSES_SCHEMA = """
    response_id bigint, city_id bigint, feed string, scheduled_at timestamp, attempt int,
    fetched_at timestamp, http_status int, body string
"""
BRONZE_FILES_SCHEMA = "file_id bigint, city_id bigint, object_key string, landed_at timestamp, body string"
RAW_WEATHER_ARCHIVE_SCHEMA = f"""
    request_id bigint, city_id bigint, start_date date, end_date date, fetched_at timestamp,
    records {WEATHER_RECORDS_TYPE}
"""


def status_records_type(detail_columns: Collection[str] = STATUS_DETAILS) -> str:
    """Return the DDL type of a line-status response with only the given detail columns.

    Spark does not prune nested fields through two explodes, so a narrower read schema is required
    to avoid scanning long reason strings when they are not needed.
    """

    def to_ddl(fields: Iterable[Field]) -> str:
        return ", ".join(
            f"{field.name}: {field.type}"
            for field in fields
            if field.column in detail_columns or field.column not in STATUS_DETAILS
        )

    statuses_ddl = f"lineStatuses: array<struct<{to_ddl(STATUS_FIELDS)}>>"
    return f"array<struct<{to_ddl(LINE_FIELDS)}, {statuses_ddl}>>"


def snapshots(records_type: str) -> str:
    """Return the schema of a decoded envelope table. Only list feeds populate `record_count`."""
    return f"""
        snapshot_id bigint, city_id bigint, folder_hour timestamp, landed_at timestamp,
        ingested_at string, record_count bigint, records {records_type}
    """
