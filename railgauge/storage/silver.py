"""Silver zone tables.

`partition_date` is the UTC date a snapshot was stored under, so tomorrow's forecast hours are in
today's partition. Only the weather archive is partitioned by event date.
"""

from __future__ import annotations

from railgauge.days import Days
from railgauge.storage.tables import DailyTable
from railgauge.storage.zone import Zone

STATUS_SCHEMA = """
    snapshot_id bigint, city_id bigint, line_id string, line_name string, mode_name string,
    status_id bigint, severity int, severity_description string, reason string,
    ingested_at timestamp, is_disrupted boolean, partition_date date
"""
STATUS_QUARANTINE_SCHEMA = """
    snapshot_id bigint, city_id bigint, outcome string, line_id string, line_name string,
    status_id bigint, severity_text string, reason string, partition_date date
"""
WEATHER_SCHEMA = """
    snapshot_id bigint, city_id bigint, position int, observation_time timestamp_ntz,
    hour_utc timestamp, temperature_c double, precipitation_mm double, wind_speed_kmh double,
    visibility_m double, weather_code bigint, cloud_cover_pct double, ingested_at timestamp,
    hour_of_day int, day_of_week int, is_peak_hour boolean, is_heavy_rain boolean,
    partition_date date
"""
WEATHER_ARCHIVE_SCHEMA = """
    city_id bigint, hour_utc timestamp, observation_time timestamp_ntz, request_id bigint,
    temperature_c double, precipitation_mm double, wind_speed_kmh double, visibility_m double,
    weather_code bigint, cloud_cover_pct double, humidity_pct double, is_heavy_rain boolean,
    fetched_at timestamp, position int, partition_date date
"""
NOTICES_SCHEMA = """
    snapshot_id bigint, position int, city_id bigint, is_valid boolean, notice_id string,
    category string, description string, affected_lines array<string>, ingested_at timestamp,
    raw_text string, partition_date date
"""
NOTICE_QUARANTINE_SCHEMA = """
    snapshot_id bigint, position int, city_id bigint, raw_text string, partition_date date
"""
ARRIVALS_SCHEMA = """
    city_id bigint, hour_utc timestamp, status_at timestamp, disruptions_at timestamp,
    weather_at timestamp, partition_date date
"""
GATE_LOG_SCHEMA = """
    city_id bigint, hour_utc timestamp, is_ready boolean, missing_feeds array<string>,
    last_run_at timestamp, partition_date date
"""


class SilverZone(Zone):
    """The silver tables under one root directory."""

    @property
    def status(self) -> DailyTable:
        """One row per snapshot, line and status."""
        return self._table("line_status", STATUS_SCHEMA)

    @property
    def status_quarantine(self) -> DailyTable:
        """Records rejected by the status transform, with the cause of rejection."""
        return self._table("quarantine/line_status", STATUS_QUARANTINE_SCHEMA)

    @property
    def weather(self) -> DailyTable:
        """One row per forecast snapshot and hour."""
        return self._table("weather_hourly", WEATHER_SCHEMA)

    @property
    def weather_archive(self) -> DailyTable:
        """Observed weather, one row per city and hour."""
        return self._table("weather_archive", WEATHER_ARCHIVE_SCHEMA)

    @property
    def notices(self) -> DailyTable:
        """One row per snapshot and disruption notice."""
        return self._table("notices", NOTICES_SCHEMA)

    @property
    def notice_quarantine(self) -> DailyTable:
        """The raw text of invalid notices."""
        return self._table("quarantine/notices", NOTICE_QUARANTINE_SCHEMA)

    def quarantine_notices(self, days: Days) -> None:
        """Copy the stored invalid notices for `days` to quarantine without parsing them again."""
        invalid_df = self.notices.read_days(days).filter("NOT is_valid")
        self.notice_quarantine.replace_days(
            days, self.notice_quarantine.cluster(invalid_df)
        )

    @property
    def arrivals(self) -> DailyTable:
        """Arrival time of each feed's first successful response, per city and hour."""
        return self._table("feed_arrivals", ARRIVALS_SCHEMA)

    @property
    def gate_log(self) -> DailyTable:
        """Transform readiness and missing feeds, per city and hour."""
        return self._table("gate_log", GATE_LOG_SCHEMA)
