"""Gold zone tables. In this zone, `partition_date` is the event date in UTC."""

from __future__ import annotations

from railgauge.storage.tables import DailyTable
from railgauge.storage.zone import Zone

LINE_HOURS_SCHEMA = """
    city_id bigint, line_id string, hour_utc timestamp, snapshot_id bigint, ingested_at timestamp,
    mode_name string, severity int, is_disrupted boolean, partition_date date
"""
WEATHER_HOURS_SCHEMA = """
    city_id bigint, hour_utc timestamp, snapshot_id bigint, ingested_at timestamp,
    temperature_c double, precipitation_mm double, wind_speed_kmh double, visibility_m double,
    weather_code bigint, cloud_cover_pct double, is_heavy_rain boolean, position int,
    partition_date date
"""
CITY_DAILY_SCHEMA = """
    city_id bigint, partition_date date, line_count bigint, line_hours bigint,
    disrupted_hours bigint, disruption_rate double, worst_severity int, weather_hours bigint,
    heavy_rain_hours bigint, max_precipitation_mm double
"""
LINE_OVERVIEW_SCHEMA = """
    city_id bigint, line_id string, hour_utc timestamp, severity int, is_disrupted boolean,
    notice_ids array<string>, agreement string, temperature_c double, precipitation_mm double,
    wind_speed_kmh double, visibility_m double, weather_code bigint, cloud_cover_pct double,
    is_heavy_rain boolean, feed_state string, partition_date date
"""
SOURCE_DAYS_SCHEMA = "silver_day date, partition_date date"
MESSAGE_SKETCHES_SCHEMA = "partition_date date, status_rows bigint, sketch binary"
FEATURES_SCHEMA = """
    city_id bigint, line_id string, hour_utc timestamp, label boolean, temperature_c double,
    precipitation_mm double, wind_speed_kmh double, visibility_m double, weather_code bigint,
    cloud_cover_pct double, hour_of_day int, day_of_week int, is_peak_hour boolean,
    previous_severity int, line_rate_24h double, city_rate_1h double, split string,
    partition_date date
"""


class GoldZone(Zone):
    """The gold tables under one root directory."""

    @property
    def line_hours(self) -> DailyTable:
        """One status per city, line and hour."""
        return self._table("intermediate/line_hours", LINE_HOURS_SCHEMA)

    @property
    def weather_hours(self) -> DailyTable:
        """The latest weather per city and hour."""
        return self._table("intermediate/weather_hours", WEATHER_HOURS_SCHEMA)

    @property
    def source_days(self) -> DailyTable:
        """Lineage from each event date to its current and former silver source partitions."""
        return self._table("intermediate/source_days", SOURCE_DAYS_SCHEMA)

    @property
    def city_daily(self) -> DailyTable:
        """Disruption and rainfall metrics per city and day."""
        return self._table("marts/city_daily", CITY_DAILY_SCHEMA)

    @property
    def line_overview(self) -> DailyTable:
        """Status, notices, weather and feed state per line and hour."""
        return self._table("marts/line_overview", LINE_OVERVIEW_SCHEMA)

    @property
    def message_sketches(self) -> DailyTable:
        """One mergeable sketch of distinct disruption messages per silver partition date."""
        return self._table("marts/message_sketches", MESSAGE_SKETCHES_SCHEMA)

    @property
    def features(self) -> DailyTable:
        """Labelled line-hours with point-in-time features."""
        return self._table("features/line_hours", FEATURES_SCHEMA)

    @property
    def marts_root(self) -> str:
        return f"{self.root}/marts"

    def mart_path(self, name: str) -> str:
        """Return the storage path of a full-refresh mart."""
        return f"{self.marts_root}/{name}"
