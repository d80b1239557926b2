"""Thresholds for disruptions, heavy rain, peak hours and on-time feed delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.times import add_seconds, to_wall_clock


@dataclass(frozen=True)
class Rules:
    """Business rules as column expressions. Jobs take an instance to override the defaults."""

    # Severity of normal service. Lower is worse; higher codes are advisories or overnight closures.
    normal_severity: int = 10
    # Hourly precipitation above which rain is classified as heavy.
    heavy_rain_mm: float = 5.0
    # Local hours of the morning and evening peaks, applied to every day of the week.
    peak_hours: tuple[int, ...] = (7, 8, 9, 17, 18, 19)
    # Time zone of the weather feed's local timestamps and of all calendar features.
    local_zone: str = "Europe/London"
    # How long the transforms wait for an hour's feeds, measured from the start of the hour.
    feed_wait_seconds: int = 3600

    def is_disrupted(self, severity: Column) -> Column:
        return F.coalesce(severity < self.normal_severity, F.lit(False))

    def is_heavy_rain(self, precipitation_mm: Column) -> Column:
        return F.coalesce(precipitation_mm > self.heavy_rain_mm, F.lit(False))

    def deadline(self, scheduled_at: Column | str) -> Column:
        """Return the latest on-time arrival for a delivery scheduled at `scheduled_at`."""
        return add_seconds(scheduled_at, self.feed_wait_seconds)

    def local_time(self, timestamp: Column | str) -> Column:
        return to_wall_clock(timestamp, self.local_zone)

    def calendar(self, local_timestamp: Column) -> dict[str, Column]:
        """Return calendar features for a local time. Day of week is 1 (Sunday) to 7 (Saturday)."""
        hour = F.hour(local_timestamp)
        return {
            "hour_of_day": hour,
            "day_of_week": F.dayofweek(local_timestamp),
            "is_peak_hour": F.coalesce(hour.isin(*self.peak_hours), F.lit(False)),
        }


DEFAULT_RULES = Rules()
