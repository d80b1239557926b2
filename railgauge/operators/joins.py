"""Join line-hours with weather.

Both are many-to-one left joins on city and hour, so they keep every line-hour exactly once.
Including the hour in the join key avoids skew from large cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.operators.status import CITY_HOUR_KEY, LINE_HOUR_KEY
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.schemas import WEATHER_MEASURES


def with_weather(
    line_hours: DataFrame, weather_hours: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich line-hours with calendar features and, where available, hourly weather."""
    weather_columns = [*WEATHER_MEASURES, "is_heavy_rain"]
    weather = weather_hours.select(
        *CITY_HOUR_KEY, *weather_columns, F.lit(True).alias("matched")
    )
    calendar = rules.calendar(rules.local_time("hour_utc"))
    return line_hours.join(weather, CITY_HOUR_KEY, "left").select(
        *LINE_HOUR_KEY,
        "mode_name",
        "severity",
        "is_disrupted",
        *(value.alias(name) for name, value in calendar.items()),
        F.isnotnull("matched").alias("has_weather"),
        *weather_columns,
    )


def with_forecast(line_hours: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Enrich line-hours with the forecast selected for their hour and its source snapshot."""
    hourly_forecasts = forecasts.select(
        *CITY_HOUR_KEY,
        F.col("snapshot_id").alias("forecast_snapshot_id"),
        F.col("ingested_at").alias("forecast_at"),
        *WEATHER_MEASURES,
    )
    return line_hours.join(hourly_forecasts, CITY_HOUR_KEY, "left")
