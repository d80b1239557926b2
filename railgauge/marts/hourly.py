"""Hourly base tables for the downstream marts and models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.operators.joins import with_forecast
from railgauge.operators.status import CITY_HOUR_KEY, LINE_HOUR_KEY
from railgauge.operators.weather import get_latest_prior_forecasts
from railgauge.sources.schemas import WEATHER_MEASURES


def line_hour_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst status in the latest snapshot for each city, line and UTC hour."""
    return Dataset(spark, data_dir).line_hours()


def weather_hour_latest(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return the latest weather row per city and UTC hour.

    `is_forecast` is true if the hour had not started when the row was ingested.
    """
    weather_hours = Dataset(spark, data_dir, as_of=as_of).weather_hours()
    return weather_hours.selectExpr(
        *CITY_HOUR_KEY,
        "snapshot_id",
        "ingested_at",
        *WEATHER_MEASURES,
        "is_heavy_rain",
        "hour_utc > ingested_at AS is_forecast",
    )


def status_weather_hourly(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return each line's hourly status enriched with weather and calendar features."""
    return Dataset(spark, data_dir, as_of=as_of).status_weather()


def status_forecast_asof(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """As-of join each line-hour to the latest forecast before it, to prevent data leakage."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    joined = with_forecast(
        dataset.line_hours(), get_latest_prior_forecasts(dataset.weather_rows())
    )
    return joined.select(
        *LINE_HOUR_KEY,
        "is_disrupted",
        "forecast_snapshot_id",
        "forecast_at",
        *WEATHER_MEASURES,
    )


def weather_known_at_fetch(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return weather rows, including humidity, for hours that had started by snapshot time.

    The cutoff is each row's snapshot time rather than the job's run time, so a later rerun does
    not treat forecasts as observations.
    """
    dataset = Dataset(spark, data_dir, as_of=as_of)
    observations = dataset.distinct_weather_rows(known_at_fetch=True)
    return observations.select(
        "snapshot_id",
        "position",
        "city_id",
        "observation_time",
        "ingested_at",
        *WEATHER_MEASURES,
        "humidity_pct",
        "is_heavy_rain",
    )
