"""Weather marts: gap-filled hourly series, daily summaries and per-measure distributions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.functions.quantiles import percentiles
from railgauge.operators.series import fill_missing_hours, interpolate
from railgauge.operators.status import CITY_HOUR_KEY
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.schemas import CONTINUOUS_MEASURES, MAIN_MEASURES


def fill_gaps(weather_hours: DataFrame, max_span_hours: int = 6) -> DataFrame:
    """Add the missing hours in each city's time range and interpolate temperature and wind.

    A gap is interpolated only if the surrounding values are at most `max_span_hours` apart.
    Precipitation is too intermittent to interpolate and is left unchanged.
    """
    series = fill_missing_hours(
        weather_hours.select(*CITY_HOUR_KEY, *MAIN_MEASURES), ["city_id"]
    )
    series = interpolate(
        series, ["city_id"], "temperature_c", "temperature_filled", max_span_hours
    )
    series = interpolate(
        series, ["city_id"], "wind_speed_kmh", "wind_filled", max_span_hours
    )
    return series.select(
        *CITY_HOUR_KEY,
        "has_row",
        "temperature_c",
        "temperature_filled",
        "wind_speed_kmh",
        "wind_filled",
        "precipitation_mm",
    )


def summarise_days(weather_hours: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate weather by city and local date. Ties for the modal code resolve to the highest."""
    local_date = rules.local_time("hour_utc").cast("date").alias("local_date")
    return weather_hours.groupBy("city_id", local_date).agg(
        F.expr("count(*) AS weather_hours"),
        F.expr("count_if(is_heavy_rain) AS heavy_rain_hours"),
        F.expr("min(temperature_c) AS min_temperature_c"),
        F.expr("avg(temperature_c) AS mean_temperature_c"),
        F.expr("max(temperature_c) AS max_temperature_c"),
        F.expr("sum(precipitation_mm) AS precipitation_mm"),
        F.expr("max(wind_speed_kmh) AS max_wind_speed_kmh"),
        F.expr("min(visibility_m) AS min_visibility_m"),
        F.expr(
            "mode() WITHIN GROUP (ORDER BY weather_code DESC) AS usual_weather_code"
        ),
    )


def profile_measures(weather_rows: DataFrame) -> DataFrame:
    """Compute exact counts, min and max, and approximate quantiles per city and measure.

    All measures are aggregated in one pass, and only the aggregates are unpivoted.
    """

    def summary_struct(measure: str) -> Column:
        return F.struct(
            F.count(measure).alias("value_count"),
            F.count_if(F.isnull(measure)).alias("null_count"),
            F.min(measure).alias("min_value"),
            *percentiles(measure, [5, 50, 95, 99]),
            F.max(measure).alias("max_value"),
        ).alias(measure)

    city_stats = weather_rows.groupBy("city_id").agg(
        *map(summary_struct, CONTINUOUS_MEASURES)
    )
    summaries = city_stats.unpivot("city_id", None, "measure", "summary")
    return summaries.select("city_id", "measure", "summary.*")


def weather_gap_fill(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return a gap-filled hourly weather series for each city."""
    return fill_gaps(Dataset(spark, data_dir, as_of=as_of).weather_hours())


def weather_daily_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return a weather summary for each city and local date."""
    return summarise_days(Dataset(spark, data_dir, as_of=as_of).weather_hours())


def weather_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return the distribution of each silver weather measure per city, for setting thresholds."""
    return profile_measures(Dataset(spark, data_dir, as_of=as_of).weather_rows())
