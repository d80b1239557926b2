"""Weather and calendar feature expressions, and the point-in-time feature table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, HISTORY_CUTOFF, Dataset
from railgauge.days import ALL_DAYS
from railgauge.functions.times import add_hours, instant_literal, utc_date
from railgauge.operators.joins import with_forecast
from railgauge.operators.series import value_at_adjacent_hour, trailing_sum
from railgauge.operators.spreading import small_scans
from railgauge.operators.status import (
    CITY_HOUR_KEY,
    LINE,
    LINE_HOUR_KEY,
    aggregate_city_hours,
    disruption_rate,
)
from railgauge.operators.weather import get_latest_prior_forecasts
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.storage.gold import GoldZone
from railgauge.storage.scratch import materialize, scratch_path

# Features grouped by factor. Hinge and indicator features let a linear model capture threshold
# effects (gales, frost, fog). Rain is clamped at zero because the feed contains invalid values.
WEATHER_FACTORS = {
    "rain": {
        "rain_mm": "if(precipitation_mm < 0, 0, precipitation_mm)",
        "rain_log": "log1p(if(precipitation_mm < 0, 0, precipitation_mm))",
    },
    "wind": {
        "wind_kmh": "wind_speed_kmh",
        "gale_kmh": "if(wind_speed_kmh < 30, 0, wind_speed_kmh - 30)",
    },
    "temperature": {"warmth_c": "temperature_c", "frost": "temperature_c <= 0"},
    "visibility": {
        "visibility_km": "visibility_m / 1000",
        "fog": "visibility_m < 1000",
    },
    "sky": {"cloud_share": "cloud_cover_pct / 100", "storm": "weather_code >= 95"},
    "calendar": {
        "peak": "is_peak_hour",
        "weekend": "day_of_week IN (1, 7)",
        "half_day_sine": "sin(hour_of_day * pi() / 6)",
        "half_day_cosine": "cos(hour_of_day * pi() / 6)",
    },
}


def get_feature_expressions(factors: Mapping[str, Mapping[str, str]]) -> dict[str, str]:
    return {
        name: sql for features in factors.values() for name, sql in features.items()
    }


def build_point_in_time_features(
    line_hours: DataFrame,
    weather_rows: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each line-hour's `label` with features that use only data known before that hour.

    Features cover the latest prior forecast, the calendar, the line's previous 1 and 24 hours, and
    the city's previous hour. Hours before `cutoff` form the `train` split; the rest are `test`.
    """
    recent_rate = F.try_divide(
        trailing_sum(F.expr("int(is_disrupted)"), LINE, 24),
        trailing_sum(F.lit(1), LINE, 24),
    )
    line_history = line_hours.withColumns(
        {
            "previous_severity": value_at_adjacent_hour("severity", LINE, -1),
            "line_rate_24h": recent_rate,
        }
    )
    lagged_city_rates = aggregate_city_hours(line_hours).select(
        "city_id",
        add_hours("hour_utc", 1).alias("hour_utc"),
        disruption_rate().alias("city_rate_1h"),
    )
    line_features = with_forecast(
        line_history, get_latest_prior_forecasts(weather_rows)
    )
    return line_features.join(lagged_city_rates, CITY_HOUR_KEY, "left").withColumns(
        {
            "label": F.col("is_disrupted"),
            **rules.calendar(rules.local_time("hour_utc")),
            "split": F.when(
                F.col("hour_utc") < instant_literal(cutoff), "train"
            ).otherwise("test"),
            "partition_date": utc_date("hour_utc"),
        }
    )


def build_feature_table(
    line_hours: DataFrame,
    weather_rows: DataFrame,
    gold_root: str,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the stored feature table and return it. `line_hours` is scanned twice."""
    table = GoldZone(line_hours.sparkSession, gold_root).features
    features = build_point_in_time_features(line_hours, weather_rows, cutoff, rules)
    # Keep scans small: each task sorts all the forecasts it reads to find the latest per hour.
    with small_scans(table.spark):
        table.replace_days(ALL_DAYS, table.cluster(features))
    return table.read().drop("partition_date")


def disruption_feature_table(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Build the labelled line-hour feature table for disruption prediction from all snapshots."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    gold_root = scratch_path(spark, "gold")
    labelled = dataset.line_hours().select(*LINE_HOUR_KEY, "severity", "is_disrupted")
    with small_scans(spark):
        line_hours = materialize(labelled, "line-hours")
    return build_feature_table(
        line_hours, dataset.weather_rows(), gold_root, HISTORY_CUTOFF
    )
