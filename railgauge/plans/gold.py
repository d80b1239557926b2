"""Build the gold zone: staging views, then intermediate tables, then the daily city mart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.days import ALL_DAYS, Days, DaySet
from railgauge.functions.times import utc_date
from railgauge.operators.envelopes import drop_invalid_timestamps
from railgauge.operators.status import (
    CITY_DAY_KEY,
    CITY_HOUR_KEY,
    LINE,
    disruption_count_aggs,
    disruption_rate,
    line_hours,
)
from railgauge.operators.weather import FORECAST_ORDER, get_latest_weather
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.session import run_concurrently
from railgauge.sources.schemas import WEATHER_MEASURES
from railgauge.storage.gold import GoldZone
from railgauge.storage.silver import SilverZone
from railgauge.storage.tables import DailyTable

STATUS_VIEW = "stg_line_status"
WEATHER_VIEW = "stg_weather_hourly"


def update_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    changed_days: Days = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DaySet:
    """Incrementally update gold from the `changed_days` in silver and return the rebuilt gold days.

    Forecasts cover the next day, and a snapshot in the wrong partition can belong to any day. Gold
    therefore tracks which silver partitions each day depends on and reads only those, regardless
    of history size. The result matches a full build if an update follows every change to silver.
    """
    silver = SilverZone.existing(spark, silver_root)
    lineage = GoldZone(spark, gold_root).source_days
    new_lineage = _build_day_lineage(
        silver.status.read_days(changed_days), silver.weather.read_days(changed_days)
    )
    lineage.upsert(
        new_lineage, lambda stored, incoming: stored.unionByName(incoming).distinct()
    )
    stale_days = DaySet.found_in(
        lineage.read().filter(changed_days.holds_date(F.col("silver_day")))
    )
    if stale_days:
        source_days = DaySet.found_in(lineage.read_days(stale_days), "silver_day")
        statuses = silver.status.read_days(source_days)
        weather = silver.weather.read_days(source_days)
        build_gold(statuses, weather, gold_root, stale_days, rules)
    return stale_days


def build_gold(
    statuses: DataFrame,
    weather: DataFrame,
    gold_root: str,
    days: Days = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Rebuild `days` of every gold layer from the two silver tables, in dependency order.

    Each layer overwrites its partitions from the upstream layer, so reruns are idempotent. Rows
    are filtered by event time. The staging views stay registered for ad hoc SQL.
    """
    spark = statuses.sparkSession
    gold = GoldZone(spark, gold_root)
    views = register_staging_views(statuses, weather)
    selected_statuses = views[STATUS_VIEW].filter(
        days.holds_instant(F.col("ingested_at"))
    )
    selected_weather = views[WEATHER_VIEW].filter(days.holds_instant(F.col("hour_utc")))
    run_concurrently(
        spark,
        lambda: _write_hourly_table(
            gold.line_hours, days, line_hours(selected_statuses, rules)
        ),
        lambda: _write_hourly_table(
            gold.weather_hours, days, get_latest_weather(selected_weather)
        ),
    )
    mart = aggregate_city_days(
        gold.line_hours.read_days(days), gold.weather_hours.read_days(days)
    )
    gold.city_daily.replace_days(days, gold.city_daily.cluster(mart))


def register_staging_views(
    statuses: DataFrame, weather: DataFrame
) -> dict[str, DataFrame]:
    """Register temp views of silver rows with valid timestamps, selecting the columns gold uses."""
    status_columns = [*LINE, "snapshot_id", "ingested_at", "mode_name", "severity"]
    weather_columns = [
        *CITY_HOUR_KEY,
        *FORECAST_ORDER,
        *WEATHER_MEASURES,
        "is_heavy_rain",
    ]
    views = {
        STATUS_VIEW: drop_invalid_timestamps(statuses).select(*status_columns),
        WEATHER_VIEW: drop_invalid_timestamps(weather).select(*weather_columns),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def aggregate_city_days(status_hours: DataFrame, weather_hours: DataFrame) -> DataFrame:
    """Aggregate disruption and rain metrics per city and UTC day.

    Both sides are aggregated before the join, so an hour of rain counts once, not once per line.
    """
    daily_transit = status_hours.groupBy(*CITY_DAY_KEY).agg(
        F.count_distinct("line_id").alias("line_count"),
        *disruption_count_aggs(),
        F.min("severity").alias("worst_severity"),
    )
    daily_rain = weather_hours.groupBy(*CITY_DAY_KEY).agg(
        F.count("*").alias("weather_hours"),
        F.count_if("is_heavy_rain").alias("heavy_rain_hours"),
        F.max("precipitation_mm").alias("max_precipitation_mm"),
    )
    count_columns = [
        "line_count",
        "line_hours",
        "disrupted_hours",
        "weather_hours",
        "heavy_rain_hours",
    ]
    city_days = daily_transit.join(daily_rain, CITY_DAY_KEY, "full").fillna(
        0, count_columns
    )
    return city_days.withColumn("disruption_rate", disruption_rate())


def gold_city_daily_build(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Build gold from all snapshots and return the daily city mart."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    gold = GoldZone.in_scratch(spark)
    build_gold(
        dataset.status_rows(["mode_name"]),
        dataset.unsuperseded_weather_rows(),
        gold.root,
    )
    return gold.city_daily.read().withColumnRenamed("partition_date", "utc_date")


def _build_day_lineage(statuses: DataFrame, weather: DataFrame) -> DataFrame:
    def select_lineage(df: DataFrame, event_time_col: str) -> DataFrame:
        return drop_invalid_timestamps(df).select(
            F.col("partition_date").alias("silver_day"),
            utc_date(event_time_col).alias("partition_date"),
        )

    return (
        select_lineage(statuses, "ingested_at")
        .unionByName(select_lineage(weather, "hour_utc"))
        .distinct()
    )


def _write_hourly_table(table: DailyTable, days: Days, hourly_df: DataFrame) -> None:
    dated_df = hourly_df.withColumn("partition_date", utc_date("hour_utc"))
    table.replace_days(days, table.cluster(dated_df))
