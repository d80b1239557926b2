"""Feed delivery audits: retries, readiness, gaps, freshness and landing delays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.functions.quantiles import percentiles
from railgauge.functions.times import (
    hour_from_number,
    to_epoch_hour,
    instant_literal,
    seconds_between,
    utc_date,
)
from railgauge.operators.arrivals import (
    ARRIVAL_COLUMNS,
    complete_at,
    feed_state,
    first_arrival_aggs,
)
from railgauge.operators.envelopes import response_record_count, drop_invalid_timestamps
from railgauge.operators.rows import unpivot_column_groups
from railgauge.operators.series import fill_missing_hours, hourly_window
from railgauge.operators.status import CITY_HOUR_KEY
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.feeds import DISRUPTIONS, FEEDS, FORECAST, LINE_STATUS

_COUNT_COLUMNS = {
    LINE_STATUS: "status_count",
    DISRUPTIONS: "disruption_count",
    FORECAST: "weather_count",
}


def summarise_retries(responses: DataFrame) -> DataFrame:
    """Count runs, requests, failures, retries and lost runs per city, feed and day.

    Response bodies are validated before the shuffle, so only a flag per request is shuffled.
    """
    run_key = ["city_id", "feed", "scheduled_at"]
    is_valid = response_record_count(
        expects_list=F.col("feed") != FORECAST.name
    ).isNotNull()
    requests = responses.select(
        *run_key, "response_id", "attempt", is_valid.alias("is_good")
    ).distinct()
    runs = requests.groupBy(*run_key).agg(
        F.expr("count(*) AS requests"),
        F.expr("count_if(is_good) AS good"),
        F.expr("bool_or(attempt > 1) AS was_retried"),
    )
    return runs.groupBy(
        "city_id", "feed", utc_date("scheduled_at").alias("run_date")
    ).agg(
        F.expr("count(*) AS runs"),
        F.expr("sum(requests) AS requests"),
        F.expr("sum(requests - good) AS failed_requests"),
        F.expr("count_if(was_retried) AS retried_runs"),
        F.expr("count_if(good = 0) AS lost_runs"),
        F.expr("count_if(good > 1) AS replaced_runs"),
    )


def check_hourly_readiness(
    deliveries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each hour from a city's first to last snapshot as `ready`, `late` or `missing`."""
    snapshots = deliveries.select(
        *CITY_HOUR_KEY, "feed", "snapshot_id", "landed_at"
    ).distinct()
    count_aggs = [
        F.expr(f"count_if(feed = '{feed.name}') AS {column}")
        for feed, column in _COUNT_COLUMNS.items()
    ]
    arrivals = snapshots.groupBy(*CITY_HOUR_KEY).agg(*count_aggs, *first_arrival_aggs())
    hours = fill_missing_hours(arrivals, ["city_id"]).select(
        *CITY_HOUR_KEY, *_COUNT_COLUMNS.values(), complete_at().alias("complete_at")
    )
    return hours.fillna(0).withColumn("state", feed_state(F.col("complete_at"), rules))


def find_gaps(deliveries: DataFrame) -> DataFrame:
    """Find each feed's ranges of missing hours within the time span of all the city's feeds.

    A gap ends at the feed's next snapshot or at the end of the span. Looking back from those rows
    finds all gaps in one pass, without generating a row for each missing hour.
    """
    hour = to_epoch_hour("hour_utc")
    city_window = hourly_window(["city_id"])
    preceding = city_window.rowsBetween(Window.unboundedPreceding, -1)
    arrivals = deliveries.groupBy(*CITY_HOUR_KEY).agg(*first_arrival_aggs())
    hours = arrivals.withColumns(
        {
            "hour": hour,
            "span_start": F.first(hour).over(city_window),
            "ends_span": F.lead(hour).over(city_window).isNull(),
            **{
                f"previous_{column}": F.max(F.when(F.isnotnull(column), hour)).over(
                    preceding
                )
                for column in ARRIVAL_COLUMNS.values()
            },
        }
    )

    def get_gap_bounds(column: str) -> dict[str, Column]:
        return {
            "first": F.expr(f"coalesce(previous_{column} + 1, span_start)"),
            "last": F.expr(
                f"CASE WHEN {column} IS NOT NULL THEN hour - 1 WHEN ends_span THEN hour END"
            ),
        }

    bounds_by_feed = {
        feed.name: get_gap_bounds(column) for feed, column in ARRIVAL_COLUMNS.items()
    }
    gaps = unpivot_column_groups(hours, ["city_id"], "feed", bounds_by_feed).filter(
        "first <= last"
    )
    return gaps.select(
        "city_id",
        "feed",
        hour_from_number(F.col("first")).alias("first_missing"),
        hour_from_number(F.col("last")).alias("last_missing"),
        F.expr("last - first + 1 AS missing_hours"),
    )


def check_freshness(
    deliveries: DataFrame,
    now: datetime | None = None,
    stale_hours: int = 2,
    silent_hours: int = 24,
) -> DataFrame:
    """Classify each city's feeds as `fresh`, `stale` or `silent` by hours since the last snapshot.

    The gap and readiness checks end at a city's last snapshot, so only this check detects a city
    whose feeds have all stopped. `now` defaults to the latest hour across all cities and feeds.
    """
    pivoted = deliveries.groupBy("city_id").pivot("feed", [feed.name for feed in FEEDS])
    latest = pivoted.agg(F.max("hour_utc")).unpivot(
        "city_id", None, "feed", "last_hour"
    )
    reference_time = (
        instant_literal(now) if now else deliveries.select(F.max("hour_utc")).scalar()
    )
    state_sql = f"""
        CASE WHEN hours_behind < {stale_hours} THEN 'fresh'
             WHEN hours_behind < {silent_hours} THEN 'stale'
             ELSE 'silent' END AS state
    """
    hours_behind = to_epoch_hour(reference_time) - to_epoch_hour("last_hour")
    return latest.withColumn("hours_behind", hours_behind).selectExpr("*", state_sql)


def summarise_delays(deliveries: DataFrame) -> DataFrame:
    """Compute approximate quantiles of seconds from scheduled time to landing, per feed and day."""
    delay = seconds_between("ingested_at", "landed_at")
    by_feed_day = drop_invalid_timestamps(deliveries).groupBy("feed", "partition_date")
    return by_feed_day.agg(
        F.count("*").alias("deliveries"),
        *percentiles(delay, [50, 95, 99], "_seconds"),
        F.max(delay).alias("max_seconds"),
    )


def fetch_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingestion runs that needed retries or landed no data, per city, feed and day."""
    return summarise_retries(Dataset(spark, data_dir).api_responses())


def feed_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the feeds arrived in time for the transforms, per city and hour."""
    return check_hourly_readiness(Dataset(spark, data_dir).deliveries())


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing hours to report or refetch, per city and feed."""
    return find_gaps(Dataset(spark, data_dir).deliveries())


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed freshness per city to identify lagging or stopped feeds."""
    return check_freshness(Dataset(spark, data_dir).deliveries())


def landing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise snapshot landing delays, which the envelopes' scheduled times do not show."""
    return summarise_delays(Dataset(spark, data_dir).deliveries())
