"""Feed arrival times per city and hour, regardless of payload."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.times import utc_hour
from railgauge.operators.rows import union_all
from railgauge.operators.series import fill_missing_hours
from railgauge.operators.status import CITY_HOUR_KEY
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.feeds import DISRUPTIONS, FORECAST, LINE_STATUS, Feed

ARRIVAL_COLUMNS = {
    LINE_STATUS: "status_at",
    DISRUPTIONS: "disruptions_at",
    FORECAST: "weather_at",
}


def deliveries(snapshots: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the feeds' snapshots, dropping `records` and adding `feed` and `hour_utc`."""
    labelled = (
        df.drop("records").withColumn("feed", F.lit(feed.name))
        for feed, df in snapshots.items()
    )
    return union_all(labelled).withColumn("hour_utc", utc_hour("folder_hour"))


def first_arrival_aggs() -> list[Column]:
    """Return aggregates for each feed's earliest `landed_at`, null if it has no deliveries."""
    return [
        F.min(F.when(F.col("feed") == feed.name, F.col("landed_at"))).alias(column)
        for feed, column in ARRIVAL_COLUMNS.items()
    ]


def complete_at() -> Column:
    """Return the time by which every feed had arrived, or null if any is missing."""
    all_arrived = reduce(operator.and_, map(F.isnotnull, ARRIVAL_COLUMNS.values()))
    return F.when(all_arrived, F.greatest(*ARRIVAL_COLUMNS.values()))


def feed_state(completion_time: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify an hour as `ready`, `late` or `missing` from its feeds' completion time."""
    is_on_time = completion_time <= rules.deadline("hour_utc")
    return (
        F.when(completion_time.isNull(), "missing")
        .when(is_on_time, "ready")
        .otherwise("late")
    )


def find_unready_hours(arrivals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """List the late and missing feeds of each unready hour between a city's first and last hour."""

    def feeds_where(condition: Callable[[Column], Column]) -> Column:
        names = (
            F.when(condition(F.col(column)), feed.name)
            for feed, column in ARRIVAL_COLUMNS.items()
        )
        return F.array_compact(F.array(*names))

    hours = fill_missing_hours(
        arrivals.select(*CITY_HOUR_KEY, *ARRIVAL_COLUMNS.values()), ["city_id"]
    )
    return hours.select(
        *CITY_HOUR_KEY,
        feed_state(complete_at(), rules).alias("state"),
        feeds_where(lambda arrived_at: arrived_at > rules.deadline("hour_utc")).alias(
            "late_feeds"
        ),
        feeds_where(F.isnull).alias("missing_feeds"),
    ).filter("state != 'ready'")
