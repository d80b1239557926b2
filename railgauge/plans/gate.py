"""Run the silver transforms only for hours in which all three feeds arrived on time.

Each ready hour rebuilds the full city-day from the files that landed by its deadline. The last
ready hour of a day therefore determines its content, and backfilling any number of hours and
cities takes a single pass over each feed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.days import ALL_DAYS, Days
from railgauge.functions.object_keys import key_hour
from railgauge.functions.times import hours_of_day, instant_literal
from railgauge.operators.envelopes import parse_documents
from railgauge.operators.notices import notice_rows
from railgauge.operators.rows import with_column_evaluated_once
from railgauge.operators.status import CITY_DAY_KEY, CITY_HOUR_KEY, status_rows
from railgauge.operators.weather import weather_rows
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.session import run_concurrently
from railgauge.sources.bronze import read_bronze
from railgauge.sources.feeds import FEEDS, Feed, Feeds
from railgauge.storage.silver import SilverZone
from railgauge.storage.tables import DailyTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GateReport:
    """Readiness check results, read from the gate log table."""

    hours: DataFrame

    @property
    def runs(self) -> DataFrame:
        """`ready_hours` and the last one's deadline (`last_run_at`) per city-day with files."""
        return self.hours.groupBy(*CITY_DAY_KEY).agg(
            F.count_if("is_ready").cast("int").alias("ready_hours"),
            F.max("last_run_at").alias("last_run_at"),
        )

    @property
    def skipped_hours(self) -> DataFrame:
        """The city-hours that were not ready, with their `missing_feeds`."""
        return self.hours.filter("NOT is_ready").select(*CITY_HOUR_KEY, "missing_feeds")


def run_gated_transforms(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    days: Days,
    now: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    feeds: Feeds = FEEDS,
    with_notices: bool = True,
) -> GateReport:
    """Check feed readiness for `days` and rebuild silver for each city-day with a ready hour.

    Other city-days keep their rows. All writes depend only on bronze, so retrying after a partial
    failure produces the same tables. `now` only controls which hours without files are reported.
    """

    def read_hourly_files(*selected_feeds: Feed) -> DataFrame:
        documents = read_bronze(spark, bronze_root, selected_feeds, days)
        hour = key_hour(F.col("object_key"), feeds.prefixes)
        return with_column_evaluated_once(documents, "hour_utc", hour).filter(
            "hour_utc IS NOT NULL"
        )

    silver = SilverZone(spark, silver_root)
    readiness = check_hourly_readiness(
        read_hourly_files(*feeds), now or datetime.now(UTC), rules, feeds
    )
    silver.gate_log.replace_days(days, silver.gate_log.cluster(readiness))
    gate_log = silver.gate_log.read_days(days)
    hours_to_load = gate_log.filter("last_run_at IS NOT NULL")

    def load_feed(
        table: DailyTable, feed: Feed, flatten: Callable[[DataFrame], DataFrame]
    ) -> None:
        files = read_hourly_files(feed)
        deadlines = hours_to_load.select(*CITY_HOUR_KEY, "last_run_at")
        envelopes = parse_documents(files, feed).join(deadlines, CITY_HOUR_KEY)
        on_time_envelopes = envelopes.filter("landed_at <= last_run_at").drop(
            "hour_utc"
        )
        _replace_city_days(
            table, days, hours_to_load, files, on_time_envelopes, flatten
        )

    def load_status() -> None:
        load_feed(silver.status, feeds.line_status, partial(status_rows, rules=rules))

    def load_weather() -> None:
        flatten = partial(weather_rows, as_of=F.col("last_run_at"), rules=rules)
        load_feed(silver.weather, feeds.forecast, flatten)

    def load_notices() -> None:
        load_feed(silver.notices, feeds.disruptions, notice_rows)
        silver.quarantine_notices(days)

    run_concurrently(
        spark, load_status, load_weather, *([load_notices] if with_notices else [])
    )
    log.info(
        "skipped hours and their missing feeds are in %s", silver.gate_log.folder.path
    )
    return GateReport(gate_log)


def check_hourly_readiness(
    files: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES, feeds: Feeds = FEEDS
) -> DataFrame:
    """Return the feeds that missed the deadline for each hour of every city-day with files.

    Hours after a day's last file are included once their deadline has passed, so ongoing outages
    are visible. Each city-day is pre-aggregated to at most 24 hours per feed before the shuffle.
    """
    hour = F.col("hour_utc")
    is_on_time = F.col("landed_at") <= rules.deadline(hour)
    on_time_hours = [
        F.collect_set(
            F.when(is_on_time & F.col("object_key").startswith(f"{prefix}/year="), hour)
        )
        for prefix in feeds.prefixes
    ]
    city_days = files.groupBy(*CITY_DAY_KEY).agg(
        *(
            hours.alias(feed.name)
            for feed, hours in zip(feeds, on_time_hours, strict=True)
        ),
        rules.deadline(F.array_max(reduce(F.array_intersect, on_time_hours))).alias(
            "last_run_at"
        ),
        F.max(hour).alias("last_file_hour"),
    )
    missing_feeds = [
        F.when(~F.array_contains(feed.name, hour), feed.name) for feed in feeds
    ]
    return (
        city_days.withColumn("hour_utc", F.explode(hours_of_day("partition_date")))
        .filter(
            (hour <= F.col("last_file_hour"))
            | (rules.deadline(hour) < instant_literal(now))
        )
        .withColumn("missing_feeds", F.array_compact(F.array(*missing_feeds)))
        .withColumn("is_ready", F.array_size("missing_feeds") == 0)
        .select(
            *CITY_HOUR_KEY, "is_ready", "missing_feeds", "last_run_at", "partition_date"
        )
    )


def gated_hourly_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated transforms on all of `bronze_files` and return each city-day's final state."""
    silver = SilverZone.in_scratch(spark)
    bronze_root = Dataset(spark, data_dir).path("bronze_files")
    state = run_gated_transforms(
        spark, bronze_root, silver.root, ALL_DAYS, with_notices=False
    ).runs
    for count_col, table in (
        ("status_rows", silver.status),
        ("weather_rows", silver.weather),
    ):
        row_counts = (
            table.read().groupBy(*CITY_DAY_KEY).agg(F.count("*").alias(count_col))
        )
        state = state.join(row_counts, CITY_DAY_KEY, "left").fillna(0, [count_col])
    return state


def _replace_city_days(
    table: DailyTable,
    days: Days,
    city_days: DataFrame,
    files: DataFrame,
    envelopes: DataFrame,
    flatten: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite `city_days` with the flattened envelopes, preserving all other city-days.

    A ready city-day stays ready, so there are usually no existing rows to preserve or stage.
    """

    def exclude_replaced_rows(existing: DataFrame) -> DataFrame:
        return existing.join(city_days, CITY_DAY_KEY, "left_anti")

    def merge_new_rows(existing: DataFrame) -> DataFrame:
        return exclude_replaced_rows(existing).unionByName(
            flatten(envelopes).select(*existing.columns)
        )

    if exclude_replaced_rows(
        table.read_days(days).select(*CITY_DAY_KEY).distinct()
    ).isEmpty():
        table.replace_days(
            days, flatten(table.cluster_envelopes(envelopes, days, files))
        )
    else:
        table.rewrite_days(days, merge_new_rows)
