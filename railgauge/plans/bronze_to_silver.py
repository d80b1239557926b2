"""Load daily bronze JSON into the silver status, weather and notice tables.

The JSON is parsed by the tasks that read it. For a single day, those tasks also write the output;
for a date range, the parsed envelopes are clustered by day first.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.days import ALL_DAYS, Days
from railgauge.functions.times import instant_literal
from railgauge.operators.envelopes import parse_documents
from railgauge.operators.notices import notice_rows
from railgauge.operators.status import (
    STATUS_DROP_OUTCOMES,
    filter_valid_statuses,
    flatten_status_envelopes,
)
from railgauge.operators.weather import (
    WEATHER_DROP_OUTCOMES,
    filter_valid_weather,
    flatten_weather_envelopes,
)
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.bronze import read_bronze
from railgauge.sources.feeds import DISRUPTIONS, FORECAST, LINE_STATUS, Feed
from railgauge.storage.silver import SilverZone
from railgauge.storage.tables import DailyTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of written rows, corrupt files and dropped records for a load."""

    rows_per_day: dict[date, int]
    # Number of files whose body is not a single JSON object.
    corrupt_files: int
    # Number of records dropped from non-corrupt files, by reason.
    dropped: dict[str, int]

    @property
    def rows(self) -> int:
        return sum(self.rows_per_day.values())


def load_status(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    days: Days,
    rules: Rules = DEFAULT_RULES,
    feed: Feed = LINE_STATUS,
) -> LoadReport:
    """Overwrite the silver status partitions for `days` from bronze, leaving others unchanged."""
    table = SilverZone(spark, silver_root).status
    flattened_df = flatten_status_envelopes(
        _read_envelopes(table, bronze_root, feed, days)
    )
    return _write_valid_items(
        table,
        days,
        flattened_df,
        lambda df: filter_valid_statuses(df, rules),
        STATUS_DROP_OUTCOMES,
    )


def load_weather(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    days: Days,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    feed: Feed = FORECAST,
    known_at_fetch: bool = False,
) -> LoadReport:
    """Overwrite silver weather partitions for `days` from bronze, excluding hours after `as_of`.

    `as_of` defaults to the run's start time and is evaluated once, so task retries are deterministic.
    A later rerun includes hours that were still in the future when fetched. `known_at_fetch`
    prevents this: an hour must also start at or before its snapshot's `ingested_at`.
    """
    cutoff = instant_literal(as_of or datetime.now(UTC))
    if known_at_fetch:
        cutoff = F.when(F.isnotnull("ingested_at"), F.least(cutoff, "ingested_at"))
    table = SilverZone(spark, silver_root).weather
    flattened_df = flatten_weather_envelopes(
        _read_envelopes(table, bronze_root, feed, days), cutoff, rules
    )
    return _write_valid_items(
        table,
        days,
        flattened_df,
        lambda df: filter_valid_weather(df, rules),
        WEATHER_DROP_OUTCOMES,
    )


def load_notices(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    days: Days,
    feed: Feed = DISRUPTIONS,
) -> LoadReport:
    """Overwrite silver notice partitions for `days` from bronze and quarantine invalid notices."""
    silver = SilverZone(spark, silver_root)
    observation = Observation()
    envelopes = _read_envelopes(silver.notices, bronze_root, feed, days)
    observed_df = envelopes.observe(
        observation, F.count_if("is_corrupt").alias("corrupt_files")
    )
    silver.notices.replace_days(days, notice_rows(observed_df))
    silver.quarantine_notices(days)
    corrupt_files = observation.get.get("corrupt_files", 0)
    return LoadReport(silver.notices.rows_per_day(days), corrupt_files, dropped={})


def status_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days from `bronze_files` and return the silver status table."""
    silver = SilverZone.in_scratch(spark)
    load_status(
        spark, Dataset(spark, data_dir).path("bronze_files"), silver.root, ALL_DAYS
    )
    return silver.status.read().drop("snapshot_id")


def weather_bronze_to_silver(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 4, 17, 12, tzinfo=UTC),
) -> DataFrame:
    """Load all days from `bronze_files` with cutoff `as_of` and return the silver weather table."""
    silver = SilverZone.in_scratch(spark)
    load_weather(
        spark,
        Dataset(spark, data_dir).path("bronze_files"),
        silver.root,
        ALL_DAYS,
        as_of,
    )
    return silver.weather.read().drop("snapshot_id", "position", "hour_utc")


def _read_envelopes(
    table: DailyTable, bronze_root: str, feed: Feed, days: Days
) -> DataFrame:
    documents = read_bronze(table.spark, bronze_root, [feed], days)
    return table.cluster_envelopes(
        parse_documents(documents, feed), days, unopened=documents
    )


def _write_valid_items(
    table: DailyTable,
    days: Days,
    flattened_df: DataFrame,
    filter_valid: Callable[[DataFrame], DataFrame],
    drop_outcomes: Sequence[str],
) -> LoadReport:
    """Write valid rows and count dropped ones in the same pass, so the JSON is read only once."""
    observation = Observation()
    observed_df = flattened_df.observe(
        observation,
        F.expr("count_if(is_corrupt) AS corrupt_files"),
        *(
            F.expr(f"count_if(outcome = '{o}' AND NOT is_corrupt) AS {o}")
            for o in drop_outcomes
        ),
    )
    table.replace_days(days, filter_valid(observed_df))
    counts = observation.get
    report = LoadReport(
        rows_per_day=table.rows_per_day(days),
        corrupt_files=counts.get("corrupt_files", 0),
        dropped={outcome: counts.get(outcome, 0) for outcome in drop_outcomes},
    )
    log.info("wrote %d rows to %s: %s", report.rows, table.folder.path, report)
    return report
