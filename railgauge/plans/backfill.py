"""Backfill silver date partitions from stored snapshots, using one Spark job per date range.

The functions take parsed snapshots, as returned by `Dataset.snapshots`.
Envelopes are clustered by day *before* they are flattened: the shuffle then moves one compact row
per snapshot, and flattening and writing share a stage.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.days import ALL_DAYS, Days
from railgauge.functions.times import instant_literal
from railgauge.operators.envelopes import filter_by_folder_date, deduplicate_snapshots
from railgauge.operators.notices import notice_rows
from railgauge.operators.status import status_rows
from railgauge.operators.weather import weather_rows
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.feeds import DISRUPTIONS, FORECAST, LINE_STATUS
from railgauge.storage.silver import SilverZone
from railgauge.storage.tables import DailyTable

log = logging.getLogger(__name__)


def backfill_status(
    snapshots: DataFrame, silver_root: str, days: Days, rules: Rules = DEFAULT_RULES
) -> dict[date, int]:
    """Overwrite the silver status partitions for `days` and return the row count per day."""
    table = SilverZone(snapshots.sparkSession, silver_root).status
    envelopes = table.cluster_envelopes(filter_by_folder_date(snapshots, days), days)
    table.replace_days(days, status_rows(envelopes, rules))
    return _report_row_counts(table, days)


def backfill_weather(
    snapshots: DataFrame,
    silver_root: str,
    days: Days,
    as_of: datetime | None,
    rules: Rules = DEFAULT_RULES,
) -> dict[date, int]:
    """Overwrite the silver weather partitions for `days` and return the row count per day."""
    table = SilverZone(snapshots.sparkSession, silver_root).weather
    envelopes = table.cluster_envelopes(filter_by_folder_date(snapshots, days), days)
    table.replace_days(
        days, weather_rows(envelopes, as_of and instant_literal(as_of), rules)
    )
    return _report_row_counts(table, days)


def backfill_notices(
    snapshots: DataFrame, silver_root: str, days: Days
) -> dict[date, int]:
    """Overwrite the silver notice partitions for `days` and quarantine invalid raw text."""
    silver = SilverZone(snapshots.sparkSession, silver_root)
    deduplicated_df = deduplicate_snapshots(filter_by_folder_date(snapshots, days))
    envelopes = silver.notices.cluster_envelopes(deduplicated_df, days)
    silver.notices.replace_days(days, notice_rows(envelopes))
    silver.quarantine_notices(days)
    return _report_row_counts(silver.notices, days)


def status_silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days from `status_snapshots` and return the silver status table."""
    silver = SilverZone.in_scratch(spark)
    backfill_status(
        Dataset(spark, data_dir).snapshots(LINE_STATUS), silver.root, ALL_DAYS
    )
    return silver.status.read()


def weather_silver_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Backfill all days from `weather_snapshots` and return the silver weather table."""
    dataset = Dataset(spark, data_dir)
    silver = SilverZone.in_scratch(spark)
    backfill_weather(dataset.snapshots(FORECAST), silver.root, ALL_DAYS, as_of)
    return silver.weather.read()


def disruptions_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days from `disruption_snapshots` and return the silver notice table."""
    silver = SilverZone.in_scratch(spark)
    backfill_notices(
        Dataset(spark, data_dir).snapshots(DISRUPTIONS), silver.root, ALL_DAYS
    )
    return silver.notices.read().drop("raw_text")


def _report_row_counts(table: DailyTable, days: Days) -> dict[date, int]:
    rows_per_day = table.rows_per_day(days)
    for day, row_count in rows_per_day.items():
        log.info("wrote %d rows to %s for %s", row_count, table.folder.path, day)
    return rows_per_day
