"""Restate only the silver status partitions affected by late-arriving or rerun snapshots."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_CUTOFF, Dataset
from railgauge.days import ALL_DAYS, DaySet
from railgauge.functions.times import instant_literal
from railgauge.operators.envelopes import filter_by_folder_date
from railgauge.operators.rows import get_latest_per_key
from railgauge.operators.status import status_rows
from railgauge.plans.backfill import backfill_status
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.session import create_small_df
from railgauge.sources.feeds import LINE_STATUS
from railgauge.storage.silver import SilverZone

log = logging.getLogger(__name__)


def get_latest_versions(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per scheduled run. As in bronze, reruns replace earlier ones."""
    run_key = ["city_id", "folder_hour", "ingested_at_text"]
    return get_latest_per_key(snapshots, run_key, ["landed_at", "snapshot_id"])


def restate_late_days(
    snapshots: DataFrame,
    silver_root: str,
    loaded_at: datetime | None,
    rules: Rules = DEFAULT_RULES,
) -> DaySet:
    """Rebuild and return the days that received a snapshot after `loaded_at`.

    If `loaded_at` is None, run an initial load of all days, also deduplicated to one version per
    run. Other partitions are not touched. A restated day with no remaining rows is cleared.
    """
    is_new = (
        F.col("landed_at") > instant_literal(loaded_at) if loaded_at else F.lit(True)
    )
    days = DaySet.found_in(snapshots.filter(is_new))
    if days:
        table = SilverZone(snapshots.sparkSession, silver_root).status
        versions = get_latest_versions(filter_by_folder_date(snapshots, days))
        table.replace_days(
            days, status_rows(table.cluster_envelopes(versions, days), rules)
        )
    log.info("restated %d days in %s", len(days), silver_root)
    return days


def silver_day_restate(
    spark: SparkSession, data_dir: str, loaded_at: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Load silver as of `loaded_at`, restate it, and return daily row counts before and after."""
    snapshots = Dataset(spark, data_dir).snapshots(LINE_STATUS)
    silver = SilverZone.in_scratch(spark)
    initial_snapshots = snapshots.filter(
        F.col("landed_at") <= instant_literal(loaded_at)
    )
    rows_before = backfill_status(
        get_latest_versions(initial_snapshots), silver.root, ALL_DAYS
    )
    restated_days = restate_late_days(snapshots, silver.root, loaded_at)

    counts_before = create_small_df(
        spark,
        [
            (day, day in restated_days, rows_before.get(day, 0))
            for day in restated_days | set(rows_before)
        ],
        "partition_date date, restated boolean, rows_before bigint",
    )
    counts_after = (
        silver.status.read()
        .groupBy("partition_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if("is_disrupted").alias("disrupted_after"),
        )
    )
    days = snapshots.select("partition_date").distinct()
    joined = days.join(counts_before, "partition_date", "left").join(
        counts_after, "partition_date", "left"
    )
    return joined.fillna(0).fillna(False)
