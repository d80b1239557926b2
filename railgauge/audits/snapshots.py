"""Snapshot payload audits: record counts, rejected statuses and mismatched array lengths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.days import ALL_DAYS, Days
from railgauge.operators.envelopes import filter_by_folder_date
from railgauge.operators.rows import unpivot_column_groups, union_all
from railgauge.operators.status import (
    CITY_DAY_KEY,
    OUTCOME_KEPT,
    flatten_status_envelopes,
)
from railgauge.operators.weather import hourly_array
from railgauge.sources.feeds import (
    DISRUPTIONS,
    FORECAST,
    LINE_STATUS,
    SEVERITY_ONLY_FEED,
    Feed,
)
from railgauge.sources.schemas import HOURLY_FIELDS
from railgauge.storage.scratch import scratch_path
from railgauge.storage.silver import SilverZone


def check_record_counts(snapshots: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count deliveries and validate the declared record count per feed and snapshot."""
    counts = union_all(
        df.selectExpr(
            f"'{feed.name}' AS feed",
            "snapshot_id",
            "city_id",
            "record_count AS declared_count",
            "bigint(array_size(records)) AS actual_count",
        )
        for feed, df in snapshots.items()
    )
    verdict = """
        CASE WHEN actual_count IS NULL THEN 'no_records'
             WHEN declared_count IS NULL THEN 'no_count'
             WHEN declared_count != actual_count THEN 'mismatch'
             WHEN actual_count = 0 THEN 'empty'
             ELSE 'ok' END AS verdict
    """
    delivery_counts = counts.groupBy(*counts.columns).agg(
        F.count("*").alias("deliveries")
    )
    return delivery_counts.selectExpr(
        "feed",
        "snapshot_id",
        "city_id",
        "deliveries",
        "declared_count",
        "actual_count",
        verdict,
    )


def audit_rejects(snapshots: DataFrame, silver_root: str, days: Days) -> DataFrame:
    """Quarantine items the status transform rejects on `days`, and count all items by outcome."""
    quarantine = SilverZone(snapshots.sparkSession, silver_root).status_quarantine
    items = flatten_status_envelopes(filter_by_folder_date(snapshots, days))
    quarantine.replace_days(
        days, quarantine.cluster(items.filter(F.col("outcome") != OUTCOME_KEPT))
    )
    return items.groupBy(*CITY_DAY_KEY, "outcome").agg(F.count("*").alias("items"))


def profile_arrays(snapshots: DataFrame) -> DataFrame:
    """Count null arrays, length mismatches and null elements per city, day and forecast variable.

    Each array is reduced to its size and non-null count before redelivered snapshots are
    deduplicated, so the arrays themselves are never shuffled.
    """
    names = [field.name for field in HOURLY_FIELDS]
    sizes = snapshots.select(
        "snapshot_id",
        *CITY_DAY_KEY,
        *(F.array_size(hourly_array(name)).alias(f"{name}_size") for name in names),
        *(
            F.array_size(F.array_compact(hourly_array(n))).alias(f"{n}_filled")
            for n in names
        ),
    ).distinct()
    column_groups = {
        n: {"size": F.col(f"{n}_size"), "filled": F.col(f"{n}_filled")} for n in names
    }
    stats = unpivot_column_groups(
        sizes, [*CITY_DAY_KEY, "time_size"], "variable", column_groups
    )
    return stats.groupBy(*CITY_DAY_KEY, "variable").agg(
        F.expr("count(*) AS snapshots"),
        F.expr("count_if(size IS NULL) AS null_arrays"),
        F.expr("count_if(size < time_size) AS shorter_arrays"),
        F.expr("count_if(size > time_size) AS longer_arrays"),
        F.expr("coalesce(sum(size), 0) AS elements"),
        F.expr("coalesce(sum(size - filled), 0) AS null_elements"),
    )


def record_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and actual record counts for every transit envelope."""
    dataset = Dataset(spark, data_dir)
    feeds = (SEVERITY_ONLY_FEED, DISRUPTIONS)
    return check_record_counts({feed: dataset.snapshots(feed) for feed in feeds})


def status_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshots, lines and statuses that the silver transform accepts or rejects."""
    snapshots = Dataset(spark, data_dir).snapshots(LINE_STATUS)
    return audit_rejects(snapshots, scratch_path(spark, "silver"), ALL_DAYS)


def weather_array_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed forecast arrays that cause silver weather rows to be dropped or padded."""
    return profile_arrays(Dataset(spark, data_dir).snapshots(FORECAST))
