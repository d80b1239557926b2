"""Deduplicate and compact silver weather partitions, where successive snapshots repeat hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.days import ALL_DAYS, Days
from railgauge.operators.rows import get_latest_per_key
from railgauge.operators.weather import FORECAST_ORDER
from railgauge.plans.backfill import backfill_weather
from railgauge.sources.feeds import FORECAST
from railgauge.storage.scratch import materialize
from railgauge.storage.silver import SilverZone

_DEDUP_KEY = ["city_id", "hour_utc", "partition_date"]
# Maximum size, in 64-bit words, of the bitmap marking snapshots that contain an hour's latest row.
BITMAP_WORDS = 1 << 19


def compact_weather(spark: SparkSession, silver_root: str, days: Days) -> None:
    """Keep the latest row per day, city and hour, and compact each partition into a few files.

    Rows never move between date partitions. Compaction is idempotent, and an interrupted rewrite
    loses no data.
    """
    table = SilverZone(spark, silver_root).weather
    table.rewrite_days(
        days,
        lambda rows: get_latest_per_key(
            _prefilter_latest_candidates(rows), _DEDUP_KEY, FORECAST_ORDER
        ),
    )


def silver_dedup_compaction(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Backfill and compact all weather partitions; return before/after stats per day and city."""
    dataset = Dataset(spark, data_dir)
    silver = SilverZone.in_scratch(spark)
    group_keys = ["partition_date", "city_id"]

    backfill_weather(dataset.snapshots(FORECAST), silver.root, ALL_DAYS, as_of)
    uncompacted_counts = (
        silver.weather.read()
        .groupBy(*group_keys)
        .agg(F.count("*").alias("rows_before"))
    )
    before_df = materialize(uncompacted_counts, "rows-before")
    compact_weather(spark, silver.root, ALL_DAYS)

    compacted_groups = silver.weather.read().groupBy(*group_keys)
    after_df = compacted_groups.agg(
        F.count("*").alias("rows_after"),
        F.count_if("is_heavy_rain").alias("heavy_rain_rows"),
        F.sum("precipitation_mm").alias("precipitation_mm"),
    )
    return before_df.join(after_df, group_keys)


def _prefilter_latest_candidates(rows: DataFrame) -> DataFrame:
    """Keep rows that could be the latest for their key, to avoid sorting most of the others.

    A scan of the keys and timestamps marks the latest snapshots in a bounded bitmap. Hash collisions
    only cause false positives, so the bitmap size affects performance but not the final result.
    """
    snapshot_hash = F.xxhash64("city_id", "partition_date", "ingested_at")
    word_index = F.pmod(F.shiftright(snapshot_hash, 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), snapshot_hash.bitwiseAND(63).cast("int")
    )
    latest_df = rows.groupBy(*_DEDUP_KEY).agg(F.max("ingested_at").alias("ingested_at"))
    bitmap_df = latest_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_candidate = (F.col("word") == word_index) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(
        F.broadcast(materialize(bitmap_df, "newest-snapshots")), is_candidate, "semi"
    )
