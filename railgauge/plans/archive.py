"""Load historical weather observations, the ground truth for evaluating forecasts and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.days import ALL_DAYS, DateRange
from railgauge.operators.weather import (
    flatten_archive_responses,
    get_latest_archive_entries,
)
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.storage.silver import SilverZone


def load_archive(
    responses: DataFrame,
    silver_root: str,
    days: DateRange,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Upsert hourly rows from archive responses for the local dates in `days`.

    Each stored row records its source response and is only replaced by a later response.
    The load is therefore idempotent and independent of response order.
    """
    table = SilverZone(responses.sparkSession, silver_root).weather_archive
    overlapping_df = responses.filter(
        days.overlaps(F.col("start_date"), F.col("end_date"))
    )
    in_range = days.holds_date(F.col("observation_time").cast("date"))
    hourly_df = (
        flatten_archive_responses(overlapping_df, rules)
        .filter(in_range)
        .select(*table.schema.names)
    )
    table.upsert(
        hourly_df,
        lambda stored, incoming: get_latest_archive_entries(
            stored.unionByName(incoming)
        ),
    )


def weather_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every response in `weather_archive` and return the resulting hourly table."""
    silver = SilverZone.in_scratch(spark)
    load_archive(Dataset(spark, data_dir).archive_answers(), silver.root, ALL_DAYS)
    return silver.weather_archive.read().drop(
        "fetched_at", "position", "partition_date"
    )
