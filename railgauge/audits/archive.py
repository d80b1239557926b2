"""Find missing weather observations and the archive requests needed to backfill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.operators.status import CITY_HOUR_KEY
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.feeds import LINE_STATUS
from railgauge.sources.schemas import MAIN_MEASURES

# Maximum number of days in a single archive request.
MAX_REQUEST_DAYS = 31


def find_refetch_ranges(
    required_hours: DataFrame,
    archive: DataFrame,
    max_days: int = MAX_REQUEST_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return local date ranges where the archive lacks a main measure for a required city-hour.

    The join uses local time. The archive lists the repeated hour at the end of daylight saving
    time only once, so refetching would not return the second occurrence.
    """
    local_hour = rules.local_time("hour_utc").alias("local_hour")
    required = (
        required_hours.select(*CITY_HOUR_KEY).distinct().select("city_id", local_hour)
    )
    observed = archive.dropna(subset=MAIN_MEASURES).select("city_id", local_hour)
    missing_days = (
        required.join(observed, ["city_id", "local_hour"], "left_anti")
        .groupBy("city_id", F.col("local_hour").cast("date").alias("day"))
        .agg(F.count("*").alias("missing_hours"))
    )

    def day_index(*partition_cols: str):
        return (
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy("day")) - 1
        )

    return (
        missing_days.withColumn("run", F.unix_date("day") - day_index("city_id"))
        .withColumn("request", F.floor(day_index("city_id", "run") / max_days))
        .groupBy("city_id", "run", "request")
        .agg(
            F.expr("min(day) AS start_date"),
            F.expr("max(day) AS end_date"),
            F.expr("sum(missing_hours) AS missing_hours"),
        )
        .drop("run", "request")
    )


def archive_refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive requests needed to backfill weather for all hours with a status snapshot."""
    dataset = Dataset(spark, data_dir)
    status_deliveries = dataset.deliveries().filter(F.col("feed") == LINE_STATUS.name)
    return find_refetch_ranges(status_deliveries, dataset.archive_hours())
