"""Not-null, range and uniqueness tests that the silver tables should pass before gold is built."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.operators.spreading import spread


@dataclass(frozen=True)
class Expectations:
    """Data quality expectations for a table."""

    table_name: str
    # SQL conditions by test name. A row fails if the condition is false; null passes.
    conditions: Mapping[str, str]
    # Name of the uniqueness test. Each row after the first per `unique_key` counts as a failure.
    unique_test: str
    unique_key: Sequence[str]
    # High-cardinality subset of `unique_key` that clusters the stored rows, for a cheaper shuffle.
    stored_by: Sequence[str] = ()


STATUS_EXPECTATIONS = Expectations(
    table_name="status",
    conditions={
        "ingested_at_not_null": "ingested_at IS NOT NULL",
        "line_name_not_null": "line_name IS NOT NULL",
        "severity_range": "severity BETWEEN 0 AND 20",
        "reason_when_disrupted": "NOT is_disrupted OR reason IS NOT NULL",
    },
    unique_test="unique_rows",
    # The remaining columns are determined by the snapshot or the severity.
    unique_key=(
        "snapshot_id",
        "line_id",
        "line_name",
        "mode_name",
        "status_id",
        "severity",
        "severity_description",
        "reason",
    ),
    stored_by=("snapshot_id",),
)
WEATHER_EXPECTATIONS = Expectations(
    table_name="weather",
    conditions={
        "ingested_at_not_null": "ingested_at IS NOT NULL",
        "temperature_not_null": "temperature_c IS NOT NULL",
        "precipitation_not_negative": "precipitation_mm >= 0",
        "cloud_cover_range": "cloud_cover_pct BETWEEN 0 AND 100",
    },
    unique_test="unique_hours",
    unique_key=("snapshot_id", "hour_utc"),
    stored_by=("snapshot_id",),
)


def check_expectations(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Run all tests in a single pass and return one row per test with its failed row count."""
    conditions = expectations.conditions
    key = expectations.unique_key
    failure_flags = (
        F.expr(f"NOT ({sql}) AS fails_{test}") for test, sql in conditions.items()
    )
    flagged = spread(df.select(*key, *failure_flags), *(expectations.stored_by or key))
    counts_by_key = flagged.groupBy(*key).agg(
        F.expr("count(*) AS copies"),
        *(F.expr(f"count_if(fails_{test}) AS {test}") for test in conditions),
    )
    totals = counts_by_key.selectExpr(
        "sum(copies) AS tested_rows",
        *(f"sum({test}) AS {test}" for test in conditions),
        f"sum(copies - 1) AS {expectations.unique_test}",
    ).fillna(0)
    return totals.unpivot("tested_rows", None, "test_name", "failed_rows").select(
        F.lit(expectations.table_name).alias("table_name"),
        "test_name",
        "tested_rows",
        "failed_rows",
        F.expr("failed_rows = 0 AS passed"),
    )


def check_silver(statuses: DataFrame, weather: DataFrame) -> DataFrame:
    """Run the standard tests on both silver tables. Failures are reported, never raised."""
    return check_expectations(statuses, STATUS_EXPECTATIONS).unionByName(
        check_expectations(weather, WEATHER_EXPECTATIONS)
    )


def silver_quality_tests(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Run the data quality tests on the silver rows of all snapshots."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    return check_silver(dataset.status_rows(), dataset.weather_rows())
