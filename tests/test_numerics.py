"""Tests for rounding and truncation edge cases, using synthetic data."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_CUTOFF
from railgauge.marts.lines import compute_daily_reliability
from railgauge.marts.weather_impact import compute_lag_correlations
from railgauge.models.bias import fit_temperature_corrections
from railgauge.session import create_small_df
from railgauge.sources.schemas import CONTINUOUS_MEASURES
from tests.compare import records
from tests.samples import utc

# A per-city constant with no exact binary representation, so averaging it causes rounding error.
CITY_CONSTANT_SQL = "0.1D + city_id / 7"


@pytest.fixture
def hours(spark, many_tasks) -> DataFrame:
    return spark.range(2000).selectExpr(
        "id", "id % 20 AS city_id", "timestamp_seconds(id DIV 20 * 3600) AS hour_utc"
    )


def test_correlation_is_null_for_constant_measure(hours):
    status_df = hours.withColumn("is_disrupted", F.expr("id % 3 = 0"))
    weather_df = hours.withColumns(
        dict.fromkeys(CONTINUOUS_MEASURES, F.expr(CITY_CONSTANT_SQL))
    )
    assert set(
        records(compute_lag_correlations(status_df, weather_df), "correlation")
    ) == {(None,)}


def test_bias_correction_is_null_for_constant_forecast(hours):
    forecasts_df = hours.selectExpr(
        "*",
        "timestamp_seconds(-1) AS ingested_at",
        f"{CITY_CONSTANT_SQL} AS temperature_c",
    )
    archive_df = hours.withColumn("temperature_c", F.expr("double(id % 13)"))
    corrections_df = fit_temperature_corrections(
        forecasts_df, archive_df, HISTORY_CUTOFF
    )
    assert set(records(corrections_df, "slope", "intercept")) == {(None, None)}


def test_reading_spanning_unix_epoch_is_split_at_midnight(spark):
    schema = "city_id int, line_id string, snapshot_id int, ingested_at timestamp"
    reading_df = create_small_df(spark, [(1, "a", 1, utc("1969-12-31T23:45"))], schema)
    daily_df = compute_daily_reliability(
        reading_df.withColumn("is_disrupted", F.lit(False))
    )
    assert records(daily_df, "utc_date", "covered_seconds") == [
        (date(1969, 12, 31), 900),
        (date(1970, 1, 1), 2700),
    ]
