"""Tests that compare approximate queries with exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from railgauge.audits.delivery import landing_delay_quantiles
from railgauge.days import ALL_DAYS
from railgauge.functions.quantiles import percentiles
from railgauge.marts.reasons import distinct_reasons_estimate, store_message_sketches
from railgauge.marts.weather import weather_quantiles
from railgauge.sources.schemas import CONTINUOUS_MEASURES
from railgauge.storage.gold import GoldZone
from tests.compare import run_reference_sql, records

RANK_TOLERANCE = 0.005


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(values: list[float], estimates: dict[float, float]) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for probability, estimate in estimates.items():
        assert estimate in values
        assert np.mean(np.less(values, estimate)) <= probability + RANK_TOLERANCE
        assert np.mean(np.less_equal(values, estimate)) >= probability - RANK_TOLERANCE


def test_landing_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    delays = defaultdict(list)
    deliveries = run_reference_sql("snapshot_deliveries", data_dir)
    columns = ["feed", "partition_date", "ingested_at", "landed_at"]
    for *group_key, ingested_at, landed_at in records(deliveries, *columns):
        if ingested_at:
            delays[tuple(group_key)].append((landed_at - ingested_at).total_seconds())

    estimates = records(landing_delay_quantiles(spark, data_dir))
    for feed, day, count, p50, p95, p99, max_delay in estimates:
        values = delays.pop((feed, day))
        assert (count, max_delay) == (len(values), max(values))
        assert_quantiles(values, {0.5: p50, 0.95: p95, 0.99: p99})
    assert not delays


def test_weather_quantiles_are_within_rank_tolerance(spark, data_dir):
    rows = run_reference_sql("weather_silver_backfill", data_dir)
    measurements = defaultdict(list)
    for measure in CONTINUOUS_MEASURES:
        for city, value in zip(
            rows["city_id"].to_pylist(), rows[measure].to_pylist(), strict=True
        ):
            measurements[city, measure].append(value)

    estimates = records(weather_quantiles(spark, data_dir))
    for city, measure, count, null_count, min_value, *quantiles, max_value in estimates:
        all_values = measurements.pop((city, measure))
        values = [value for value in all_values if value is not None]
        assert (count, null_count) == (len(values), len(all_values) - len(values))
        assert (min_value, max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        if values:
            assert_quantiles(
                values, dict(zip((0.05, 0.5, 0.95, 0.99), quantiles, strict=True))
            )
    assert not measurements


def test_quantiles_stay_within_tolerance_when_many_sketches_are_merged(spark):
    num_rows = 2_000_000
    df = spark.range(num_rows, numPartitions=50).selectExpr(f"id / {num_rows} AS value")
    (estimates,) = records(df.agg(*percentiles("value", [5, 50, 99])))
    assert estimates == pytest.approx((0.05, 0.5, 0.99), abs=RANK_TOLERANCE)
    assert records(df.filter("value < 0").agg(*percentiles("value", [50]))) == [(None,)]


def test_distinct_message_estimates_are_within_tolerance_for_every_period(
    spark, data_dir
):
    filter_sql = "SELECT * FROM result WHERE is_disrupted AND reason IS NOT NULL"
    statuses = run_reference_sql("status_silver_backfill", data_dir, filter_sql)
    rows = records(statuses, "partition_date", "city_id", "line_id", "reason")
    messages_by_period = defaultdict(list)
    for day, *message in rows:
        week_start = day - timedelta(days=day.weekday())
        for period in (("day", day), ("week", week_start), ("all", rows[0][0])):
            messages_by_period[period].append(tuple(message))

    for level, start, count, estimate in records(
        distinct_reasons_estimate(spark, data_dir)
    ):
        messages = messages_by_period.pop((level, start))
        assert count == len(messages)
        assert estimate == pytest.approx(len(set(messages)), rel=0.05, abs=2)
    assert not messages_by_period


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark, gold):
    status_df = spark.range(300_000).selectExpr(
        "id % 7 AS city_id",
        "'a' AS line_id",
        "string(id) AS reason",
        "true AS is_disrupted",
        "DATE '2024-03-01' AS partition_date",
    )
    store_message_sketches(status_df, gold, ALL_DAYS)
    ((sketch,),) = records(GoldZone(spark, gold).message_sketches.read(), "sketch")
    assert len(sketch) < 17_000
