"""Tests that large inputs increase task count rather than task size, without changing results."""

import re
from pathlib import Path

import pytest

from railgauge.audits.silver import silver_quality_tests
from railgauge.dataset import Dataset
from railgauge.marts.notices import notice_lead_times
from railgauge.marts.weather_impact import rain_attributable_disruption
from railgauge.models import features, linear
from railgauge.operators import spreading
from railgauge.plans import compaction
from railgauge.plans.bronze_to_silver import weather_bronze_to_silver
from railgauge.plans.end_to_end import ingest_responses
from railgauge.sources.feeds import FORECAST, LINE_STATUS
from railgauge.storage import tables
from railgauge.storage.silver import SilverZone
from railgauge.streaming import status_changes
from tests import samples
from tests.compare import assert_same_rows, run_reference_sql, get_query_plan, records
from tests.faults import SimulatedCrash


@pytest.fixture
def large_inputs(monkeypatch):
    """Lower the target bytes per task so that a few kilobytes count as a large input."""
    monkeypatch.setattr(spreading, "STORED_BYTES_PER_TASK", 1024)


def get_repartition_keys(df) -> list[str]:
    """Return the key columns of each hash repartition with an explicit partition count."""
    keys = re.findall(
        r"hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", get_query_plan(df)
    )
    return sorted(" ".join(re.findall(r"(\w+)#", key)) for key in keys)


def test_partition_count_scales_with_input_size(spark):
    cores = spark.sparkContext.defaultParallelism
    rows_per_task = spreading.STORED_BYTES_PER_TASK // 8
    for num_partitions in (2 * cores, 20 * cores):
        df = spreading.spread(spark.range(num_partitions * rows_per_task), "id")
        assert f", {num_partitions}), REPARTITION_BY_NUM" in get_query_plan(df)
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    for df in (spark.range(10), unknown_size_df):
        assert spreading.spread(df, "id") is df


def test_uniqueness_checks_repartition_by_snapshot_id(spark, small_data, large_inputs):
    results_df = silver_quality_tests(spark, small_data)
    assert get_repartition_keys(results_df) == ["snapshot_id", "snapshot_id"]
    assert_same_rows(results_df, run_reference_sql("silver_quality_tests", small_data))


def test_notice_lead_times_repartitions_and_avoids_broadcast(
    spark, small_data, large_inputs
):
    lead_times_df = notice_lead_times(spark, small_data)
    assert get_repartition_keys(lead_times_df) == [
        "city_id hour_utc",
        "city_id line_id",
    ]
    assert "Broadcast" not in get_query_plan(lead_times_df)
    assert_same_rows(lead_times_df, run_reference_sql("notice_lead_times", small_data))


@pytest.fixture
def large_days(monkeypatch):
    """Lower the target task size to 20 envelopes."""
    monkeypatch.setattr(tables, "MIN_BYTES_PER_TASK", 1)
    monkeypatch.setattr(tables, "MAX_ENVELOPES_PER_TASK", 20)


def test_compaction_prefilters_superseded_snapshots(spark):
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 2) AS city_id",
        "timestamp_seconds(0) AS hour_utc",
        "date'2024-03-01' AS partition_date",
        "if(id % 3 = 1, NULL, timestamp_seconds(id)) AS ingested_at",
    )
    counts_df = compaction._prefilter_latest_candidates(df).groupBy("city_id").count()
    assert dict(counts_df.collect()) == {0: 1, 1: 100, None: 1}


@pytest.mark.parametrize("words", [1, compaction.BITMAP_WORDS])
def test_large_partition_compaction_is_independent_of_bitmap_size(
    spark, awkward_data, large_days, monkeypatch, words
):
    monkeypatch.setattr(compaction, "BITMAP_WORDS", words)
    compacted_df = compaction.silver_dedup_compaction(spark, awkward_data)
    assert_same_rows(
        compacted_df, run_reference_sql("silver_dedup_compaction", awkward_data)
    )


def rows_per_file(df) -> list[int]:
    counts_df = df.selectExpr("input_file_name() AS file").groupBy("file").count()
    return [row_count for _, row_count in counts_df.collect()]


def test_large_response_partitions_are_flattened_in_small_tasks(
    spark, bronze, silver, large_days
):
    forecast = samples.hourly("2024-03-01", 2)
    responses = [
        samples.make_response(n, FORECAST, f"2024-03-0{1 + n % 2}", forecast, city_id=n)
        for n in range(200)
    ]
    ingest_responses(
        samples.make_df(spark, "api_responses", *responses), bronze, silver
    )
    row_counts = rows_per_file(SilverZone(spark, silver).weather.read())
    assert sum(row_counts) == 400 and max(row_counts) <= 80


def test_forecast_deduplication_repartitions_by_horizon(
    spark, small_data, large_inputs
):
    attribution_df = rain_attributable_disruption(spark, small_data)
    assert any(key.endswith("horizon") for key in get_repartition_keys(attribution_df))
    assert_same_rows(
        attribution_df, run_reference_sql("rain_attributable_disruption", small_data)
    )


def test_large_bronze_partitions_are_flattened_in_small_tasks(
    spark, tmp_path, large_days
):
    forecast = samples.hourly("2024-03-01", 2)
    timestamps = (
        f"2024-03-0{day}T00:{minute:02d}" for day in (1, 2) for minute in range(60)
    )
    files = [
        samples.make_bronze_file(FORECAST, timestamp, forecast)
        for timestamp in timestamps
    ]
    samples.add_parquet_file(tmp_path, "bronze_files", files)
    row_counts = rows_per_file(weather_bronze_to_silver(spark, str(tmp_path)))
    assert sum(row_counts) == 240 and max(row_counts) <= 80


def test_large_training_set_is_repartitioned_without_changing_model(spark, monkeypatch):
    num_rows = 1000 * (spark.sparkContext.defaultParallelism + 1)
    train_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id", "id % 7 > id % 5 AS label"
    )
    feature_exprs = {"a": "id % 7", "b": "id % 3"}
    expected = linear.fit_classifier(train_df, feature_exprs, 0.01)
    partition_sizes, original_fit = [], linear._fit

    def spy_fit(examples_df, *args):
        counts_df = (
            examples_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())
        return original_fit(examples_df, *args)

    monkeypatch.setattr(linear, "_fit", spy_fit)
    monkeypatch.setattr(linear, "VALUES_PER_TASK", 2000)
    model = linear.fit_classifier(train_df, feature_exprs, 0.01)
    assert sum(partition_sizes) == num_rows and max(partition_sizes) < 1200
    assert model.weights == pytest.approx(expected.weights, abs=1e-9)


def test_feature_table_uses_small_scan_partitions_and_shuffles_only_latest_forecasts(
    spark, tmp_path, monkeypatch
):
    num_files = 4 * spark.sparkContext.defaultParallelism
    for snapshot_id in range(num_files):
        forecast = samples.snapshot(
            snapshot_id, "2024-03-01T00:00", samples.hourly("2024-03-01", 48)
        )
        table_dir = samples.add_parquet_file(
            tmp_path, FORECAST.snapshot_table, [forecast]
        )
    status = samples.snapshot(1, "2024-03-01T05:00", [samples.line("a", "3")])
    samples.add_parquet_file(tmp_path, LINE_STATUS.snapshot_table, [status])
    max_file_bytes = max(file.stat().st_size for file in Path(table_dir).iterdir())
    monkeypatch.setattr(spreading, "STORED_BYTES_PER_TASK", max_file_bytes)
    calls = []
    original_replace_days = tables.DailyTable.replace_days

    def spy_replace_days(table, days, df) -> None:
        forecasts_df = Dataset(spark, str(tmp_path)).weather_rows()
        calls.append((forecasts_df.rdd.getNumPartitions(), get_query_plan(df)))
        original_replace_days(table, days, df)

    monkeypatch.setattr(tables.DailyTable, "replace_days", spy_replace_days)
    assert features.disruption_feature_table(spark, str(tmp_path)).count() == 1
    [(num_partitions, plan)] = calls
    assert num_partitions == num_files
    assert ", 1, Partial" in plan and "REPARTITION_BY_NUM" not in plan


def test_feature_table_selects_latest_forecast_across_partitions(
    spark, tmp_path, large_inputs
):
    def make_forecast(snapshot_id, hour: int, precipitation: list, **overrides) -> dict:
        payload = samples.hourly(
            "2024-03-01", len(precipitation), precipitation=precipitation
        )
        return samples.snapshot(
            snapshot_id, f"2024-03-01T0{hour}:00", payload, **overrides
        )

    # Synthetic snapshots, some of them intentionally incomplete.
    forecasts = [
        make_forecast(2, 0, [2, 2, 2, 2]),
        make_forecast(1, 0, [1, 1, 1, 1]),
        make_forecast(None, 1, [3, 3, None, 3]),
        make_forecast(4, 2, []),
        make_forecast(5, 2, [5, 5, 5, 5], ingested_at=None),
        make_forecast(6, 2, [6, 6, 6, 6], city_id=None),
    ]
    for forecast in forecasts * 2:
        samples.add_parquet_file(tmp_path, FORECAST.snapshot_table, [forecast])
    lines = [samples.line("a", "3"), samples.line(None, "3")]
    status_snapshots = [
        samples.snapshot(hour, f"2024-03-01T0{hour}:00", lines) for hour in (1, 2, 3)
    ]
    null_city_snapshot = samples.snapshot(4, "2024-03-01T03:00", lines, city_id=None)
    samples.add_parquet_file(
        tmp_path,
        LINE_STATUS.snapshot_table,
        [*status_snapshots, null_city_snapshot] * 2,
    )
    features_df = features.disruption_feature_table(spark, str(tmp_path))
    assert records(features_df, "city_id", "hour_of_day", "precipitation_mm") == [
        (None, 3, None),
        (1, 1, 2),
        (1, 2, None),
        (1, 3, 3),
    ]


@pytest.mark.parametrize("usual, inside", [("64m", "1024"), ("512b", "512b")])
def test_small_scans_caps_and_restores_max_partition_bytes(
    spark, large_inputs, usual, inside
):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(conf_key, usual)
    with pytest.raises(SimulatedCrash), spreading.small_scans(session):
        assert session.conf.get(conf_key) == inside
        raise SimulatedCrash
    assert session.conf.get(conf_key) == usual


def test_status_backlog_is_repartitioned_before_change_detection(
    spark, small_data, large_inputs, monkeypatch
):
    repartition_keys = []
    original_with_previous = status_changes._with_previous

    def spy_with_previous(readings_df, daily_df, previous_df):
        repartition_keys.extend(get_repartition_keys(readings_df))
        return original_with_previous(readings_df, daily_df, previous_df)

    monkeypatch.setattr(status_changes, "_with_previous", spy_with_previous)
    alerts_df = status_changes.stream_status_changes(spark, small_data)
    assert repartition_keys == ["city_id line_id day"]
    assert_same_rows(alerts_df, run_reference_sql("stream_status_changes", small_data))
