"""Tests that backfills, restatements, merges and rebuilds are idempotent and order-independent."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from railgauge.audits.snapshots import audit_rejects
from railgauge.dataset import Dataset
from railgauge.days import ALL_DAYS, DateRange
from railgauge.plans.archive import load_archive
from railgauge.plans.backfill import backfill_notices, backfill_status, backfill_weather
from railgauge.plans.compaction import compact_weather
from railgauge.plans.current_status import current_status_table, merge_line_status
from railgauge.plans.gold import STATUS_VIEW, build_gold, update_gold
from railgauge.plans.restate import restate_late_days
from railgauge.sources.feeds import DISRUPTIONS, FORECAST, LINE_STATUS
from railgauge.storage.gold import GoldZone
from railgauge.storage.silver import SilverZone
from tests.compare import assert_same_rows, run_reference_sql, records
from tests.faults import SimulatedCrash, list_data_files, lose_files_and_stop
from tests.samples import hourly, line, opened, snapshot, utc

SATURDAY = date(2024, 3, 30)
SUNDAY = date(2024, 3, 31)
MONDAY = date(2024, 4, 1)


@pytest.fixture
def dataset(spark, awkward_data) -> Dataset:
    return Dataset(spark, awkward_data)


@pytest.fixture
def zone(spark, silver) -> SilverZone:
    return SilverZone(spark, silver)


def test_adjacent_range_backfills_match_full_backfill(dataset, zone):
    snapshots_df = dataset.snapshots(LINE_STATUS)
    first_counts = backfill_status(snapshots_df, zone.root, DateRange(end=SATURDAY))
    second_counts = backfill_status(snapshots_df, zone.root, DateRange(start=SUNDAY))
    assert list(first_counts) == [SATURDAY]
    assert first_counts | second_counts == dict(
        records(zone.status.read().groupBy("partition_date").count())
    )
    assert_same_rows(
        zone.status.read(),
        run_reference_sql("status_silver_backfill", dataset.data_dir),
    )


def test_invalid_notices_are_quarantined_with_raw_text(spark, zone):
    notice_snapshot = snapshot(
        1, "2024-03-30T09:00", ['{"id": "n"}', '{"id": 5}', None]
    )
    snapshots_df = opened(spark, DISRUPTIONS, notice_snapshot, notice_snapshot)
    assert backfill_notices(snapshots_df, zone.root, ALL_DAYS) == {SATURDAY: 3}
    quarantined_rows = records(zone.notice_quarantine.read(), "position", "raw_text")
    assert quarantined_rows == [(1, '{"id": 5}'), (2, None)]


def test_rejected_statuses_are_quarantined_with_snapshot_id(spark, zone):
    status_snapshot = snapshot(8, "2024-03-30T09:00", [line("a", "10", "ten")])
    audit_rejects(opened(spark, LINE_STATUS, status_snapshot), zone.root, ALL_DAYS)
    quarantined_rows = records(
        zone.status_quarantine.read(), "snapshot_id", "outcome", "severity_text"
    )
    assert quarantined_rows == [(8, "bad_severity", "ten")]


def test_restatement_rewrites_only_affected_partitions(spark, zone):
    loaded_at = utc("2024-04-02")
    late_landed_at = utc("2024-04-03")
    days = [SATURDAY, SUNDAY, MONDAY]
    initial_snapshots = [
        snapshot(n, f"{day}T09:00", [line("a", "10")]) for n, day in enumerate(days)
    ]
    late_snapshots = [
        snapshot(11, f"{SATURDAY}T09:00", [], landed_at=late_landed_at),
        snapshot(12, f"{MONDAY}T09:00", [line("a", "3")], landed_at=late_landed_at),
    ]
    backfill_status(opened(spark, LINE_STATUS, *initial_snapshots), zone.root, ALL_DAYS)
    sunday_files = list_data_files(zone.status, SUNDAY)

    snapshots_df = opened(spark, LINE_STATUS, *initial_snapshots, *late_snapshots)
    for _ in range(2):
        assert restate_late_days(snapshots_df, zone.root, loaded_at) == {
            SATURDAY,
            MONDAY,
        }
        stored_rows = records(zone.status.read(), "partition_date", "severity")
        assert stored_rows == [(SUNDAY, 10), (MONDAY, 3)]
    assert list_data_files(zone.status, SUNDAY) == sunday_files


def test_compaction_recovers_from_crash_without_data_loss(spark, dataset, zone):
    backfill_weather(dataset.snapshots(FORECAST), zone.root, ALL_DAYS, dataset.as_of)
    with pytest.raises(SimulatedCrash), lose_files_and_stop(zone.weather, SUNDAY):
        compact_weather(spark, zone.root, ALL_DAYS)
    compact_weather(spark, zone.root, ALL_DAYS)

    expected = run_reference_sql("silver_dedup_compaction", dataset.data_dir)
    counts_df = zone.weather.read().groupBy("partition_date", "city_id").count()
    assert records(counts_df) == records(
        expected, "partition_date", "city_id", "rows_after"
    )
    assert len(list_data_files(zone.weather, SUNDAY)) == 1


def test_archive_load_is_idempotent_and_order_independent(dataset, zone):
    responses_df = dataset.archive_answers()
    is_odd = F.col("request_id") % 2 == 1
    load_archive(responses_df.filter(is_odd), zone.root, ALL_DAYS)
    load_archive(responses_df.filter(~is_odd), zone.root, DateRange(start=SUNDAY))
    load_archive(responses_df, zone.root, DateRange(end=SATURDAY))
    expected = run_reference_sql("weather_archive_load", dataset.data_dir)
    assert_same_rows(
        zone.weather_archive.read().select(*expected.column_names), expected
    )


def test_late_batch_does_not_overwrite_newer_status(spark, dataset, tmp_path):
    path = str(tmp_path / "current")
    status_df = dataset.status_rows()
    is_recent = F.col("partition_date") >= SUNDAY
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        merge_line_status(status_df.filter(batch_filter), path)
    current_df = current_status_table(spark, path).read().drop("city_bucket")
    assert_same_rows(
        current_df, run_reference_sql("current_line_status_merge", dataset.data_dir)
    )


def test_incremental_gold_build_with_restart_matches_full_build(spark, dataset, gold):
    gold_zone = GoldZone(spark, gold)
    silver_dfs = (dataset.status_rows(), dataset.weather_rows())
    build_gold(*silver_dfs, gold, DateRange(end=SATURDAY))
    saturday_files = list_data_files(gold_zone.line_hours, SATURDAY)
    with pytest.raises(SimulatedCrash), lose_files_and_stop(gold_zone.city_daily):
        build_gold(*silver_dfs, gold, DateRange(start=SUNDAY))
    build_gold(*silver_dfs, gold, DateRange(start=SUNDAY))

    mart_df = gold_zone.city_daily.read().withColumnRenamed(
        "partition_date", "utc_date"
    )
    assert_same_rows(
        mart_df, run_reference_sql("gold_city_daily_build", dataset.data_dir)
    )
    assert list_data_files(gold_zone.line_hours, SATURDAY) == saturday_files
    assert spark.catalog.getTable(STATUS_VIEW).isTemporary


def test_update_gold_rebuilds_affected_event_dates(spark, zone, gold):
    def reload_partition(day: date, *snapshots: dict) -> set[date]:
        backfill_status(
            opened(spark, LINE_STATUS, *snapshots), zone.root, DateRange.of_day(day)
        )
        return update_gold(spark, zone.root, gold, DateRange.of_day(day))

    def read_mart() -> list[tuple]:
        mart_df = GoldZone(spark, gold).city_daily.read()
        return records(mart_df, "partition_date", "worst_severity", "weather_hours")

    forecast = snapshot(1, f"{SATURDAY}T09:00", hourly(f"{SATURDAY}T23:00", 2))
    backfill_weather(
        opened(spark, FORECAST, forecast), zone.root, ALL_DAYS, utc("2025-01-01")
    )
    on_time_snapshot = snapshot(1, f"{SATURDAY}T09:00", [line("a", "10")])
    assert reload_partition(SATURDAY, on_time_snapshot) == {SATURDAY, SUNDAY}

    mispartitioned_snapshot = snapshot(
        2, f"{SATURDAY}T09:30", [line("a", "3")], folder_hour=utc(f"{MONDAY}")
    )
    assert reload_partition(MONDAY, mispartitioned_snapshot) == {SATURDAY}
    assert read_mart() == [(SATURDAY, 3, 1), (SUNDAY, None, 1)]

    assert reload_partition(MONDAY) == {SATURDAY}
    assert read_mart() == [(SATURDAY, 10, 1), (SUNDAY, None, 1)]

    june_date = date(2024, 6, 1)
    assert reload_partition(
        june_date, snapshot(3, f"{june_date}T09:00", [line("a", "10")])
    ) == {june_date}
    assert all(
        f"={june_date}/" in file for file in spark.table(STATUS_VIEW).inputFiles()
    )
