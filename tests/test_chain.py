"""End-to-end tests that build all downstream job inputs from synthetic API responses alone."""

import json
from datetime import date

import pytest

from railgauge import commands
from railgauge.audits.delivery import feed_readiness
from railgauge.days import ALL_DAYS, DateRange
from railgauge.marts.notices import notice_status_reconciliation
from railgauge.plans.decoding import bronze_to_snapshots, decode_bronze, snapshot_table
from railgauge.sources.feeds import DISRUPTIONS, FORECAST, LINE_STATUS
from railgauge.storage.gold import GoldZone
from railgauge.storage.silver import SilverZone
from railgauge.streaming.notices import stream_new_notices
from railgauge.streaming.silver import stream_weather_upsert
from tests.compare import records
from tests.faults import SimulatedCrash, list_data_files, lose_files_and_stop
from tests.samples import (
    add_parquet_file,
    make_bronze_file,
    clock,
    hourly,
    line,
    make_response,
    utc,
    write_loose_files,
)
from tests.test_cli import run

NINE, TEN, ELEVEN, NOON = (f"2024-01-15T{hour:02d}:00" for hour in (9, 10, 11, 12))
NOTICE = {"id": "n", "affectedLines": ["a", "z"]}


@pytest.fixture
def replies(tmp_path) -> str:
    """Write API responses: 09:00 complete, 10:00 late forecast, 11:00 none, 12:00 status only."""
    responses = [
        make_response(1, LINE_STATUS, NINE, [line("a", 10)]),
        make_response(
            2, LINE_STATUS, NINE, [line("a", 4), line("b", 10)], fetched_at=utc(NOON)
        ),
        make_response(3, DISRUPTIONS, NINE, [NOTICE, json.dumps(NOTICE), {"id": 1.5}]),
        make_response(4, FORECAST, NINE, hourly(NINE, 2, precipitation=[6, 3])),
        make_response(5, LINE_STATUS, TEN, [line("a", 9)]),
        make_response(6, DISRUPTIONS, TEN, []),
        make_response(7, FORECAST, TEN, {}, fetched_at=utc("2024-01-15T11:00:01")),
        make_response(8, LINE_STATUS, NOON, [line("a", 10)]),
        make_response(9, LINE_STATUS, NOON, '[1]],"x":[2'),
    ]
    add_parquet_file(tmp_path / "data", "api_responses", responses)
    return str(tmp_path / "data")


def test_ingest_builds_gold_and_recovers_from_crash(
    spark, replies, bronze, silver, gold
):
    overview_table = GoldZone(spark, gold).line_overview
    with pytest.raises(SimulatedCrash), lose_files_and_stop(overview_table):
        commands.ingest(spark, replies, bronze, silver, gold)
    unready_df = commands.ingest(spark, replies, bronze, silver, gold)

    assert records(unready_df.drop("city_id")) == [
        (clock(TEN), "late", ["forecast"], []),
        (clock(ELEVEN), "missing", [], ["line_status", "disruptions", "forecast"]),
        (clock(NOON), "missing", [], ["disruptions", "forecast"]),
    ]
    columns = (
        "line_id",
        "severity",
        "notice_ids",
        "agreement",
        "is_heavy_rain",
        "feed_state",
    )
    assert records(overview_table.read(), *columns) == [
        ("a", 4, ["n"], "both", True, "ready"),
        ("a", 9, [], "status_only", False, "late"),
        ("a", 10, [], "neither", None, "missing"),
        ("b", 10, [], "neither", True, "ready"),
        ("z", None, ["n"], "notice_only", True, "ready"),
    ]
    quarantined = records(
        SilverZone(spark, silver).notice_quarantine.read(), "raw_text"
    )
    assert [json.loads(text) for (text,) in quarantined] == [
        json.dumps(NOTICE),
        {"id": 1.5},
    ]


def test_gate_loads_notices_with_custom_feed_prefixes_and_rules(
    spark, replies, bronze, silver, gold
):
    feeds = "line_status=metro,disruptions=metro-news"
    rules = "local_zone=Europe/Paris,heavy_rain_mm=2.5,feed_wait_seconds=10800,peak_hours=9+12"
    run("land", data=replies, bronze=bronze, feeds=feeds)
    run(
        "gate",
        bronze=bronze,
        silver=silver,
        days="2024-01-15",
        feeds=feeds,
        rules=rules,
    )
    run("refresh-gold", silver=silver, gold=gold, rules=rules)
    run("marts", silver=silver, gold=gold, only="notice_status_reconciliation")

    mart_df = spark.read.parquet(
        GoldZone(spark, gold).mart_path("notice_status_reconciliation")
    )
    assert records(mart_df, "agreement") == [
        ("both",),
        ("notice_only",),
        ("status_only",),
    ]
    weather_df = SilverZone(spark, silver).weather.read()
    assert records(weather_df, "hour_utc", "is_heavy_rain", "is_peak_hour") == [
        (clock("2024-01-15T08:00"), True, True),
        (clock(NINE), True, False),
    ]


def test_downstream_jobs_can_read_decoded_snapshots(spark, replies, bronze, silver):
    run("land", data=replies, bronze=bronze)
    run("decode", bronze=bronze, out=replies, days="2024-01-15")
    states = [
        state
        for _, state in records(feed_readiness(spark, replies), "hour_utc", "state")
    ]
    assert states == ["late", "late", "missing", "missing"]
    assert ("both",) in records(
        notice_status_reconciliation(spark, replies), "agreement"
    )
    assert commands.restate(spark, replies, silver) == [date(2024, 1, 15)]
    assert records(stream_new_notices(spark, replies), "notice_id") == [("n",)]
    assert records(stream_weather_upsert(spark, replies), "precipitation_mm") == [
        (3,),
        (6,),
    ]


def test_decoding_counts_bad_files_and_overwrites_only_requested_partitions(
    spark, bronze, tmp_path
):
    monday_file, tuesday_file = (
        make_bronze_file(DISRUPTIONS, ts, []) for ts in (NINE, "2024-01-16T09:00")
    )
    tmp_file = {**monday_file, "object_key": monday_file["object_key"] + ".tmp"}
    write_loose_files(
        bronze,
        monday_file,
        tuesday_file,
        tmp_file,
        make_bronze_file(FORECAST, NINE, {}, body="{"),
    )
    out_dir = str(tmp_path / "decoded")
    monday = date(2024, 1, 15)
    tuesday = date(2024, 1, 16)
    decode_bronze(spark, bronze, out_dir, ALL_DAYS)
    files_before = list_data_files(snapshot_table(spark, out_dir, DISRUPTIONS), tuesday)
    report = decode_bronze(spark, bronze, out_dir, DateRange.of_day(monday))
    assert (report.stray_files, report.corrupt_files) == (1, 1)
    assert report.snapshots_per_day["disruptions"] == {monday: 1}
    assert (
        list_data_files(snapshot_table(spark, out_dir, DISRUPTIONS), tuesday)
        == files_before
        != []
    )


def test_decoding_nulls_only_values_with_invalid_types(spark, tmp_path):
    envelopes = {
        LINE_STATUS: {
            "source": 5,
            "record_count": 3.0,
            "records": [line("a", 9, "x", True), 1, None],
        },
        DISRUPTIONS: {
            "source": "s",
            "record_count": "2",
            "records": [{}, None, "text", 4],
        },
        FORECAST: {
            "record_count": 1,
            "records": hourly(NINE, 2, weather_code=[2.0, 2.5]),
        },
    }
    files = [
        make_bronze_file(feed, NINE, None, file_id=file_id, body=json.dumps(envelope))
        for file_id, (feed, envelope) in enumerate(envelopes.items())
    ]
    add_parquet_file(tmp_path, "bronze_files", files)
    columns = ("snapshot_id", "source", "record_count", "entries", "filled_values")
    assert records(bronze_to_snapshots(spark, str(tmp_path)), *columns) == [
        (0, None, 3, 3, 2),
        (1, "s", None, 4, 3),
        (2, None, None, 2, 13),
    ]
