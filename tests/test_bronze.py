"""Tests for landing API responses in bronze and loading each bronze layout into silver."""

import json
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from railgauge.audits.bronze import profile_json_fields
from railgauge.days import ALL_DAYS, DateRange
from railgauge.plans.bronze_to_silver import load_status, load_weather
from railgauge.plans.end_to_end import ingest_responses
from railgauge.plans.gate import run_gated_transforms
from railgauge.plans.landing import land_feeds
from railgauge.sources.bronze import ONLY_CITY, read_bronze
from railgauge.sources.feeds import DISRUPTIONS, FEEDS, FORECAST, LINE_STATUS
from railgauge.storage import tables
from railgauge.storage.silver import SilverZone
from tests.compare import get_query_plan, records
from tests.faults import SimulatedCrash, list_data_files, lose_files_and_stop
from tests.samples import (
    add_parquet_file,
    make_bronze_file,
    clock,
    make_df,
    hourly,
    make_object_key,
    line,
    make_response,
    utc,
    write_loose_files,
)

SATURDAY = date(2024, 6, 15)
SUNDAY = date(2024, 6, 16)


def read_landed_envelopes(bronze: str) -> dict[tuple[int, str], dict]:
    """Read all bronze envelopes, asserting each is in the partition given by its object key."""
    envelopes = {}
    for file in Path(bronze).glob("*/*/year=*/*/*/*/part-*"):
        for envelope in map(
            json.loads, file.read_text().removesuffix("\n").split("\n")
        ):
            key = (envelope.pop("city_id"), envelope.pop("object_key"))
            assert key not in envelopes
            assert Path(bronze, key[1]).parent == file.parent
            envelopes[key] = envelope
    return envelopes


def test_landing_stores_full_payload_as_one_json_line(spark, bronze):
    payload = [{"id": "é\n", "unknown": {"records": [1.50, 10**30]}}, None]
    forecast = {"hourly": {}, "latitude": 51.5}
    responses_df = make_df(
        spark,
        "api_responses",
        make_response(
            1, LINE_STATUS, "2024-06-15T09:00", json.dumps(payload, indent=2)
        ),
        make_response(2, FORECAST, "2024-06-15T09:00:00.5", forecast),
    )
    land_feeds(responses_df, bronze)
    assert read_landed_envelopes(bronze) == {
        (1, make_object_key(LINE_STATUS, "2024-06-15T09:00")): {
            "response_id": 1,
            "fetched_at": "2024-06-15T09:01:00+00:00",
            "ingested_at": "2024-06-15T09:00:00+00:00",
            "source": "transit_api",
            "data_type": "line_status",
            "record_count": 2,
            "records": payload,
        },
        (1, make_object_key(FORECAST, "2024-06-15T09:00")): {
            "response_id": 2,
            "fetched_at": "2024-06-15T09:01:00.500000+00:00",
            "ingested_at": "2024-06-15T09:00:00.500000+00:00",
            "source": "weather_api",
            "records": forecast,
        },
    }


def test_landing_rerun_upserts_by_key(spark, bronze):
    def land(*responses: dict) -> list[int]:
        written_df = land_feeds(
            make_df(spark, "api_responses", *responses), bronze, [DISRUPTIONS]
        )
        return [response_id for (response_id,) in records(written_df, "response_id")]

    nine_am = "2024-06-15T09:00"
    ten_am = "2024-06-15T10:00"
    first_run = [
        make_response(1, DISRUPTIONS, nine_am, []),
        make_response(2, DISRUPTIONS, nine_am, [], city_id=2),
        make_response(3, DISRUPTIONS, ten_am, []),
    ]
    second_run = [
        make_response(
            4, DISRUPTIONS, nine_am, [{}], fetched_at=utc("2024-06-15T12:00")
        ),
        make_response(5, DISRUPTIONS, nine_am, [], city_id=2, http_status=500),
        make_response(6, DISRUPTIONS, ten_am, "[1, 2"),
    ]
    assert land(*first_run) == [1, 2, 3]
    assert land(*second_run) == [4]
    assert land(*first_run) == [2, 3]
    envelopes = read_landed_envelopes(bronze).values()
    assert sorted(envelope["response_id"] for envelope in envelopes) == [2, 3, 4]


def make_status_files() -> list[dict]:
    valid = make_bronze_file(
        LINE_STATUS, "2024-06-15T09:00", [line("a", 10, "9", "ten"), line("b")]
    )
    key = valid["object_key"]
    multiline_body = json.dumps(json.loads(valid["body"]), indent=1)
    return [
        valid,
        {
            **valid,
            "object_key": key.replace(".json", "_copy.json"),
            "body": multiline_body,
        },
        # Synthetic bad files: a truncated body, paths too shallow and too deep, and a temp file.
        {
            **valid,
            "object_key": key.replace(".json", "_cut.json"),
            "body": valid["body"][:-9],
        },
        {**valid, "object_key": key.replace("hour=09/", "")},
        {**valid, "object_key": key.replace("hour=09/", "hour=09/retry/")},
        {**valid, "object_key": key + ".tmp"},
        make_bronze_file(LINE_STATUS, "2024-06-16T00:00", [line("c", 3)]),
    ]


@pytest.mark.parametrize("layout", ["file table", "city folders", "single city"])
def test_every_layout_loads_the_same_rows(spark, tmp_path, bronze, silver, layout):
    if layout == "file table":
        bronze = add_parquet_file(tmp_path, "bronze_files", make_status_files())
    else:
        write_loose_files(
            bronze, *make_status_files(), city_folders=layout == "city folders"
        )

    report = load_status(spark, bronze, silver, DateRange.of_day(SATURDAY))
    assert report.rows_per_day == {SATURDAY: 4}
    assert report.corrupt_files == 1
    drop_counts = {reason: count for reason, count in report.dropped.items() if count}
    assert drop_counts == {"bad_severity": 2, "no_statuses": 2}
    city = ONLY_CITY if layout == "single city" else 1
    actual = records(
        SilverZone(spark, silver).status.read(), "city_id", "severity", "ingested_at"
    )
    assert actual == [
        (city, severity, clock("2024-06-15T09:00")) for severity in (9, 9, 10, 10)
    ]


def test_loads_mixed_layouts_under_one_root(spark, bronze, silver):
    nine_am = "2024-06-15T09:00"
    response = make_response(1, LINE_STATUS, nine_am, [line("landed", 10)])
    land_feeds(make_df(spark, "api_responses", response), bronze, [LINE_STATUS])
    write_loose_files(
        bronze, make_bronze_file(LINE_STATUS, nine_am, [line("in city", 10)], city_id=2)
    )
    write_loose_files(
        bronze,
        make_bronze_file(LINE_STATUS, nine_am, [line("bare", 10)]),
        city_folders=False,
    )
    load_status(spark, bronze, silver, DateRange.of_day(SATURDAY))
    actual = records(SilverZone(spark, silver).status.read(), "city_id", "line_id")
    assert actual == [(ONLY_CITY, "bare"), (1, "landed"), (2, "in city")]


def test_type_mismatch_does_not_affect_other_elements(spark, bronze, silver):
    # Synthetic type errors: a number as a line, a fractional weather code and a string temperature.
    lines = [
        line("a", 10, "9", 8.0),
        5,
        {"id": 7, "lineStatuses": ["?", {"statusSeverity": 1}]},
    ]
    forecast = hourly(
        "2024-06-15", 3, weather_code=[1, 3.0, 2.5], temperature_2m=[4, "n/a", 0.1]
    )
    for feed, payload in ((LINE_STATUS, lines), (FORECAST, forecast)):
        write_loose_files(bronze, make_bronze_file(feed, "2024-06-15T09:00", payload))
    load_status(spark, bronze, silver, ALL_DAYS)
    load_weather(spark, bronze, silver, ALL_DAYS)
    zone = SilverZone(spark, silver)
    assert records(zone.status.read(), "line_id", "severity") == [
        ("7", 1),
        ("a", 9),
        ("a", 10),
    ]
    weather_rows = records(
        zone.weather.read(), "position", "weather_code", "temperature_c"
    )
    assert weather_rows == [(0, 1, 4), (1, 3, None), (2, None, 0.1)]


@pytest.mark.parametrize(
    ("days", "shuffles"), [(DateRange.of_day(SATURDAY), 0), (ALL_DAYS, 1)]
)
def test_raw_json_is_never_shuffled(spark, bronze, silver, monkeypatch, days, shuffles):
    plans = []
    original_write = tables.PartitionedTable._write

    def capture_plan_and_write(table, df) -> None:
        plans.append(get_query_plan(df))
        original_write(table, df)

    monkeypatch.setattr(tables.PartitionedTable, "_write", capture_plan_and_write)
    write_loose_files(bronze, *make_status_files())
    load_status(spark, bronze, silver, days)
    exchanges = re.findall(r"\(\d+\) Exchange\n.*", plans[0])
    assert len(exchanges) == shuffles and "body" not in str(exchanges)


def test_single_day_write_parallelism_scales_with_input_size(
    spark, bronze, silver, monkeypatch
):
    def load_and_count_files() -> int:
        load_status(spark, bronze, silver, DateRange.of_day(SATURDAY))
        return len(list_data_files(SilverZone(spark, silver).status, SATURDAY))

    times = (f"2024-06-15T{hour:02d}:00" for hour in range(24))
    write_loose_files(
        bronze, *(make_bronze_file(LINE_STATUS, ts, [line("a", 10)]) for ts in times)
    )
    assert load_and_count_files() == 1
    monkeypatch.setattr(tables, "MIN_BYTES_PER_TASK", 100)
    assert load_and_count_files() >= min(spark.sparkContext.defaultParallelism, 24) // 2


def test_landing_rerun_writes_only_new_hour_partitions(spark, bronze):
    responses = [
        make_response(hour, DISRUPTIONS, f"2024-06-15T{hour}:00", [])
        for hour in (10, 11)
    ]
    land_feeds(make_df(spark, "api_responses", responses[0]), bronze, [DISRUPTIONS])
    files_before = set(Path(bronze).rglob("part-*"))
    land_feeds(make_df(spark, "api_responses", *responses), bronze, [DISRUPTIONS])
    assert files_before < set(Path(bronze).rglob("part-*"))


def test_field_profiling_handles_deeply_nested_json(spark):
    # Synthetic bodies, nested too deeply for a recursive parser. The last two are invalid JSON.
    depth = 12_000
    template = '{"a":' + "[" * depth + '{"]": null}, %s' + "]" * depth + "}"
    bodies = [template % "1", template % "NaN", template[:-1] % "1"]
    files = [
        make_bronze_file(FORECAST, "2024-06-15T09:00", None, body=body)
        for body in bodies
    ]
    fields_df = profile_json_fields(make_df(spark, "bronze_files", *files)).filter(
        "json_type != 'array'"
    )
    inner_path = "a" + "[]" * depth
    expected = [
        (inner_path, "number", 1),
        (inner_path, "object", 1),
        (f"{inner_path}.]", "null", 1),
    ]
    assert records(fields_df, "path", "json_type", "files") == expected


def test_read_bronze_prunes_partitions_by_date(spark, bronze):
    write_loose_files(bronze, *make_status_files())
    bronze_df = read_bronze(spark, bronze, [LINE_STATUS], DateRange.of_day(SUNDAY))
    assert [file.rpartition("/")[2] for file in bronze_df.inputFiles()] == [
        "20240616_000000.json"
    ]


def test_load_supports_custom_feed_prefix(spark, bronze, silver):
    feed = replace(LINE_STATUS, prefix="metro/status")
    file = make_bronze_file(feed, "2024-06-15T09:00", [line("a", 10)])
    write_loose_files(bronze, file, city_folders=False)
    assert load_status(spark, bronze, silver, ALL_DAYS, feed=feed).rows == 1


def test_load_overwrites_only_requested_partitions_and_handles_empty_days(
    spark, bronze, silver
):
    write_loose_files(bronze, *make_status_files())
    for days in (ALL_DAYS, DateRange.of_day(SUNDAY)):
        load_status(spark, bronze, silver, days)
    assert (
        load_status(spark, bronze, silver, DateRange.of_day(date(2024, 6, 1))).rows == 0
    )
    assert load_weather(spark, bronze, silver, ALL_DAYS).rows == 0
    with pytest.raises(FileNotFoundError, match="mistyped"):
        load_status(spark, f"{bronze}/mistyped", silver, ALL_DAYS)
    assert SilverZone(spark, silver).status.rows_per_day(ALL_DAYS) == {
        SATURDAY: 4,
        SUNDAY: 1,
    }


def test_weather_cutoff_defaults_to_now_and_can_be_overridden(spark, bronze, silver):
    times = ["2024-06-15T10:00", "2024-06-15T11:00", "2999-01-01T00:00"]
    payload = hourly(times[0], 3, time=times)
    write_loose_files(bronze, make_bronze_file(FORECAST, "2024-06-15T09:00", payload))
    assert load_weather(spark, bronze, silver, ALL_DAYS).rows == 2
    report = load_weather(
        spark, bronze, silver, ALL_DAYS, as_of=utc("2024-06-15T09:00")
    )
    assert (report.rows, report.dropped["future_hour"]) == (1, 2)
    assert load_weather(spark, bronze, silver, ALL_DAYS, known_at_fetch=True) == report


def test_ingest_reloads_only_affected_partitions(spark, bronze, silver):
    def ingest(*days: int) -> list[int]:
        responses = [
            make_response(d, LINE_STATUS, f"2024-06-{d}T09:00", [line("a", 10)])
            for d in days
        ]
        reports = ingest_responses(
            make_df(spark, "api_responses", *responses), bronze, silver
        )
        return [day.day for day in reports["status"].rows_per_day]

    table = SilverZone(spark, silver).status
    assert ingest(15) == [15]
    saturday_files = list_data_files(table, SATURDAY)
    assert ingest(14, 16) == [14, 16]
    assert list_data_files(table, SATURDAY) == saturday_files


def test_field_profiling_handles_invalid_unicode_in_field_names(spark):
    # Synthetic body whose field name contains an unpaired surrogate.
    file = make_bronze_file(
        FORECAST, "2024-06-15T09:00", None, body='{"a\\ud800": [null]}'
    )
    fields_df = profile_json_fields(make_df(spark, "bronze_files", file))
    assert records(fields_df, "path", "json_type") == [
        ("a?", "array"),
        ("a?[]", "null"),
    ]


def test_ingest_recovers_from_crash_between_stages(spark, bronze, silver):
    zone = SilverZone(spark, silver)
    nine_am = "2024-06-15T09:00"
    responses_df = make_df(
        spark,
        "api_responses",
        make_response(1, LINE_STATUS, nine_am, [line("a", 10), line("b", 4)]),
        make_response(2, DISRUPTIONS, nine_am, []),
        make_response(3, FORECAST, nine_am, hourly("2024-06-15", 48)),
    )
    with pytest.raises(SimulatedCrash), lose_files_and_stop(zone.weather):
        ingest_responses(responses_df, bronze, silver, utc(nine_am))
    reports = ingest_responses(responses_df, bronze, silver, utc(nine_am))
    expected_counts = {"status": 2, "weather": 11, "notices": 0}
    assert {name: report.rows for name, report in reports.items()} == expected_counts
    assert len(read_landed_envelopes(bronze)) == 3


def make_files_for_hour(scheduled_at: str, city: int) -> list[dict]:
    payloads = ([line("a", 10)], [], hourly("2024-06-15", 24))
    pairs = zip(FEEDS, payloads, strict=True)
    return [
        make_bronze_file(feed, scheduled_at, payload, city_id=city)
        for feed, payload in pairs
    ]


def test_gate_skips_incomplete_hours_and_can_be_retried(spark, tmp_path, silver):
    zone = SilverZone(spark, silver)
    late_status, notices, _ = make_files_for_hour("2024-06-15T11:00", city=1)
    files = [
        *make_files_for_hour("2024-06-15T09:00", city=1),
        {**late_status, "landed_at": utc("2024-06-15T12:00:01")},
        notices,
        *make_files_for_hour("2024-06-15T09:00", city=2)[:2],
    ]
    bronze = add_parquet_file(tmp_path, "bronze_files", files)
    with pytest.raises(SimulatedCrash), lose_files_and_stop(zone.weather):
        run_gated_transforms(spark, bronze, silver, ALL_DAYS)
    report = run_gated_transforms(
        spark, bronze, silver, ALL_DAYS, now=utc("2024-06-15T13:30")
    )

    skipped = {
        (city, ts.hour): feeds for city, ts, feeds in records(report.skipped_hours)
    }
    overdue = [
        (city, hour) for city in (1, 2) for hour in range(13) if (city, hour) != (1, 9)
    ]
    assert skipped == {
        **dict.fromkeys(overdue, ["line_status", "disruptions", "forecast"]),
        (1, 11): ["line_status", "forecast"],
        (2, 9): ["forecast"],
    }
    assert records(zone.status.read(), "city_id", "ingested_at") == [
        (1, clock("2024-06-15T09:00"))
    ]
    assert records(zone.weather.read().groupBy("city_id").count()) == [(1, 12)]


def test_gate_preserves_existing_rows_for_unready_cities(spark, tmp_path, silver):
    nine_am = "2024-06-15T09:00"
    files = [
        *make_files_for_hour(nine_am, city=1),
        make_files_for_hour(nine_am, city=2)[0],
    ]
    bronze = add_parquet_file(tmp_path, "bronze_files", files)
    load_status(spark, bronze, silver, ALL_DAYS)
    run_gated_transforms(spark, bronze, silver, DateRange.of_day(SATURDAY))
    assert records(SilverZone(spark, silver).status.read(), "city_id") == [(1,), (2,)]
