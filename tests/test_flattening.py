"""Tests for flattening and validating the three feeds, using hand-written snapshots."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.functions.times import instant_literal
from railgauge.operators import status, weather
from railgauge.operators.notices import notice_rows
from railgauge.rules import Rules
from railgauge.sources.feeds import DISRUPTIONS, FORECAST, LINE_STATUS
from tests.compare import assert_same_rows, evaluate, records
from tests.samples import clock, hourly, line, opened, snapshot, utc

MIXED_LINES = [
    line("a", "10", "9", reason="works"),
    line("b"),
    line("c", lineStatuses=None),
    None,
    line(None, "3"),
    line("e", "ten", None),
    line("f", " 18"),
]
RAGGED_FORECAST = hourly(
    "2024-06-15T06:00",
    6,
    time=[
        "2024-06-15T06:00",
        "2024-06-15T07:00",
        "2024-06-15T09:00",
        "2024-06-15T10:00",
        "bad",
        "2024-06-16T17:00",
    ],
    precipitation=[5.0, 5.1, None, 9.0, 9.0],
    weather_code=[0, 1, 2, 3, 4, 5, 6],
    relative_humidity_2m=None,
)


def test_parse_severity_accepts_only_int32_with_optional_spaces(spark):
    valid = {"10": 10, " +7 ": 7, "-0": 0, "007": 7, "2147483647": 2147483647}
    invalid = [
        None,
        "",
        " ",
        "ten",
        "9.0",
        "1e1",
        "1 0",
        "\t9",
        "9\n",
        "٩",
        "2147483648",
    ]
    parsed = evaluate(spark, status.parse_severity, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_status_rows_require_line_id_and_severity(spark):
    envelopes_df = opened(
        spark, LINE_STATUS, snapshot(1, "2024-06-15T01:00", MIXED_LINES)
    )
    status_df = status.status_rows(envelopes_df)
    assert records(status_df, "line_id", "severity", "reason", "is_disrupted") == [
        ("a", 9, "works", True),
        ("a", 10, "works", False),
        ("f", 18, None, False),
    ]


def test_every_dropped_item_has_one_reason(spark):
    snapshots = [
        snapshot(i, "2024-06-15T01:00", p)
        for i, p in enumerate([MIXED_LINES, [], None])
    ]
    flattened_df = status.flatten_status_envelopes(
        opened(spark, LINE_STATUS, *snapshots)
    )
    assert dict(records(flattened_df.groupBy("outcome").count())) == {
        "kept": 3,
        "no_records": 2,
        "no_statuses": 3,
        "null_line_id": 1,
        "null_severity": 1,
        "bad_severity": 1,
    }


def test_extracted_severities_match_status_rows(spark, awkward_data):
    envelopes_df = Dataset(spark, awkward_data).snapshots(LINE_STATUS)
    severity = F.explode(status.extract_valid_severities(F.col("records"))).alias(
        "severity"
    )
    expected_df = status.status_rows(envelopes_df).select("snapshot_id", "severity")
    assert_same_rows(envelopes_df.select("snapshot_id", severity), expected_df)


def test_line_hours_use_worst_status_from_latest_snapshot_per_line(spark):
    duplicate_lines = [line("a", "20", modeName="tram"), line("a", "10", modeName=None)]
    envelopes_df = opened(
        spark,
        LINE_STATUS,
        snapshot(9, "2024-06-15T01:00", [line("a", "1"), line("b", "2")]),
        snapshot(-5, "2024-06-15T01:30", [line("a", "3")]),
        snapshot(4, "2024-06-15T01:30", duplicate_lines),
        snapshot(7, "2024-06-15T01:45", [line("a", "0")], ingested_at="junk"),
    )
    hourly_df = status.line_hours(status.status_rows(envelopes_df))
    assert records(
        hourly_df, "line_id", "snapshot_id", "mode_name", "severity", "is_disrupted"
    ) == [
        ("a", 4, "tram", 10, False),
        ("b", 9, "metro", 2, True),
    ]


def test_pads_short_arrays_and_drops_invalid_timestamps(spark):
    envelopes_df = opened(
        spark, FORECAST, snapshot(1, "2024-06-15T09:00", RAGGED_FORECAST)
    )
    columns = [
        "weather_code",
        "precipitation_mm",
        "hour_of_day",
        "day_of_week",
        "is_peak_hour",
    ]
    assert records(
        weather.weather_rows(envelopes_df, as_of=None), *columns, "is_heavy_rain"
    ) == [
        (0, 5.0, 6, 7, False, False),
        (1, 5.1, 7, 7, True, True),
        (2, None, 9, 7, True, False),
        (3, 9.0, 10, 7, False, True),
        (5, None, 17, 1, True, False),
    ]


def test_as_of_filter_uses_feed_timezone(spark):
    envelopes_df = opened(
        spark, FORECAST, snapshot(1, "2024-06-15T09:00", RAGGED_FORECAST)
    )

    def get_weather_codes(as_of: str, rules: Rules) -> list[int]:
        weather_df = weather.weather_rows(
            envelopes_df, instant_literal(utc(as_of)), rules
        )
        return [code for (code,) in records(weather_df, "weather_code")]

    assert get_weather_codes("2024-06-15T09:00", Rules()) == [0, 1, 2, 3]
    assert get_weather_codes("2024-06-15T09:00", Rules(local_zone="UTC")) == [0, 1, 2]
    assert get_weather_codes("2024-06-17T00:00", Rules()) == [0, 1, 2, 3, 5]


def test_drops_forecast_missing_a_required_measure(spark):
    incomplete = hourly("2024-06-15", 2, visibility=None)
    payloads = [incomplete, hourly("2024-06-15", 0), None, RAGGED_FORECAST]
    envelopes_df = opened(
        spark, FORECAST, *(snapshot(1, "2024-06-15T09:00", p) for p in payloads)
    )
    flattened_df = weather.flatten_weather_envelopes(envelopes_df, F.col("ingested_at"))
    assert dict(records(flattened_df.groupBy("outcome").count())) == {
        "missing_array": 2,
        "no_hours": 1,
        "bad_time": 1,
        "future_hour": 1,
        "kept": 4,
    }


def test_dropping_superseded_forecasts_preserves_latest_weather(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    assert_same_rows(
        dataset.weather_hours(), weather.get_latest_weather(dataset.weather_rows())
    )


def assert_trimming_preserves_known_hours(
    spark, snapshots: list[dict], rules: Rules
) -> None:
    envelopes_df = opened(spark, FORECAST, *snapshots)
    untrimmed_df = weather.distinct_weather_rows(envelopes_df, None, rules)
    expected = untrimmed_df.filter("observed_at <= ingested_at").toArrow()
    assert expected.num_rows
    trimmed_df = weather.distinct_weather_rows(
        envelopes_df, None, rules, known_at_fetch=True
    )
    assert_same_rows(trimmed_df, expected)


@pytest.mark.parametrize(
    "zone, eves",
    [
        ("Europe/London", ["2024-03-30", "2024-10-26"]),
        ("America/New_York", ["2024-03-09", "2024-11-02"]),
        ("Australia/Lord_Howe", ["2024-04-06", "2024-10-05"]),
    ],
)
def test_trims_future_hours_across_dst_transitions(spark, zone, eves):
    snapshots = []
    for day in eves:
        times = [
            f"{clock(day) + timedelta(minutes=20 * i):%Y-%m-%dT%H:%M}"
            for i in range(108)
        ]
        for ts in times:
            snapshots.append(snapshot(len(snapshots), ts, hourly(day, 108, time=times)))
    assert_trimming_preserves_known_hours(spark, snapshots, Rules(local_zone=zone))


@pytest.mark.parametrize("zone", ["Europe/London", "Europe/Paris"])
def test_trims_future_hours_in_malformed_and_duplicate_snapshots(spark, zone):
    nine_am = "2024-06-15T09:00"
    forecast = hourly("2024-06-15", 24)
    # Synthetic payloads, deliberately out of order, malformed or incomplete.
    unordered_times = [
        "2024-06-16T00:00",
        None,
        "noon",
        "2024-06-15T10:00",
        "",
        "2024-06-15T10:01",
    ]
    payloads = [
        RAGGED_FORECAST,
        hourly("2024-06-15", 6, time=unordered_times, precipitation=[0, 1, 2, 3]),
        hourly("2024-06-15", 24, relative_humidity_2m=None, cloud_cover=[]),
        hourly("2024-06-15", 24, visibility=None),
        hourly("2024-06-15", 0),
        hourly("2024-06-16", 2),
        None,
    ]
    snapshots = [
        *(
            snapshot(snapshot_id, nine_am, payload)
            for snapshot_id, payload in enumerate(payloads)
        ),
        snapshot(None, nine_am, forecast),
        snapshot(10, nine_am, forecast, city_id=None),
        snapshot(11, nine_am, forecast, ingested_at=None),
        # In Europe/Paris this timestamp rolls over to the year 10000.
        snapshot(12, nine_am, forecast, ingested_at="9999-12-31T23:59:59Z"),
        snapshot(13, nine_am, forecast, ingested_at="0001-01-01T00:00:00Z"),
    ]
    assert_trimming_preserves_known_hours(spark, snapshots * 2, Rules(local_zone=zone))


def test_valid_notice_requires_json_object_with_string_id(spark):
    raw_notices = [
        '{"id": "n", "category": 1, "description": "a\\tb", "affectedLines": ["z", 2, "é", "z"]}',
        '{"id": "n", "affectedLines": {"a": 1}}',
        '{"id": 7, "category": "works"}',
        '{"id": "n"} trailing',
        None,
    ]
    df = notice_rows(
        opened(spark, DISRUPTIONS, snapshot(1, "2024-06-15T01:00", raw_notices))
    )
    assert records(
        df, "position", "is_valid", "category", "description", "affected_lines"
    ) == [
        (0, True, None, "a\tb", ["z", "é"]),
        (1, True, None, None, []),
        (2, False, None, None, None),
        (3, False, None, None, None),
        (4, False, None, None, None),
    ]
    assert set(records(df, "ingested_at")) == {(clock("2024-06-15T01:00"),)}
