"""Tests for audits and table jobs, using synthetic invalid inputs."""

from railgauge.sources.feeds import FORECAST, LINE_STATUS
from tests.by_hand.rows import (
    SUMMER_OFFSET_HOURS,
    naive_at,
    forecast,
    utc_at,
    make_archive_response,
    make_hourly_snapshots,
    taken,
)
from tests.samples import make_bronze_file, make_object_key, line, make_response


def test_hour_is_ready_when_all_feeds_land_within_3600_seconds(result):
    duplicate = taken(0)
    status = [duplicate, duplicate, taken(0.5, landed_at=utc_at(9)), taken(1), taken(3)]
    weather = [taken(0, landed_at=utc_at(0, 3600)), taken(1, landed_at=utc_at(1, 3601))]
    columns = "hour_utc status_count disruption_count weather_count complete_at state"
    tables = {"status": status, "notices": [taken(0), taken(1)], "weather": weather}
    assert result("feed_readiness", columns, **tables) == [
        (naive_at(0), 2, 1, 1, naive_at(1), "ready"),
        (naive_at(1), 1, 1, 1, naive_at(2, 1), "late"),
        (naive_at(2), 0, 0, 0, None, "missing"),
        (naive_at(3), 1, 0, 0, None, "missing"),
    ]


def test_gap_detection_covers_time_range_of_all_feeds(result):
    columns = "feed first_missing last_missing missing_hours"
    assert result(
        "feed_gaps", columns, status=map(taken, [0, 1, 4]), weather=[taken(2.5)]
    ) == [
        ("disruptions", naive_at(0), naive_at(4), 5),
        ("forecast", naive_at(0), naive_at(1), 2),
        ("forecast", naive_at(3), naive_at(4), 2),
        ("line_status", naive_at(2), naive_at(3), 2),
    ]


def test_record_count_audit_assigns_first_matching_verdict(result):
    duplicate = taken(0, [None, None], 5)
    status = [
        taken(0, None, 1),
        taken(0, [], 2, record_count=None),
        taken(0, [], 3, record_count=1),
        taken(0, [], 4),
    ]
    columns = "snapshot_id feed deliveries declared_count actual_count verdict"
    assert result(
        "record_count_audit", columns, status=status, notices=[duplicate, duplicate]
    ) == [
        (1, "line_status", 1, None, None, "no_records"),
        (2, "line_status", 1, None, 0, "no_count"),
        (3, "line_status", 1, 1, 0, "mismatch"),
        (4, "line_status", 1, 0, 0, "empty"),
        (5, "disruptions", 2, 2, 2, "ok"),
    ]


def test_array_audit_compares_lengths_with_time_array(result):
    ragged = forecast(
        0, 0, [1, None], visibility=[1], cloud_cover=[1, None, 1], weather_code=None
    )
    columns = "variable snapshots null_arrays shorter_arrays longer_arrays elements null_elements"
    assert result(
        "weather_array_audit", columns, weather=[ragged, ragged, taken(1)]
    ) == [
        ("cloud_cover", 2, 1, 0, 1, 3, 1),
        ("precipitation", 2, 1, 0, 0, 2, 1),
        ("relative_humidity_2m", 2, 1, 0, 0, 2, 0),
        ("temperature_2m", 2, 1, 0, 0, 2, 0),
        ("time", 2, 1, 0, 0, 2, 0),
        ("visibility", 2, 1, 1, 0, 1, 0),
        ("weather_code", 2, 2, 0, 0, 0, 0),
        ("wind_speed_10m", 2, 1, 0, 0, 2, 0),
    ]


def test_bronze_file_audit_assigns_first_matching_verdict(result):
    ingested_at = "2024-01-08T09:00"
    key = make_object_key(FORECAST, ingested_at)
    overrides = [
        {"object_key": key.replace("hour=09", "hour=24"), "body": "é"},
        {"body": '{"ingested_at":"2024-01-08T09:00:00Z"}],"x":[1'},
        {"body": '{"ingested_at":"2024-01-08T09:00:00"}'},
        {"body": '{"ingested_at":"2024-01-08T09:00:00+01:00"}'},
        {"body": '{"ingested_at":\n"2024-01-08T10:00:00.9+01:00"}'},
    ]
    files = [
        make_bronze_file(FORECAST, ingested_at, None, file_id=n, **fields)
        for n, fields in enumerate(overrides)
    ]
    assert result(
        "bronze_file_audit", "file_id verdict expected_key body_bytes", files=files
    ) == [
        (0, "stray_key", None, 2),
        (1, "corrupt", None, 46),
        (2, "bad_time", None, 37),
        (3, "misfiled", make_object_key(FORECAST, "2024-01-08T08:00"), 43),
        (4, "ok", key, 46),
    ]


def test_schema_drift_counts_field_once_per_file_and_type(result):
    bodies = [
        '{"r": [{"v": 1}, {"v": 2.5}, {"v": null}], "e": []}',
        '{"r": [{"v": 3, "V": true}]}',
        "[]",
    ]
    files = [
        make_bronze_file(
            FORECAST, "2024-01-08", None, body=body, landed_at=utc_at(hour)
        )
        for hour, body in enumerate(bodies)
    ]
    columns = "path json_type files first_landed_at last_landed_at"
    assert result("bronze_schema_drift", columns, files=files) == [
        ("e", "array", 1, naive_at(0), naive_at(0)),
        ("r", "array", 2, naive_at(0), naive_at(1)),
        ("r[]", "object", 2, naive_at(0), naive_at(1)),
        ("r[].V", "boolean", 1, naive_at(1), naive_at(1)),
        ("r[].v", "null", 1, naive_at(0), naive_at(0)),
        ("r[].v", "number", 2, naive_at(0), naive_at(1)),
    ]


def test_retry_summary_counts_retried_lost_and_replaced_runs(result):
    def make_status_response(response_id: int, hour: int, body: str, **fields) -> dict:
        return make_response(
            response_id, LINE_STATUS, naive_at(hour).isoformat(), body, **fields
        )

    retried = [
        make_status_response(1, 0, "[]", http_status=400),
        make_status_response(2, 0, "[]", attempt=2, http_status=399),
    ]
    lost = [make_status_response(3, 1, "{}"), make_status_response(4, 2, '[1]],"x":[2')]
    replaced = [make_status_response(5, 3, "[]"), make_status_response(6, 3, "[1]")]
    columns = "runs requests failed_requests retried_runs lost_runs replaced_runs"
    responses = [*retried, *retried, *lost, *replaced]
    assert result("fetch_retry_summary", columns, responses=responses) == [
        (4, 6, 3, 1, 2, 1)
    ]


def test_quality_checks_use_inclusive_range_bounds(result):
    lines = [
        line("a", "0", "20", "20", "21", "-1", reason="r"),
        line("b", "9", "10", name=None),
    ]
    weather = forecast(
        0, 0, [0, -0.1, None], cloud_cover=[100, 101, -1], temperature_2m=[1, 1]
    )
    tables = {
        "status": [taken(0, lines, ingested_at="junk")],
        "weather": [weather, weather],
    }
    columns = "table_name test_name tested_rows failed_rows passed"
    assert result("silver_quality_tests", columns, **tables) == [
        ("status", "ingested_at_not_null", 7, 7, False),
        ("status", "line_name_not_null", 7, 2, False),
        ("status", "reason_when_disrupted", 7, 1, False),
        ("status", "severity_range", 7, 2, False),
        ("status", "unique_rows", 7, 1, False),
        ("weather", "cloud_cover_range", 6, 4, False),
        ("weather", "ingested_at_not_null", 6, 0, True),
        ("weather", "precipitation_not_negative", 6, 2, False),
        ("weather", "temperature_not_null", 6, 2, False),
        ("weather", "unique_hours", 6, 3, False),
    ]


def test_most_frequent_line_id_variant_is_canonical(result):
    status = [
        *make_hourly_snapshots(
            **{"red": [10, 10, 10], "RED": [None, 10, 10], " b": [10], "b": [10]}
        )
    ]
    status.append(taken(0, [line("Red", "10")], city_id=2))
    columns = "line_id usual_line_id status_rows first_seen last_seen"
    assert result("line_id_variants", columns, status=status) == [
        ("RED", "red", 2, naive_at(1), naive_at(2)),
        ("b", " b", 1, naive_at(0), naive_at(0)),
    ]


def test_rerun_is_compared_with_first_landed_version(result):
    first_lines = [
        line("gone", "10"),
        line("flips", "10"),
        line("worse", "9"),
        line("same", "3"),
    ]
    final_lines = [
        line("new", "10"),
        line("flips", "9"),
        line("worse", "9", "2"),
        line("same", "3"),
    ]
    status = [
        taken(0, first_lines, 3),
        taken(0, [], 1, landed_at=utc_at(4)),
        taken(0, final_lines, 2, landed_at=utc_at(5)),
        taken(1, first_lines),
    ]
    columns = (
        "versions first_snapshot_id final_snapshot_id lines_added lines_removed severity_changes "
        "disruption_flips"
    )
    assert result("rerun_differences", columns, status=status * 2) == [
        (3, 3, 2, 1, 1, 2, 1)
    ]


def test_archive_load_keeps_entire_latest_row_within_requested_dates(result):
    archive = [
        make_archive_response(9, 21, [5.1, 7, 7, 7], fetched=100),
        make_archive_response(1, 22, [8, 8], fetched=200),
        make_archive_response(2, 23, [None], fetched=200),
        make_archive_response(3, SUMMER_OFFSET_HOURS + 10, [5]),
    ]
    columns = "hour_utc observation_time request_id precipitation_mm is_heavy_rain"
    assert result("weather_archive_load", columns, archive=archive) == [
        (naive_at(21), naive_at(21), 9, 5.1, True),
        (naive_at(22), naive_at(22), 1, 8, True),
        (naive_at(23), naive_at(23), 2, None, False),
        (
            naive_at(SUMMER_OFFSET_HOURS + 9),
            naive_at(SUMMER_OFFSET_HOURS + 10),
            3,
            5,
            False,
        ),
    ]


def test_late_arriving_older_snapshot_updates_only_first_seen(result):
    latest_lines = [
        line("a", "9", reason="z"),
        line("a", "4", "10", reason="Z"),
        line("a", "10"),
    ]
    status = [
        taken(5, [line("a", "1", reason="replaced"), line("b", "10")], 1),
        taken(5, latest_lines, 2),
        taken(2, [line("a", "10")], 3, landed_at=utc_at(SUMMER_OFFSET_HOURS)),
    ]
    columns = "line_id first_seen last_seen snapshot_id severity is_disrupted reasons"
    assert result("current_line_status_merge", columns, status=status) == [
        ("a", naive_at(2), naive_at(5), 2, 4, True, ["Z", "z"]),
        ("b", naive_at(5), naive_at(5), 1, 10, False, []),
    ]


def test_compaction_keeps_latest_row_per_hour_in_each_partition(result):
    without_timestamp = {**forecast(23, 23, [50, 50, 0.5]), "ingested_at": None}
    weather = [
        forecast(22, 23, [6, 2]),
        forecast(21, 23, [9, 9]),
        without_timestamp,
        forecast(24, 24, [None]),
    ]
    columns = "partition_date rows_before rows_after heavy_rain_rows precipitation_mm"
    assert result("silver_dedup_compaction", columns, weather=weather) == [
        (naive_at(0).date(), 7, 3, 1, 8.5),
        (naive_at(24).date(), 1, 1, 0, None),
    ]
