"""Tests for timestamp, JSON, object key and date range column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from railgauge.days import ALL_DAYS, DateRange
from railgauge.functions import json_text, object_keys, times
from railgauge.rules import DEFAULT_RULES
from tests.compare import evaluate
from tests.samples import clock, utc

LONDON_TZ = "Europe/London"


def assert_expression_results(
    spark, expression, cases: dict, input_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, input_type), strict=True))
        == cases
    )


def test_parse_instant_requires_full_timestamp_with_offset(spark):
    invalid_inputs = [
        None,
        "",
        "2024-06-15",
        "2024-06-15T09:00:00",
        "2024-06-15 09:00:00Z",
        "2024-06-15T09:00Z",
        "2024-06-15T09:00:00z",
        "2024-06-15T09:00:00+0100",
        "2024-06-15T09:00:00.1234567Z",
        "2024-06-15T09:00:00Z\n",
        "2024-06-15T24:00:00Z",
        "2023-02-29T09:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    cases = {
        "2024-06-15T09:00:00Z": clock("2024-06-15T09:00"),
        "2024-06-15T09:00:00.25+01:00": clock("2024-06-15T08:00:00.25"),
        "2024-06-15T23:00:00-05:30": clock("2024-06-16T04:30"),
    }
    assert_expression_results(
        spark, times.parse_instant, cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_wall_clock_requires_minute_precision(spark):
    invalid_inputs = [
        None,
        "2024-06-15T09:00:00",
        "2024-06-15T9:00",
        " 2024-06-15T09:00",
        "2024-06-31T09:00",
    ]
    cases = {"2024-03-31T01:30": clock("2024-03-31T01:30")}
    assert_expression_results(
        spark, times.parse_wall_clock, cases | dict.fromkeys(invalid_inputs)
    )


def test_dst_gap_shifts_forward_and_overlap_resolves_to_earlier_instant(spark):
    cases = {
        "2024-01-15T09:00": clock("2024-01-15T09:00"),
        "2024-06-15T10:00": clock("2024-06-15T09:00"),
        "2024-03-31T01:30": clock("2024-03-31T01:30"),
        "2024-03-31T02:30": clock("2024-03-31T01:30"),
        "2024-10-27T01:30": clock("2024-10-27T00:30"),
        # This time falls in the DST gap of the test session's time zone.
        "2024-03-10T02:30": clock("2024-03-10T02:30"),
    }
    assert_expression_results(
        spark,
        lambda text: times.to_instant(times.parse_wall_clock(text), LONDON_TZ),
        cases,
    )


def test_hour_and_date_truncation_use_utc(spark):
    instants = [utc("2024-06-15T00:10:59.5"), utc("1969-12-31T23:59:59.5")]
    hours = evaluate(spark, times.utc_hour, instants, "timestamp")
    assert hours == [clock("2024-06-15T00:00"), clock("1969-12-31T23:00")]
    dates = evaluate(spark, times.utc_date, instants, "timestamp")
    assert dates == [date(2024, 6, 15), date(1969, 12, 31)]


def test_format_instant_matches_python_isoformat(spark):
    iso_strings = [
        "2024-06-15T09:00",
        "2024-06-15T09:00:00.000250",
        "1969-01-01T00:00:00.5",
    ]
    instants = [utc(text) for text in iso_strings]
    formatted = evaluate(spark, times.format_instant, instants, "timestamp")
    assert formatted == [instant.isoformat() for instant in instants]


def test_instant_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.instant_literal(datetime(2024, 6, 15))


def test_peak_hours_are_inclusive_and_apply_on_weekends(spark):
    peak = ["07:00", "09:59", "17:00", "19:59"]
    off_peak = ["06:59", "10:00", "16:59", "20:00"]
    cases = {f"2024-06-16T{time}": time in peak for time in peak + off_peak}

    def is_peak(text):
        return DEFAULT_RULES.calendar(times.parse_wall_clock(text))["is_peak_hour"]

    assert_expression_results(spark, is_peak, cases | {None: False})


def test_thresholds_are_exclusive_and_null_is_false(spark):
    severity_cases = {9: True, 10: False, 18: False, None: False}
    assert_expression_results(spark, DEFAULT_RULES.is_disrupted, severity_cases, "int")
    assert_expression_results(
        spark,
        DEFAULT_RULES.is_heavy_rain,
        {5.0: False, 5.1: True, None: False},
        "double",
    )


# Synthetic test inputs with intentionally malformed JSON.
NOT_SINGLE_JSON_VALUE = [None, "", " ", "{", "{} x", "{}{}", "{},{}", "{}]"]
ARRAY_INJECTION_PAYLOADS = [
    '[1]],"x":[2',
    '{"a": 1}],"x":[1',
    '{"a": 1}],"more":[{"a": 2}',
    '{}],"values":[{"a": 1}',
    '{"a": 1},null],"x":[1',
]
INVALID_JSON = [
    *NOT_SINGLE_JSON_VALUE,
    *ARRAY_INJECTION_PAYLOADS,
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
]


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    valid_objects = [
        "{}",
        ' {\n"a": [1, {"b": null}]\r\n} ',
        '{"unparsed": 1, "values": 2}',
    ]
    invalid_inputs = [
        *INVALID_JSON,
        "null",
        "[]",
        "[{}]",
        '"{}"',
        '""',
        "1",
        '{"a": "line\nbreak"}',
    ]
    cases = dict.fromkeys(valid_objects, True) | dict.fromkeys(invalid_inputs, False)
    assert_expression_results(spark, json_text.is_json_object, cases)


def test_json_array_size_counts_null_elements(spark):
    invalid_inputs = [
        *INVALID_JSON,
        "null",
        "{}",
        "[1] [2]",
        "[1],[2]",
        "[1,]",
        '"[1]"',
    ]
    cases = {"[]": 0, '[null, 1, "a", [2, 3], {"b": []}]': 5} | dict.fromkeys(
        invalid_inputs
    )
    assert_expression_results(spark, json_text.json_array_size, cases)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '{"a": 1, "b": [2], "c": 3}': {"a": 1, "b": [2]},
        '{"a": {"x": 1}, "b": [2]}': {"a": None, "b": [2]},
        '{"b": "text", "a": 1}': {"a": 1, "b": None},
        '{"a": 3.0, "b": [1, 2.0, 2.5, "4", true, [5]]}': {
            "a": 3,
            "b": [1, 2, *[None] * 4],
        },
        '{"a": 1e20, "b": []}': {"a": None, "b": []},
        '{"A": 1}': {"a": None, "b": None},
        '[{"a": 1}]': None,
    }

    def parse(text):
        return json_text.parse_json_object(text, "a int, b array<int>")

    assert_expression_results(spark, parse, cases | dict.fromkeys(INVALID_JSON))


def test_object_keys_are_zero_padded_utc(spark):
    def build_key(instant):
        return object_keys.object_key(F.lit("feed"), instant)

    expected = "feed/year=2024/month=03/day=01/hour=00/20240301_000509.json"
    assert_expression_results(
        spark,
        build_key,
        {utc("2024-03-01T00:05:09.9"): expected, None: None},
        "timestamp",
    )


def test_key_date_and_hour_require_valid_partition_path(spark):
    day_prefix = "feed/year=2024/month=03/day=01"
    invalid_keys = [
        f"{day_prefix}/x.json",
        f"{day_prefix}/hour=05/more/x.json",
        f"{day_prefix}/hour=05/x.json.tmp",
        f"{day_prefix}/hour=05/x.json\n",
        f"old/{day_prefix}/hour=05/x.json",
        "feed/year=2024/month=02/day=30/hour=05/x.json",
    ]
    valid_date_cases = dict.fromkeys(
        [f"{day_prefix}/hour=05/x.json", f"{day_prefix}/any/x.json"], date(2024, 3, 1)
    )
    date_cases = valid_date_cases | dict.fromkeys(invalid_keys)
    assert_expression_results(
        spark, lambda key: object_keys.key_date(key, ["feed"]), date_cases
    )

    invalid_hour_cases = dict.fromkeys(
        [*invalid_keys, f"{day_prefix}/any/x.json", f"{day_prefix}/hour=24/x.json"]
    )
    hour_cases = {
        f"{day_prefix}/hour=05/x.json": clock("2024-03-01T05:00")
    } | invalid_hour_cases
    assert_expression_results(
        spark, lambda key: object_keys.key_hour(key, ["feed"]), hour_cases
    )


def test_date_range_parses_bounded_and_open_ended_ranges():
    start, end = date(2024, 2, 28), date(2024, 3, 1)
    assert list(DateRange.parse("2024-02-28..2024-03-01")) == [
        start,
        date(2024, 2, 29),
        end,
    ]
    assert DateRange.parse("2024-02-28") == DateRange(start, start)
    assert DateRange.parse("..2024-03-01") == DateRange(None, end)
    assert DateRange.parse("..") == ALL_DAYS
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(end, start)


def test_date_range_is_bounded_by_utc_midnight(spark):
    cases = {
        utc("2024-02-29T23:59:59.999999"): False,
        utc("2024-03-01T00:00"): True,
        utc("2024-03-01T23:59:59.999999"): True,
        utc("2024-03-02T00:00"): False,
    }
    assert_expression_results(
        spark, DateRange.of_day(date(2024, 3, 1)).holds_instant, cases, "timestamp"
    )
