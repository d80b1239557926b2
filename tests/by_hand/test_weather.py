"""Tests for the marts and model inputs that use weather data."""

from math import log

import pytest

from tests.by_hand.rows import (
    SUMMER_OFFSET_HOURS,
    naive_at,
    forecast,
    make_archive_response,
    make_hourly_snapshots,
    taken,
)
from tests.samples import line


def test_weather_known_at_fetch_excludes_future_hours(result):
    weather = [
        forecast(
            SUMMER_OFFSET_HOURS + 9,
            SUMMER_OFFSET_HOURS + 9,
            [5, 5.1, 9],
            relative_humidity_2m=[80],
        )
    ] * 2
    columns = "observation_time humidity_pct is_heavy_rain"
    assert result("weather_known_at_fetch", columns, weather=weather) == [
        (naive_at(SUMMER_OFFSET_HOURS + 9), 80, False),
        (naive_at(SUMMER_OFFSET_HOURS + 10), None, True),
    ]


@pytest.mark.parametrize("query", ["weather_hour_latest", "stream_weather_upsert"])
def test_keeps_entire_row_from_latest_snapshot_and_array_position(result, query):
    weather = [
        forecast(0, 0, [6, 6, 6], 9),
        forecast(1, 1, [7, 7], 1),
        forecast(1, 2, [8, None], 2, time=["2024-01-08T02:30", "2024-01-08T02:00"]),
        {**forecast(5, 0, [1] * 9), "ingested_at": None},
        forecast(4 * SUMMER_OFFSET_HOURS, 4 * SUMMER_OFFSET_HOURS, [1]),
    ]
    columns = "hour_utc snapshot_id precipitation_mm is_heavy_rain"
    assert result(query, columns, weather=weather) == [
        (naive_at(0), 9, 6, True),
        (naive_at(1), 1, 7, True),
        (naive_at(2), 2, None, False),
    ]


def test_line_hours_keep_calendar_columns_when_weather_is_missing(result):
    status = [
        *make_hourly_snapshots(9, a=[3, 10]),
        *make_hourly_snapshots(SUMMER_OFFSET_HOURS - 8, a=[10]),
    ]
    columns = "hour_utc hour_of_day day_of_week is_peak_hour has_weather is_heavy_rain"
    tables = {"status": status, "weather": [forecast(0, 8, [0, 5.1, None])]}
    assert result("status_weather_hourly", columns, **tables) == [
        (naive_at(9), 9, 2, True, True, True),
        (naive_at(10), 10, 2, False, True, False),
        (naive_at(SUMMER_OFFSET_HOURS - 8), 17, 1, True, False, None),
    ]


def test_asof_join_uses_only_forecasts_fetched_before_the_hour(result):
    weather = [
        forecast(-90, 2, [1, 1], 1),
        forecast(1, 1, [2], 2),
        forecast(2, 2, [3, None], 3),
    ]
    columns = "hour_utc forecast_snapshot_id forecast_at precipitation_mm"
    assert result(
        "status_forecast_asof",
        columns,
        status=make_hourly_snapshots(1, a=[9] * 3),
        weather=weather,
    ) == [
        (naive_at(1), None, None, None),
        (naive_at(2), 1, naive_at(-90), 1),
        (naive_at(3), 3, naive_at(2), None),
    ]


def test_rates_by_conditions_exclude_hours_without_weather(result):
    tables = {
        "status": make_hourly_snapshots(8, a=[1, 1, 1, 10, 1], b=[10]),
        "weather": [forecast(0, 8, [6, 5, 0, 0])],
    }
    columns = (
        "line_id is_peak_hour is_heavy_rain line_hours disruption_rate relative_rate"
    )
    assert result("disruption_rate_by_conditions", columns, **tables) == [
        ("a", False, False, 2, 0.5, 2 / 3),
        ("a", True, False, 1, 1, 4 / 3),
        ("a", True, True, 1, 1, 4 / 3),
        ("b", True, True, 1, 0, None),
    ]


def test_rain_attribution_uses_dry_hours_of_same_line_as_baseline(result):
    status = make_hourly_snapshots(a=[1, 1, 1, 10, 10, 10], b=[1, 10, 10, 10], c=[1, 1])
    tables = {"status": status, "weather": [forecast(0, 0, [9, 9, 0, 0, 0, 0])]}
    columns = "wet_line_hours disrupted_hours expected_hours excess_hours risk_ratio"
    ratio = (2 * 4 / 6 + 1 * 2 / 4) / (1 * 2 / 6)
    assert result("rain_attributable_disruption", columns, **tables) == [
        (4, 3, 0.5, 2.5, ratio)
    ]


def test_local_daily_summary_skips_nulls_and_breaks_mode_ties_by_highest_code(result):
    arrays = {"temperature_2m": [None, 2, None, 7], "weather_code": [None, 3, 61, None]}
    weather = [forecast(0, SUMMER_OFFSET_HOURS - 1, [None, 6, -1, 5], **arrays)]
    columns = (
        "local_date weather_hours heavy_rain_hours min_temperature_c mean_temperature_c "
        "precipitation_mm usual_weather_code"
    )
    assert result("weather_daily_summary", columns, weather=weather) == [
        (naive_at(SUMMER_OFFSET_HOURS - 1).date(), 1, 0, None, None, None, None),
        (naive_at(SUMMER_OFFSET_HOURS).date(), 3, 1, 2, 4.5, 10, 61),
    ]


def test_rain_spell_is_compared_with_three_hours_before_and_after(result):
    status = make_hourly_snapshots(a=[1, 10, 10, 1, 1, 10, 1, None, 10, 1, 1, 10])
    columns = "start_hour end_hour precipitation_mm rate_before rate_during rate_after"
    weather = [forecast(0, 3, [5, 6, 7, None, 8])]
    assert result(
        "heavy_rain_spell_impact", columns, status=status, weather=weather
    ) == [
        (naive_at(4), naive_at(6), 13, 1 / 3, 1 / 2, 1 / 2),
        (naive_at(7), naive_at(8), 8, 2 / 3, None, 2 / 3),
    ]


def test_reason_term_counts_once_per_case_and_requires_five_cases(result):
    reasons = ["Flöod, FLÖOD-ice"] * 3 + ["flöod ice", "flöod2", "flood", "flöod ice"]
    status = [
        taken(hour, [line("a", "9", reason=reason)])
        for hour, reason in enumerate(reasons)
    ]
    tables = {"status": status * 2, "weather": [forecast(0, 0, [6, 6, 6, 5, None, 0])]}
    assert result(
        "reason_terms_in_rain", "term wet_cases dry_cases lift", **tables
    ) == [("flöod", 3, 2, (3 / 5) / (3 / 6))]


def test_lags_use_time_offsets_not_row_offsets(result):
    tables = {
        "status": make_hourly_snapshots(1, a=[1, 10, None, 10]),
        "weather": [forecast(0, 0, [8, 2, 8, 2])],
    }
    rows = result(
        "weather_lag_correlation", "measure lag_hours pairs correlation", **tables
    )
    rain_rows = [row[1:] for row in rows if row[0] == "precipitation_mm"]
    assert rain_rows == [
        (0, 2, -1),
        (1, 3, 1),
        (2, 2, None),
        (3, 1, None),
        (4, 1, None),
    ]


def test_error_is_forecast_minus_observed_from_snapshot_hour_onwards(result):
    weather = [forecast(1, 0, [50, 4, 2]), forecast(1.5, 1, [-3, None])]
    tables = {
        "weather": weather * 2,
        "archive": [make_archive_response(1, 0, [1, 1, 1])],
    }
    rows = result(
        "forecast_error_by_lead", "measure lead_hours pairs bias mae rmse", **tables
    )
    assert rows[:2] == [
        ("precipitation_mm", 0, 2, -0.5, 3.5, 12.5**0.5),
        ("precipitation_mm", 1, 1, 1, 1, 1),
    ]


def test_skill_uses_latest_forecast_with_sufficient_lead_time(result):
    weather = [forecast(4, 10, [9, 9, 0, 9]), forecast(10, 10, [0, 5, None, 0])]
    tables = {
        "weather": weather,
        "archive": [make_archive_response(1, 10, [6, 6, 5, 0, None, 0])],
    }
    columns = (
        "lead_hours hits misses false_alarms correct_negatives unforecast threat_score"
    )
    assert result("heavy_rain_forecast_skill", columns, **tables) == [
        (1, 1, 1, 0, 2, 1, 1 / 2),
        (6, 2, 0, 1, 1, 1, 2 / 3),
        (24, 0, 0, 0, 0, 5, None),
    ]


def test_revisions_compare_consecutive_versions(result):
    weather = [forecast(hour, 3, [mm]) for hour, mm in enumerate([1, 1, 8, None, 5, 6])]
    columns = (
        "hour_utc versions first_mm last_mm revisions largest_step_mm heavy_rain_flips"
    )
    assert result(
        "forecast_revisions", columns, weather=[*weather * 2, forecast(0, 4, [2])]
    ) == [
        (naive_at(3), 5, 1, 6, 3, 7, 3),
        (naive_at(4), 1, 2, 2, 0, None, 0),
    ]


def test_bias_correction_is_trained_before_cutoff_and_evaluated_after(result):
    weather = [
        forecast(0, 0, [0] * 4, temperature_2m=[99, 1, 2, 3]),
        forecast(0, SUMMER_OFFSET_HOURS + 5, [0, 0], temperature_2m=[4, 5]),
    ]
    archive = [
        make_archive_response(1, 0, [0] * 4, temperature_2m=[0, 3, 5, 7]),
        make_archive_response(
            2, SUMMER_OFFSET_HOURS + 5, [0, 0], temperature_2m=[10, 13]
        ),
    ]
    columns = "train_pairs test_pairs slope intercept raw_rmse corrected_rmse"
    rows = result(
        "forecast_bias_correction", columns, weather=weather * 2, archive=archive
    )
    assert rows == [(3, 2, 2, 1, 50**0.5, 2.5**0.5)]


def test_rain_alerts_stay_active_two_hours_after_rain_report(result):
    weather = [
        forecast(1, 1, [9, 20, 20]),
        forecast(1.5, 1, [0]),
        forecast(2, 2, [6]),
        forecast(5, 5, [5]),
    ]
    status = [
        *make_hourly_snapshots(a=[1, 10, 7, 6, 5, 4]),
        taken(2.5, [line("a", "10")]),
    ]
    columns = "hour_utc worst_severity max_precipitation_mm last_rain_hour"
    assert result(
        "stream_rain_disruption_alerts", columns, status=status, weather=weather
    ) == [
        (naive_at(2), 7, 9, naive_at(2)),
        (naive_at(3), 6, 9, naive_at(2)),
        (naive_at(4), 5, 6, naive_at(2)),
    ]


def test_features_do_not_leak_data_from_later_snapshots(result):
    columns = "line_id hour_utc precipitation_mm previous_severity line_rate_24h city_rate_1h split"
    status = [
        *make_hourly_snapshots(a=[1, 10]),
        *make_hourly_snapshots(24, a=[3, 10], b=[10]),
    ]
    weather = [forecast(24, 24, [1, 2])]
    expected = [
        ("a", naive_at(0), None, None, None, None, "train"),
        ("a", naive_at(1), None, 1, 1, 1, "train"),
        ("a", naive_at(24), None, None, 0.5, None, "train"),
        ("a", naive_at(25), 2, 3, 0.5, 0.5, "train"),
    ]
    tables = {"status": status, "weather": weather}
    assert result("disruption_feature_table", columns, **tables)[:4] == expected

    status += make_hourly_snapshots(25, a=[1, 1], b=[1])
    weather.append(forecast(25, 0, [9] * 30))
    assert result("disruption_feature_table", columns, **tables)[:4] == expected


def test_drift_compares_later_weeks_with_training_distribution(result):
    next_winter = 53 * 168
    weather = [forecast(0, 0, [0, 0]), forecast(next_winter, next_winter, [11, 11])]
    rows = result(
        "weather_drift",
        "measure week_start stability_index has_drifted",
        weather=weather,
    )
    week_start = naive_at(next_winter).date()
    assert rows[:2] == [
        ("cloud_cover_pct", week_start, 0, False),
        ("precipitation_mm", week_start, 2 * (2 / 4.5) * log(5), True),
    ]
