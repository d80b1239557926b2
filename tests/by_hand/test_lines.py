"""Tests for the line and notice marts and their alerts."""

from tests.by_hand.rows import (
    SUMMER_OFFSET_HOURS,
    naive_at,
    utc_at,
    notice,
    make_hourly_snapshots,
    taken,
)
from tests.samples import line


def test_reverting_to_previous_name_creates_new_version(result):
    def make_snapshot(hour: int, *names: str | None) -> dict:
        return taken(hour, [line("a", "10", name=name) for name in names])

    status = [
        make_snapshot(0, "X"),
        make_snapshot(1, "X"),
        make_snapshot(2, "A"),
        make_snapshot(2, "x", "y"),
        make_snapshot(3, None),
    ]
    columns = "version line_name valid_from valid_to is_current"
    assert result(
        "line_name_history", columns, status=[*status, make_snapshot(4, "X")]
    ) == [
        (1, "X", naive_at(0), naive_at(2), False),
        (2, "x", naive_at(2), naive_at(4), False),
        (3, "X", naive_at(4), None, True),
    ]


def test_episode_ends_on_recovery_or_missing_hour_but_not_midnight(result):
    columns = (
        "start_hour end_hour duration_hours first_severity worst_severity recovered"
    )
    assert result(
        "disruption_episodes",
        columns,
        status=make_hourly_snapshots(23, a=[9, 2, 10, 5, None, 6]),
    ) == [
        (naive_at(23), naive_at(25), 2, 9, 2, True),
        (naive_at(26), naive_at(27), 1, 5, 5, False),
        (naive_at(28), naive_at(29), 1, 6, 6, False),
    ]


def test_censored_episodes_count_as_at_risk_but_not_recovered(result):
    status = make_hourly_snapshots(a=[1, 10], b=[1], c=[1, 1, 10], d=[1, 1, 1, 10])
    columns = "duration_hours at_risk recoveries censored still_disrupted"
    assert result("episode_recovery_curve", columns, status=status) == [
        (1, 4, 1, 1, 3 / 4),
        (2, 2, 1, 0, 3 / 8),
        (3, 1, 1, 0, 0),
    ]


def test_failure_intervals_count_only_hours_with_next_hour_observed(result):
    status = make_hourly_snapshots(a=[10, 10, 10, 3, 3, 10, None, 3], b=[10, 10])
    columns = "line_id good_hours failures mean_hours_to_failure mean_hours_to_recovery"
    assert result("line_failure_intervals", columns, status=status) == [
        ("a", 3, 1, 3, 2),
        ("b", 1, 0, None, None),
    ]


def test_week_profile_uses_local_time(result):
    status = [
        *make_hourly_snapshots(0, a=[3], b=[10]),
        *make_hourly_snapshots(SUMMER_OFFSET_HOURS - 1, a=[3]),
        *make_hourly_snapshots(24, a=[10]),
    ]
    columns = "hour_of_day line_hours rate_sun rate_mon rate_tue"
    assert result("disruption_week_profile", columns, status=status) == [
        (0, 4, None, 2 / 3, 0)
    ]


def test_worst_lines_break_ties_by_id_and_report_previous_rank(result):
    status = [
        *make_hourly_snapshots(166, a=[1], B=[1, 10], c=[1, 1], d=[1]),
        *make_hourly_snapshots(168, d=[1], e=[1], a=[10]),
    ]
    status += make_hourly_snapshots(3 * 168, d=[1])
    columns = "week_start place line_id line_hours disrupted_hours previous_place"
    assert result("worst_lines_weekly", columns, status=status) == [
        (naive_at(0).date(), 1, "c", 2, 2, None),
        (naive_at(0).date(), 2, "B", 2, 1, None),
        (naive_at(0).date(), 3, "a", 1, 1, None),
        (naive_at(168).date(), 1, "d", 1, 1, 4),
        (naive_at(168).date(), 2, "e", 1, 1, None),
        (naive_at(504).date(), 1, "d", 1, 1, None),
    ]


def test_transitions_do_not_span_missing_hours(result):
    status = make_hourly_snapshots(a=[10, 10, 3, None, 10], b=[10, 10])
    columns = "from_severity to_severity transitions probability"
    assert result("severity_transitions", columns, status=status) == [
        (10, 3, 1, 1 / 3),
        (10, 10, 2, 2 / 3),
    ]


def test_outlook_multiplies_hourly_transition_probabilities(result):
    """Severity 3 persists or recovers 50/50, 10 always fails, and 5 has no observed transitions."""
    columns = "hours_ahead from_severity disrupted_probability unbroken_probability"
    rows = result(
        "severity_outlook",
        columns,
        status=make_hourly_snapshots(a=[3, 3, 10, 3], b=[5]),
    )
    assert len(rows) == 3 * 24
    assert rows[:6] == [
        (1, 3, 0.5, 0.5),
        (1, 5, 1, 1),
        (1, 10, 1, 1),
        (2, 3, 0.75, 0.25),
        (2, 5, 1, 1),
        (2, 10, 0.5, 0.5),
    ]


def test_spike_z_score_requires_24_of_preceding_168_hours(result):
    status = [
        *make_hourly_snapshots(a=[1, 10] * 12 + [1], b=[10] * 24 + [1]),
        *make_hourly_snapshots(168, a=[10, 10]),
    ]
    columns = "hour_utc disrupted_lines baseline_hours baseline_mean z_score"
    rows = result("disruption_spikes", columns, status=status)
    assert rows[0] == (naive_at(0), 1, 0, None, None)
    assert rows[23] == (naive_at(23), 0, 23, 12 / 23, None)
    assert rows[24] == (naive_at(24), 2, 24, 0.5, 1.5 / (6 / 23) ** 0.5)
    assert [row[2:4] for row in rows[25:]] == [(25, 14 / 25), (25, 13 / 25)]


def test_rollup_counts_distinct_affected_hours_and_keeps_null_mode_group(result):
    status = [
        *make_hourly_snapshots(a=[1, 1, 10], b=[1, 10]),
        taken(1, [line("c", "1", modeName=None)]),
    ]
    columns = (
        "level city_id mode_name line_id line_hours disrupted_hours affected_hours"
    )
    assert result("disruption_rollup", columns, status=status) == [
        ("all", None, None, None, 6, 4, 2),
        ("city", 1, None, None, 6, 4, 2),
        ("line", 1, None, "c", 1, 1, 1),
        ("line", 1, "metro", "a", 3, 2, 2),
        ("line", 1, "metro", "b", 2, 1, 1),
        ("mode", 1, None, None, 1, 1, 1),
        ("mode", 1, "metro", None, 5, 3, 2),
    ]


def test_frequent_reason_threshold_is_one_percent_of_disruptions_with_reason(result):
    counts = {"ice": 197, "": 2, "Ice": 1, None: 50}
    lines = [
        line("a", *["9"] * row_count, "10", reason=reason)
        for reason, row_count in counts.items()
    ]
    rows = result(
        "frequent_reasons", "reason estimated_rows total_rows", status=[taken(0, lines)]
    )
    assert rows == [("", 2, 200), ("ice", 197, 200)]


def test_notice_is_open_while_in_latest_non_null_list(result):
    notices = [
        taken(0, [notice("old"), notice("n", description="one", category="works")]),
        taken(3, [notice("n", description="one"), notice("n", description="two")]),
        taken(4, None),
        taken(0, [notice("other")], city_id=2),
        taken(1, [], city_id=2),
    ]
    columns = (
        "notice_id first_seen last_seen snapshots wordings category description is_open"
    )
    assert result("notice_lifecycle", columns, notices=notices * 2) == [
        ("n", naive_at(0), naive_at(3), 2, 2, None, "two", True),
        ("old", naive_at(0), naive_at(0), 1, 0, None, None, False),
        ("other", naive_at(0), naive_at(0), 1, 0, None, None, False),
    ]


def test_reconciliation_joins_on_exact_line_id_and_hour(result):
    notices = [
        taken(0, [notice("n", "a", "c", "B")]),
        taken(0.5, [notice("n", "a"), notice("m", "a")]),
    ]
    tables = {
        "status": make_hourly_snapshots(a=[3], b=[9], c=[10], d=[10]),
        "notices": notices,
    }
    columns = "line_id agreement severity notices"
    assert result("notice_status_reconciliation", columns, **tables) == [
        ("B", "notice_only", None, 1),
        ("a", "both", 3, 2),
        ("b", "status_only", 9, 0),
        ("c", "notice_only", 10, 1),
    ]


def test_lead_time_uses_earliest_notice_active_during_episode(result):
    notices = [
        taken(2, [notice("early", "a"), notice("withdrawn", "c")]),
        taken(6, [notice("early", "a"), notice("after", "a", "b")]),
    ]
    tables = {
        "status": make_hourly_snapshots(5, a=[1, 1], b=[1, 1], c=[1]),
        "notices": notices,
    }
    assert result("notice_lead_times", "line_id notice_id lead_hours", **tables) == [
        ("a", "early", 3),
        ("b", "after", -1),
        ("c", None, None),
    ]


def test_alerts_ignore_reruns_and_out_of_order_snapshots(result):
    status = [
        *make_hourly_snapshots(a=[3, 5, None, 10, 11, 9], b=[10]),
        taken(1, [line("a", "10")], landed_at=utc_at(1.5)),
        taken(2, [line("a", "1")], landed_at=utc_at(3.5)),
        taken(30, [line("a", "10"), line("b", "10", "2")]),
    ]
    columns = "line_id ingested_at alert severity previous_severity"
    assert result("stream_status_changes", columns, status=status * 2) == [
        ("a", naive_at(0), "disrupted", 3, None),
        ("a", naive_at(3), "recovered", 10, 5),
        ("a", naive_at(5), "disrupted", 9, 11),
        ("a", naive_at(30), "recovered", 10, 9),
        ("b", naive_at(30), "disrupted", 2, 10),
    ]
