"""Check the distributed algorithms against brute-force results on small synthetic inputs."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from railgauge.audits.archive import find_refetch_ranges
from railgauge.audits.delivery import check_freshness
from railgauge.audits.weather import find_outliers
from railgauge.marts import line_groups
from railgauge.marts.cities import roll_up_disruptions
from railgauge.marts.co_disruption import count_shared_hours
from railgauge.marts.episodes import find_episodes
from railgauge.marts.lines import find_service_spans
from railgauge.operators.components import connected_components
from railgauge.operators.ranks import with_cumulative_weight
from railgauge.operators.series import fill_missing_hours, interpolate, trailing_sum
from railgauge.session import create_small_df
from railgauge.sources.schemas import CONTINUOUS_MEASURES
from tests.compare import get_query_plan, records
from tests.samples import clock, utc

LINE_HOURS_SCHEMA = """
    city_id bigint, line_id string, hour_utc timestamp, mode_name string, severity int,
    is_disrupted boolean
"""
WEATHER_HOURS_SCHEMA = (
    "city_id bigint, hour_utc timestamp, snapshot_id bigint, "
    + ", ".join(f"{measure} double" for measure in CONTINUOUS_MEASURES)
)


def hour(offset: int):
    return utc("2024-03-01") + timedelta(hours=offset)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_edges = [(n, n + 1) for n in range(200)]
    star_edges = [(1000, n) for n in range(1001, 1300)]
    edges = create_small_df(
        spark, [*chain_edges, *star_edges, (-1, -2), (-2, -1), (-7, -7)], "a int, b int"
    )
    nodes_by_component = defaultdict(set)
    for node, component in records(connected_components(edges), "node", "component"):
        nodes_by_component[component].add(node)
    expected = [{-7}, {-2, -1}, set(range(201)), set(range(1000, 1300))]
    assert sorted(nodes_by_component.values(), key=min) == expected


def test_cumulative_weights_are_exact_across_partitions(spark, many_tasks):
    rng = Random(1)
    rows = [
        (group, value, rng.randint(1, 9)) for group in "ab" for value in range(-50, 250)
    ]
    counts = create_small_df(spark, rows, "kind string, value int, weight bigint")
    ranked = with_cumulative_weight(counts, "kind", "value", "weight")

    def sum_weights_below(group: str, limit: float) -> int:
        return sum(
            weight for kind, value, weight in rows if kind == group and value < limit
        )

    assert records(ranked, "kind", "value", "weight_below", "total_weight") == [
        (kind, value, sum_weights_below(kind, value), sum_weights_below(kind, 1000))
        for kind, value, _ in rows
    ]


@pytest.mark.parametrize("starts_per_shard", [2, 64])
def test_shared_hours_match_brute_force(spark, starts_per_shard):
    rng = Random(2)
    line_hour_keys = [
        (city, f"line {n}", h) for city in (1, 2) for n in range(12) for h in range(30)
    ]
    disrupted_keys = {
        key for key in line_hour_keys if key[2] == 0 or rng.random() < 0.4
    }
    rows = [
        (*key[:2], hour(key[2]), None, 5, key in disrupted_keys)
        for key in line_hour_keys
    ]
    episodes = find_episodes(create_small_df(spark, rows, LINE_HOURS_SCHEMA))

    expected = Counter(
        (a[0], a[1], b[1])
        for a, b in combinations(sorted(disrupted_keys), 2)
        if a[::2] == b[::2]
    )
    pairs = count_shared_hours(episodes, starts_per_shard=starts_per_shard)
    actual = records(pairs, "city_id", "line_a", "line_b", "both_hours")
    assert {row[:3]: row[3] for row in actual} == expected


@pytest.mark.parametrize("seed", [3, 4])
def test_line_groups_match_brute_force(spark, seed):
    rng = Random(seed)
    hours_by_line = {}
    for city, line_number in product((1, 2), range(60)):
        start = rng.randrange(150)
        hours_by_line[city, f"{line_number:02d}"] = set(
            rng.sample(range(start, start + 16), line_number % 14)
        )
    hours_by_line |= {
        (1, f"twin {n}"): hours_by_line[1, f"{n:02d}"] for n in (2, 3, 13)
    }
    groups = {line: {line} for line in hours_by_line}
    for a, b in combinations(hours_by_line, 2):
        shared_hours = len(hours_by_line[a] & hours_by_line[b])
        if (
            a[0] == b[0]
            and shared_hours >= 3
            and 4 * shared_hours >= len(hours_by_line[a] | hours_by_line[b])
        ):
            groups |= dict.fromkeys(merged_group := groups[a] | groups[b], merged_group)

    rows = [
        (*line, hour(n), None, 5, n >= 0)
        for line, hours in hours_by_line.items()
        for n in {-1, *hours}
    ]
    expected = sorted(
        (*line, min(group)[1], len(group)) for line, group in groups.items()
    )
    assert (
        records(
            line_groups.group_lines(create_small_df(spark, rows, LINE_HOURS_SCHEMA))
        )
        == expected
    )


@pytest.mark.parametrize("own_hour", ["0", "id + 10"])
def test_edge_count_is_linear_when_all_lines_are_disrupted_together(
    spark, monkeypatch, own_hour
):
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(line_groups, "connected_components", connected_components_spy)
    disruptions = spark.range(20_000).selectExpr(
        "id", f"explode(array(1, 2, 3, {own_hour})) AS hour"
    )
    line_hours = disruptions.selectExpr(
        "1L AS city_id",
        "string(id) AS line_id",
        "timestamp_seconds(hour * 3600) AS hour_utc",
        "true AS is_disrupted",
    )
    groups = (
        line_groups.group_lines(line_hours).groupBy("group_id", "group_size").count()
    )
    assert records(groups) == [("0", 20_000, 20_000)] and sum(edge_counts) <= 3 * 20_000


def test_group_lines_does_not_broadcast(spark, stored_plans):
    rows = [(1, str(n), hour(n + h), None, 5, True) for n in range(4) for h in range(4)]
    groups = line_groups.group_lines(create_small_df(spark, rows, LINE_HOURS_SCHEMA))
    assert "Broadcast" not in "".join([*stored_plans, get_query_plan(groups)])
    assert records(groups) == [(1, str(n), "0", 4) for n in range(4)]


def test_missing_hours_are_filled_across_gaps_of_any_length(spark):
    rows = [(1, hour(0), 5), (1, hour(3000), 6), (2, hour(7), None)]
    series = create_small_df(spark, rows, "city_id int, hour_utc timestamp, value int")
    filled_rows = records(fill_missing_hours(series, ["city_id"]))
    assert [row[1] for row in filled_rows[:-1]] == [
        hour(n).replace(tzinfo=None) for n in range(3001)
    ]
    original_rows = [
        (city, value) for city, _, has_row, value in filled_rows if has_row
    ]
    assert original_rows == [(1, 5), (1, 6), (2, None)]


def test_trailing_sum_uses_time_range_instead_of_row_count(spark):
    hours = [0, 1, 2, 5, 6, 20]
    rows = [(1, hour(n), 2**n) for n in hours]
    series = create_small_df(spark, rows, "id int, hour_utc timestamp, value int")
    sums = series.select("hour_utc", trailing_sum(F.col("value"), ["id"], 4))
    expected = [
        sum(2**prior_hour for prior_hour in hours if n - 4 <= prior_hour < n)
        for n in hours
    ]
    assert [total for _, total in records(sums)] == expected


def test_rollup_returns_grand_total_for_empty_input(spark):
    totals = roll_up_disruptions(create_small_df(spark, [], LINE_HOURS_SCHEMA))
    assert records(totals) == [("all", None, None, None, 0, 0, None, 0)]


def test_outliers_include_isolated_spikes_but_not_level_shifts(spark):
    temperatures = {
        0: 5.0,
        1: 20.0,
        2: 5.0,
        3: 5.0,
        4: 20.0,
        5: 20.0,
        7: -5.0,
        8: 20.0,
        9: 61.0,
    }
    rows = [
        (1, hour(n), 0, value, 0.0, 5.0, 9e3, 50.0) for n, value in temperatures.items()
    ]
    outliers = find_outliers(create_small_df(spark, rows, WEATHER_HOURS_SCHEMA))
    assert records(outliers, "hour_utc", "fault") == [
        (clock("2024-03-01T01:00"), "spike"),
        (clock("2024-03-01T09:00"), "out_of_range"),
    ]


def test_refetch_ranges_are_split_at_max_days(spark):
    midnights = [(1, hour(24 * day)) for day in range(7)]
    required_hours = create_small_df(
        spark, midnights, "city_id int, hour_utc timestamp"
    )
    weather_rows = [(1, hour(24 * 5), 0, *[1.0] * 5), (1, hour(0), 0, None, *[1.0] * 4)]
    ranges = find_refetch_ranges(
        required_hours,
        create_small_df(spark, weather_rows, WEATHER_HOURS_SCHEMA),
        max_days=3,
    )
    day_ranges = [
        (start.day, end.day, hours) for _, start, end, hours in records(ranges)
    ]
    assert day_ranges == [(1, 3, 3), (4, 5, 2), (7, 7, 1)]


def test_interpolates_only_interior_gaps_within_max_span(spark):
    values = [None, 1.0, None, None, 4.0, None, None, None, 8.0, None]
    rows = [(1, hour(n), value) for n, value in enumerate(values)]
    series = create_small_df(spark, rows, "id int, hour_utc timestamp, value double")
    filled_rows = records(
        interpolate(series, ["id"], "value", "is_filled", max_span_hours=3)
    )
    assert [row[2] for row in filled_rows] == [
        None,
        1,
        2,
        3,
        4,
        None,
        None,
        None,
        8,
        None,
    ]
    assert [n for n, row in enumerate(filled_rows) if row[3]] == [2, 3]


def test_feed_transitions_from_fresh_to_stale_to_silent(spark):
    rows = [
        (1, "line_status", hour(0)),
        (1, "line_status", hour(23)),
        (1, "forecast", hour(1)),
    ]
    deliveries = create_small_df(
        spark, rows, "city_id int, feed string, hour_utc timestamp"
    )

    def get_states_at(hour_offset: int) -> list[str]:
        return [
            state
            for *_, state in records(check_freshness(deliveries, hour(hour_offset)))
        ]

    assert get_states_at(24) == ["silent", "stale", "fresh"]
    assert get_states_at(25) == ["silent", "silent", "stale"]


def test_opened_and_retired_flags_are_relative_to_city_time_range(spark):
    spans = {
        (1, "always"): (0, 99),
        (1, "new"): (48, 52),
        (1, "old"): (47, 51),
        (2, "a"): (60, 61),
    }
    rows = [
        (*line, hour(n), None, 10, False)
        for line, endpoints in spans.items()
        for n in endpoints
    ]
    service_spans = find_service_spans(create_small_df(spark, rows, LINE_HOURS_SCHEMA))
    assert records(service_spans.filter("opened"), "line_id") == [("new",)]
    assert records(service_spans.filter("retired"), "line_id") == [("old",)]
