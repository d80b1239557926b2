"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest

from railgauge.catalog import all_queries
from railgauge.dataset import Dataset
from railgauge.days import DateRange
from railgauge.marts.hourly import weather_known_at_fetch
from railgauge.marts.lines import rank_most_disrupted_lines
from railgauge.operators.envelopes import filter_by_folder_date
from railgauge.plans.current_status import line_states
from railgauge.sources.bronze import read_bronze
from railgauge.sources.feeds import LINE_STATUS
from railgauge.sources.schemas import HOURLY_FIELDS
from tests.compare import get_query_plan

ANALYSIS_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__.startswith(("railgauge.audits", "railgauge.marts"))
]
# These need Python UDFs: no built-in traverses arbitrarily nested JSON or multiplies matrices.
PYTHON_UDF_QUERIES = {"bronze_schema_drift", "severity_outlook"}


@pytest.fixture
def dataset(spark, awkward_data) -> Dataset:
    return Dataset(spark, awkward_data)


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analysis_queries_avoid_cross_joins_and_single_partition_sorts(
    spark, awkward_data, name
):
    plan = get_query_plan(all_queries()[name](spark, awkward_data))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"SinglePartition.*\n\n\(\d+\) (Sort|Window)\b", plan)
    assert bool(re.search("InArrow|ArrowEval", plan)) == (name in PYTHON_UDF_QUERIES)


def test_line_hours_prunes_reason_column_and_shuffles_once(dataset):
    plan = get_query_plan(dataset.line_hours())
    assert "reason" not in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_min" in plan


def test_deliveries_prunes_records_column(dataset):
    assert "records" not in get_query_plan(dataset.deliveries())


def test_latest_weather_applies_partial_group_limit_before_each_shuffle(dataset):
    plan = get_query_plan(dataset.weather_hours())
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan))
        == len(re.findall(", 1, Partial", plan))
        == 2
    )


def test_line_ranking_applies_partial_group_limit_before_each_window(dataset):
    plan = get_query_plan(rank_most_disrupted_lines(dataset.line_hours()))
    assert (
        len(re.findall(r"\(\d+\) Window\n", plan))
        == len(re.findall(", 3, Partial", plan))
        > 0
    )


def test_latest_snapshot_duplicates_are_preaggregated_before_shuffle_by_line(dataset):
    plan = get_query_plan(line_states(dataset.status_rows(["reason"])))
    shuffle_pattern = r"hashpartitioning\(city_id#\w+, line_id#\w+, "
    assert re.search(
        rf"(?s), 1, Partial.*{shuffle_pattern}task#.*HashAggregate.*{shuffle_pattern}\d",
        plan,
    )


def test_deduplication_shuffles_only_selected_array_columns(dataset):
    plan = get_query_plan(
        dataset.distinct_weather_rows().select("hour_utc", "temperature_c")
    )
    assert set(re.findall(r"partial_first\(([a-z_]+)", plan)) == {
        "time_text",
        "temperature_c",
    }


def test_future_hours_are_trimmed_before_sort(spark, awkward_data):
    plan = get_query_plan(weather_known_at_fetch(spark, awkward_data))
    plan_before_sort = re.split(r"\(\d+\) Sort\b", plan)[0]
    assert plan_before_sort.count("slice(") == len(HOURLY_FIELDS)
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan))
        == len(re.findall(r"\d\) Scan", plan))
        == 1
    )


def test_date_range_filters_are_pushed_down(spark, dataset):
    date_range = DateRange.of_day(date(2024, 3, 31))
    snapshots_df = filter_by_folder_date(dataset.snapshots(LINE_STATUS), date_range)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(folder_hour",
        get_query_plan(snapshots_df),
    )
    bronze_df = read_bronze(
        spark, dataset.path("bronze_files"), [LINE_STATUS], date_range
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(object_key", get_query_plan(bronze_df)
    )
