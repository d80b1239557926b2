"""Tests that compare each Spark job's output with its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from railgauge.catalog import all_queries
from railgauge.definitions import has_sql_definition
from tests.compare import assert_same_rows, run_reference_sql

QUERIES_WITH_SQL = [name for name in all_queries() if has_sql_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in all_queries() if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future[pa.Table]]:
    """Run the selected tests' queries concurrently, since one query leaves most cores idle."""

    def run_query(name: str) -> pa.Table:
        return all_queries()[name](spark, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = {test.callspec.params["name"] for test in selected_tests}
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, awkward_data, empty_data, name):
    actual = results[name].result()
    assert_same_rows(actual, run_reference_sql(name, data_dir))
    allow_empty = name == "weather_suspect_values" and data_dir != awkward_data
    assert actual.num_rows or allow_empty or data_dir == empty_data


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_model_or_estimate_runs_on_small_or_empty_input(results, name):
    assert results[name].result().num_columns
