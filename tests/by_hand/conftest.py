import pytest

from railgauge.catalog import all_queries
from tests.compare import records
from tests.samples import add_parquet_file

TABLES = {
    "responses": "api_responses",
    "files": "bronze_files",
    "status": "status_snapshots",
    "notices": "disruption_snapshots",
    "weather": "weather_snapshots",
    "archive": "weather_archive",
}


@pytest.fixture
def result(spark, tmp_path_factory):
    """Provide a function that runs a query on the given tables.

    It returns the selected columns as sorted rows, with floats wrapped in `pytest.approx`.
    """

    def run_query(query: str, columns: str, **tables) -> list[tuple]:
        data_dir = tmp_path_factory.mktemp("by-hand")
        for alias, table in TABLES.items():
            add_parquet_file(data_dir, table, tables.pop(alias, []))
        assert not tables
        rows = records(all_queries()[query](spark, str(data_dir)), *columns.split())
        return [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in rows
        ]

    return run_query
