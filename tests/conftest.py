from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from railgauge.session import RECOMMENDED_SETTINGS
from tests.awkward import write_edge_case_dataset
from tests.compare import get_query_plan
from tests.samples import TABLE_SCHEMAS, add_parquet_file


@pytest.fixture(scope="session")
def spark():
    """Local SparkSession in a time zone far from UTC and London, to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        add_parquet_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def many_tasks(spark: SparkSession):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def shuffled_joins(spark: SparkSession):
    """Disable automatic broadcast joins so small tables use shuffle joins, as at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plan of each DataFrame written to a scratch table during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def bronze(tmp_path: Path) -> str:
    return str(tmp_path / "bronze")


@pytest.fixture
def silver(tmp_path: Path) -> str:
    return str(tmp_path / "silver")


@pytest.fixture
def gold(tmp_path: Path) -> str:
    return str(tmp_path / "gold")
