"""Tests for reruns and crash recovery of partitioned table writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from railgauge.days import ALL_DAYS, DateRange
from railgauge.session import create_small_df
from railgauge.storage import tables
from railgauge.storage.scratch import scratch_path
from railgauge.storage.tables import DailyTable
from tests.compare import records
from tests.faults import SimulatedCrash, list_data_files, lose_files_and_stop

SCHEMA = "value int, partition_date date"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows) -> DailyTable:
    table = DailyTable(spark, str(tmp_path / "table"), SCHEMA)
    table.replace_days(
        ALL_DAYS, table.cluster(rows((1, MONDAY), (2, MONDAY), (3, TUESDAY)))
    )
    return table


def merge_distinct(stored, incoming):
    return stored.unionByName(incoming).distinct()


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path / "nothing"), SCHEMA)
    assert table.read().columns == ["value", "partition_date"]
    assert table.read().isEmpty()
    assert table.rows_per_day(ALL_DAYS) == {}


def test_partition_overwrite_preserves_other_partitions(table, rows):
    monday_files = list_data_files(table, MONDAY)
    table.replace_days({TUESDAY}, rows((4, TUESDAY)))
    assert records(table.read()) == [(1, MONDAY), (2, MONDAY), (4, TUESDAY)]
    assert list_data_files(table, MONDAY) == monday_files


def test_overwrite_clears_partitions_without_incoming_rows(table, rows):
    table.replace_days(DateRange(MONDAY, TUESDAY), rows((4, TUESDAY)))
    assert table.rows_per_day(ALL_DAYS) == {TUESDAY: 1}


def test_upsert_rewrites_only_affected_partitions(table, rows):
    monday_files = list_data_files(table, MONDAY)
    upserted_df = table.upsert(rows((3, TUESDAY), (4, TUESDAY)), merge_distinct)
    assert records(upserted_df) == [(3, TUESDAY), (4, TUESDAY)]
    assert list_data_files(table, MONDAY) == monday_files
    assert not list(Path(table.folder.path, "_pending").iterdir())


def test_upsert_recovers_from_mid_commit_crash_without_data_loss(table, rows):
    with pytest.raises(SimulatedCrash), lose_files_and_stop(table, MONDAY):
        table.upsert(rows((5, MONDAY)), merge_distinct)
    table.upsert(rows((6, MONDAY)), merge_distinct)
    table.upsert(rows((7, MONDAY)), merge_distinct)
    assert [value for value, _ in records(table.read())] == [1, 2, 3, 5, 6, 7]


def test_reads_return_complete_partitions_after_mid_commit_crash(table):
    with pytest.raises(SimulatedCrash), lose_files_and_stop(table, MONDAY):
        table.rewrite_days({MONDAY}, lambda stored: stored.filter("value = 2"))
    assert records(table.read()) == [(2, MONDAY), (3, TUESDAY)]
    assert records(table.read_days({MONDAY})) == [(2, MONDAY)]
    assert records(table.read_days({TUESDAY})) == [(3, TUESDAY)]


def test_failed_rewrite_transform_leaves_table_unchanged(table):
    error_expr = F.raise_error("made-up failure")
    with pytest.raises(Exception, match="made-up failure"):
        table.rewrite_days(ALL_DAYS, lambda stored: stored.filter(error_expr.isNull()))
    table.rewrite_days({TUESDAY}, lambda stored: stored)
    assert table.rows_per_day(ALL_DAYS) == {MONDAY: 2, TUESDAY: 1}


def test_partition_files_are_split_at_max_rows_per_file(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_ROWS_PER_FILE", 40)
    input_df = rows(
        *((n, MONDAY if n < 100 else TUESDAY) for n in range(130))
    ).repartition(6)
    table.replace_days(ALL_DAYS, table.cluster(input_df))
    assert [len(list_data_files(table, day)) for day in (MONDAY, TUESDAY)] == [3, 1]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    cluster_session = SimpleNamespace(conf=conf, sparkContext=spark.sparkContext)
    assert scratch_path(cluster_session, "step").startswith("hdfs:///shared/")
    assert scratch_path(spark, "step") != scratch_path(spark, "step")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "step")
