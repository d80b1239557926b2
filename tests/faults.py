"""Helpers for injecting faults into a job and inspecting the data files it modified."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, Row

from railgauge.storage.tables import PartitionedTable
from railgauge.streaming.job import StreamJob


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def list_data_files(table: PartitionedTable, day: date) -> list[Path]:
    return sorted(Path(table.folder.path, f"partition_date={day}").glob("*.parquet"))


@contextmanager
def lose_files_and_stop(
    table: PartitionedTable, day: date | None = None
) -> Iterator[None]:
    """Crash the next write to `table` mid-commit, after deleting the `day` partition's files."""
    original_write = PartitionedTable._write

    def failing_write(self: PartitionedTable, df) -> None:
        if self.folder.path != table.folder.path:
            return original_write(self, df)
        for file in list_data_files(table, day):
            file.unlink()
        raise SimulatedCrash

    with patch.object(PartitionedTable, "_write", failing_write):
        yield


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    for commits_dir in Path(job.root).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def collect_and_drop_shuffle_output(df: DataFrame) -> list[Row]:
    """Collect `df`, then simulate executor loss by unregistering every second map output.

    Collecting the same DataFrame again reruns those map tasks and combines their output with the
    surviving shuffle output.
    """
    sc = df.sparkSession.sparkContext._jsc.sc()
    first_shuffle_id = sc.newShuffleId()
    rows = df.collect()
    tracker = sc.env().mapOutputTracker()
    lost_outputs = [
        (shuffle_id, map_index)
        for shuffle_id in range(first_shuffle_id, sc.newShuffleId())
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2)
    ]
    assert lost_outputs, "the plan has no shuffle"
    for shuffle_id, map_index in lost_outputs:
        tracker.unregisterMapOutput(
            shuffle_id, map_index, sc.env().blockManager().blockManagerId()
        )
    return rows
