"""Base class for the silver and gold zones."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from railgauge.storage.folder import Folder
from railgauge.storage.scratch import scratch_path
from railgauge.storage.tables import DailyTable


@dataclass(frozen=True)
class Zone:
    """Date-partitioned tables under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open a zone for reading. The root must exist, but individual tables may be missing."""
        return cls(spark, Folder(spark, root).require().path)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty zone in shared scratch storage."""
        return cls(spark, scratch_path(spark, cls.__name__.lower()))

    def _table(self, name: str, schema: str) -> DailyTable:
        return DailyTable(self.spark, f"{self.root}/{name}", schema)
