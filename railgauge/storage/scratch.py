"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under `spark.checkpoint.dir`.

    Results are read from such paths lazily, so they are left for the cluster's retention rule.
    """
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/railgauge/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, computing it once and truncating lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railgauge-"))
    return sc.getCheckpointDir()
