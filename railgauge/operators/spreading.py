"""Scale scan and shuffle parallelism with input size.

Spark sizes tasks by compressed bytes. Snapshots are so redundant that their flattened rows take
fifty times that size in memory, so stages that sort or hash them need smaller partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from railgauge.session import UNKNOWN_SIZE_BYTES, estimate_input_bytes

STORED_BYTES_PER_TASK = 3 << 20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def spread(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition `rows` by `key`, with one partition per `STORED_BYTES_PER_TASK` of input files.

    No-op if the input size is unknown or the partition count would not exceed default parallelism.
    """
    input_bytes = estimate_input_bytes(rows)
    num_partitions = math.ceil(input_bytes / STORED_BYTES_PER_TASK)
    if (
        input_bytes == UNKNOWN_SIZE_BYTES
        or num_partitions <= rows.sparkSession.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(num_partitions, *key)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Cap the session's scan partitions at `STORED_BYTES_PER_TASK` for actions in this block.

    Use this for stages that reduce rows map-side, where `spread` would shuffle the full input.
    Parquet row groups are not splittable, so a task still reads at least one.
    """
    if spark._jconf.filesMaxPartitionBytes() <= STORED_BYTES_PER_TASK:
        yield
        return
    original_max_bytes = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, STORED_BYTES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_max_bytes)
