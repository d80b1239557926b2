"""Helpers for choosing join and shuffle strategies based on table and cluster size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.operators.lookups import salted_join

MAX_BROADCAST_ROWS = 1_000_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small and a salted join otherwise.

    `table` should be materialized and have a bounded row size.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, spread_by, how)
