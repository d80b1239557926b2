"""Streaming deduplication that tolerates skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_first_seen(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key in the batch where it first appears, with `aggregates` over that batch.

    `dropDuplicates` would shuffle all rows for a key to one task and keep an arbitrary one, whereas
    an aggregation combines them map-side. In a stream, `current_timestamp` identifies the batch,
    even on replay, so a key is new if it has only one batch timestamp. The query requires update
    output mode. State is retained indefinitely unless a key column has a watermark.
    """
    aggregated_df = (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key)
        .agg(*aggregates, F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    return aggregated_df.filter("is_new").drop("is_new")
