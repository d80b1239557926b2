"""Exact ranks within groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railgauge.storage.scratch import materialize


def with_cumulative_weight(
    counts: DataFrame, group: str, value: str, weight: str
) -> DataFrame:
    """Add per-group `weight_below` and `total_weight` to rows unique by (`group`, `value`).

    A window over the whole group would sort it in one task. Instead, values are range-partitioned
    and each partition's running sum is offset by the totals of the preceding ones. The partitions
    are materialized because Spark samples the range bounds, which may change on recomputation.
    """
    ranged = counts.repartitionByRange(group, value).withColumn(
        "slice", F.spark_partition_id()
    )
    partitioned = materialize(ranged, "slices")

    def preceding_sum(*window_key: str, order: str):
        running_sum = F.sum(weight).over(Window.partitionBy(*window_key).orderBy(order))
        return running_sum - F.col(weight)

    partition_totals = partitioned.groupBy(group, "slice").agg(
        F.sum(weight).alias(weight)
    )
    offsets = partition_totals.select(
        group,
        "slice",
        preceding_sum(group, order="slice").alias("offset"),
        F.sum(weight).over(Window.partitionBy(group)).alias("total_weight"),
    )
    return (
        partitioned.join(offsets, [group, "slice"])
        .withColumn(
            "weight_below", F.col("offset") + preceding_sum(group, "slice", order=value)
        )
        .drop("slice", "offset")
    )
