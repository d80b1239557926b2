"""Pairwise co-occurrence of line disruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.functions.times import to_epoch_hour
from railgauge.marts.episodes import find_episodes
from railgauge.operators.status import LINE
from railgauge.storage.scratch import materialize

# Target shard size for episodes that start in the same city and hour.
STARTS_PER_SHARD = 64


def count_shared_hours(
    episodes: DataFrame, starts_per_shard: int = STARTS_PER_SHARD
) -> DataFrame:
    """Count shared disrupted hours for each pair of lines in a city with overlapping episodes.

    Avoids a cross join of lines. Two episodes overlap if and only if one starts while the other
    is active, so starts are equi-joined to active episodes on the hour. Each overlap is matched
    once, regardless of duration. Hours with many starts are salted into shards to reduce skew.
    """
    total_hours = F.sum("duration_hours").over(Window.partitionBy(*LINE))
    epoch_intervals = episodes.select(
        "city_id",
        F.struct("line_id", total_hours.alias("hours")).alias("line"),
        to_epoch_hour("start_hour").alias("start"),
        to_epoch_hour("end_hour").alias("stop"),
    )
    intervals = materialize(epoch_intervals, "episodes")

    shard_counts = intervals.groupBy("city_id", F.col("start").alias("hour")).agg(
        F.ceil(F.count("*") / starts_per_shard).alias("shards")
    )
    join_keys = ["city_id", "hour"]
    episode_starts = (
        intervals.withColumnRenamed("start", "hour")
        .join(shard_counts, join_keys)
        .selectExpr(*join_keys, "pmod(xxhash64(line), shards) AS shard", "line", "stop")
    )
    active_episodes = (
        intervals.selectExpr("*", "explode(sequence(start, stop - 1)) AS hour")
        .join(shard_counts, join_keys)
        .selectExpr(
            *join_keys,
            "explode(sequence(0, shards - 1)) AS shard",
            "line AS other_line",
            "start AS other_start",
            "stop AS other_stop",
        )
    )
    overlaps = (
        episode_starts.join(active_episodes.hint("shuffle_hash"), [*join_keys, "shard"])
        .filter("other_start < hour OR other_line.line_id < line.line_id")
        .selectExpr(
            "city_id",
            "least(line, other_line) AS a",
            "greatest(line, other_line) AS b",
            "least(stop, other_stop) - hour AS overlap",
        )
    )
    pair_keys = [
        "city_id",
        F.expr("a.line_id AS line_a"),
        F.expr("b.line_id AS line_b"),
    ]
    pair_totals = overlaps.groupBy(*pair_keys).agg(
        F.expr("sum(overlap) AS both_hours"),
        F.expr("max(a.hours) AS a_hours"),
        F.expr("max(b.hours) AS b_hours"),
    )
    return pair_totals.withColumn(
        "jaccard", F.expr("both_hours / (a_hours + b_hours - both_hours)")
    )


def line_co_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of lines in each city that are disrupted in the same hours."""
    return count_shared_hours(find_episodes(Dataset(spark, data_dir).line_hours()))
