"""Disruption episodes (a line's consecutive disrupted hours) and their duration statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.operators.series import (
    value_at_adjacent_hour,
    run_bounds_aggs,
    with_run_id,
)
from railgauge.operators.spreading import spread
from railgauge.operators.status import LINE


def find_episodes(line_hours: DataFrame) -> DataFrame:
    """Group each line's consecutive disrupted hours into one row per episode.

    An episode is `recovered` if the next hour has good service, and right-censored if that hour
    is missing.
    """
    partitioned = spread(line_hours, *LINE)
    with_next = partitioned.withColumn(
        "next_severity", value_at_adjacent_hour("severity", LINE, 1)
    )
    runs = with_run_id(with_next.filter("is_disrupted"), LINE).groupBy(*LINE, "run_id")
    return runs.agg(
        *run_bounds_aggs(),
        F.expr("count(*) AS duration_hours"),
        F.expr("min_by(severity, hour_utc) AS first_severity"),
        F.expr("min(severity) AS worst_severity"),
        F.expr("every(next_severity IS NOT NULL) AS recovered"),
    ).drop("run_id")


def estimate_recovery_curve(episodes: DataFrame) -> DataFrame:
    """Estimate, per city, the Kaplan-Meier probability that an episode exceeds each duration."""
    duration_counts = episodes.groupBy("city_id", "duration_hours").agg(
        F.expr("count_if(recovered) AS recoveries"),
        F.expr("count_if(NOT recovered) AS censored"),
    )
    city_window = Window.partitionBy("city_id")
    at_risk = F.expr("sum(recoveries + censored)").over(
        city_window.orderBy(F.desc("duration_hours"))
    )
    survival = F.product(F.expr("1 - recoveries / at_risk")).over(
        city_window.orderBy("duration_hours")
    )
    return duration_counts.select(
        "city_id", "duration_hours", at_risk.alias("at_risk"), "recoveries", "censored"
    ).withColumn("still_disrupted", survival)


def compute_failure_intervals(line_hours: DataFrame) -> DataFrame:
    """Compute each line's mean time to failure (MTTF) and to recovery (MTTR), in hours.

    Each mean is the hours spent in a state divided by the transitions out of it. An hour counts
    only if the next hour was observed, so feed gaps neither end nor extend an interval.
    """
    with_next = line_hours.withColumn(
        "then_disrupted", value_at_adjacent_hour("is_disrupted", LINE, 1)
    )
    by_line = with_next.filter("then_disrupted IS NOT NULL").groupBy(*LINE)
    return by_line.agg(
        F.expr("count_if(NOT is_disrupted) AS good_hours"),
        F.expr("count_if(NOT is_disrupted AND then_disrupted) AS failures"),
        F.expr("count_if(is_disrupted) AS disrupted_hours"),
        F.expr("count_if(is_disrupted AND NOT then_disrupted) AS recoveries"),
    ).selectExpr(
        "*",
        "try_divide(good_hours, failures) AS mean_hours_to_failure",
        "try_divide(disrupted_hours, recoveries) AS mean_hours_to_recovery",
    )


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's disruption episodes with their start, duration and worst severity."""
    return find_episodes(Dataset(spark, data_dir).line_hours())


def episode_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival curve of disruption durations, accounting for censored episodes."""
    return estimate_recovery_curve(disruption_episodes(spark, data_dir))


def line_failure_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's mean time to failure and mean time to recovery."""
    return compute_failure_intervals(Dataset(spark, data_dir).line_hours())
