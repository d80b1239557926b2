"""City-level disruption metrics: rollups, weekly profiles and anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.operators.rows import union_all
from railgauge.operators.series import trailing_sum
from railgauge.operators.status import (
    CITY_HOUR_KEY,
    aggregate_city_hours,
    disruption_rate,
)
from railgauge.rules import DEFAULT_RULES, Rules

WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def roll_up_disruptions(line_hours: DataFrame) -> DataFrame:
    """Aggregate disruption totals per line, mode, city and overall.

    `level` distinguishes a null mode from a subtotal. An all-null placeholder row, which affects
    no counts, ensures the grand total is returned even for empty input.
    """
    level_sql = """
        CASE WHEN grouping(city_id) = 1 THEN 'all'
             WHEN grouping(mode_name) = 1 THEN 'city'
             WHEN grouping(line_id) = 1 THEN 'mode'
             ELSE 'line' END AS level
    """
    group_cols = ["city_id", "mode_name", "line_id"]
    placeholder_row = line_hours.sparkSession.range(1, numPartitions=1).drop("id")
    totals = (
        union_all([line_hours, placeholder_row])
        .rollup(*group_cols)
        .agg(
            F.expr(level_sql),
            F.expr("count(hour_utc) AS line_hours"),
            F.expr("count_if(is_disrupted) AS disrupted_hours"),
            F.expr(
                "count(DISTINCT if(is_disrupted, hour_utc, NULL)) AS affected_hours"
            ),
        )
        .filter("line_hours > 0 OR level = 'all'")
    )
    rate = disruption_rate().alias("disruption_rate")
    return totals.select(
        "level", *group_cols, "line_hours", "disrupted_hours", rate, "affected_hours"
    )


def build_weekly_profile(
    line_hours: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the disruption rate per city and local hour of day, pivoted by local weekday."""
    rate_aggs = [
        F.expr(
            f"avg(int(is_disrupted)) FILTER (WHERE day_of_week = {day_num}) AS rate_{weekday}"
        )
        for day_num, weekday in enumerate(WEEKDAYS, start=1)
    ]
    return (
        line_hours.withColumns(rules.calendar(rules.local_time("hour_utc")))
        .groupBy("city_id", "hour_of_day")
        .agg(F.count("*").alias("line_hours"), *rate_aggs)
    )


def score_spikes(
    line_hours: DataFrame, baseline_hours: int = 168, min_baseline_hours: int = 24
) -> DataFrame:
    """Compute the z-score of each city-hour's disrupted line count against a trailing baseline.

    Variance is derived from integer sums, so it is exactly zero for a constant baseline.
    """
    city_hours = aggregate_city_hours(line_hours).selectExpr(
        *CITY_HOUR_KEY, "disrupted_hours AS disrupted_lines"
    )
    line_count = F.col("disrupted_lines")
    sum_inputs = {
        "n": F.lit(1),
        "total": line_count,
        "squares": line_count * line_count,
    }
    rolling_sums = city_hours.withColumns(
        {
            name: trailing_sum(expr, ["city_id"], baseline_hours)
            for name, expr in sum_inputs.items()
        }
    )
    mean = F.try_divide("total", "n")
    stddev = F.expr("sqrt(try_divide(n * squares - total * total, n * (n - 1)))")
    z_score = F.try_divide(line_count - mean, stddev)
    return rolling_sums.select(
        *CITY_HOUR_KEY,
        "disrupted_lines",
        F.col("n").alias("baseline_hours"),
        mean.alias("baseline_mean"),
        F.when(F.col("n") >= min_baseline_hours, z_score).alias("z_score"),
    )


def disruption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disruption totals per line, mode, city and overall."""
    return roll_up_disruptions(Dataset(spark, data_dir).line_hours())


def disruption_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's disruption rate by local weekday and hour."""
    return build_weekly_profile(Dataset(spark, data_dir).line_hours())


def disruption_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city-hour's disruption z-score relative to the preceding week."""
    return score_spikes(Dataset(spark, data_dir).line_hours())
