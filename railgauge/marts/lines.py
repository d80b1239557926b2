"""Line-level marts: service spans, name history, reliability and weekly disruption rankings.

Name history and reliability use every reading rather than one per hour, and the number of readings
per line is unbounded. Their windows are therefore partitioned by day as well as by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    add_hours,
    utc_date,
    week_start,
)
from railgauge.operators.envelopes import drop_invalid_timestamps
from railgauge.operators.lookups import salted_join
from railgauge.operators.status import LINE, disruption_count_aggs
from railgauge.storage.scratch import materialize

_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def build_line_dimension(statuses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 line dimension, with a new version for each name or mode change."""
    valid_statuses = drop_invalid_timestamps(statuses).filter(
        "line_name IS NOT NULL AND mode_name IS NOT NULL"
    )
    readings = (
        valid_statuses.groupBy("ingested_at", *LINE)
        .agg(
            F.expr(
                "min(struct(~snapshot_id, struct(line_name, mode_name) AS names)) AS chosen"
            )
        )
        .select(
            *LINE, "ingested_at", "chosen.names", utc_date("ingested_at").alias("day")
        )
    )
    changes = _filter_name_changes(_filter_name_changes(readings, [*LINE, "day"]), LINE)
    line_window = Window.partitionBy(*LINE).orderBy("ingested_at")
    valid_to = F.lead("ingested_at").over(line_window)
    return changes.select(
        *LINE,
        F.row_number().over(line_window).alias("version"),
        "names.*",
        F.col("ingested_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def compute_daily_reliability(
    statuses: DataFrame, ttl_seconds: int = 3600
) -> DataFrame:
    """Compute daily and rolling 7-day reliability per line and UTC day.

    Reliability is the fraction of observed time with good service. A reading is valid until the
    next one, for at most `ttl_seconds`. Readings that can extend past midnight are duplicated
    into both days, so each day's intervals can be computed independently.
    """
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    readings = (
        drop_invalid_timestamps(statuses)
        .groupBy(*LINE, F.unix_micros("ingested_at").alias("time"))
        .agg(
            F.expr(
                "max(snapshot_id) = max(if(is_disrupted, snapshot_id, NULL)) AS is_disrupted"
            )
        )
    )
    first_day, last_day = (
        F.unix_date(utc_date(F.timestamp_micros(F.col("time") + offset)))
        for offset in (0, ttl_micros - 1)
    )
    next_time = F.lead("time").over(Window.partitionBy(*LINE, "day").orderBy("time"))
    day_start = F.col("day") * _MICROS_PER_DAY
    span_end = F.least(
        next_time, F.col("time") + ttl_micros, day_start + _MICROS_PER_DAY
    )
    daily_totals = (
        readings.withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .withColumn("span", span_end - F.greatest("time", day_start))
        .filter("span > 0")
        .groupBy(*LINE, "day")
        .agg(
            F.expr("sum(span) AS covered"),
            F.expr("sum(if(is_disrupted, span, 0)) AS disrupted"),
        )
    )
    window_7d = Window.partitionBy(*LINE).orderBy("day").rangeBetween(-6, 0)
    uptime = F.expr("covered - disrupted")
    return daily_totals.select(
        *LINE,
        F.expr("date_from_unix_date(day) AS utc_date"),
        F.expr(f"covered / {MICROS_PER_SECOND} AS covered_seconds"),
        F.expr(f"disrupted / {MICROS_PER_SECOND} AS disrupted_seconds"),
        (uptime / F.col("covered")).alias("reliability"),
        (F.sum(uptime).over(window_7d) / F.sum("covered").over(window_7d)).alias(
            "reliability_7d"
        ),
    )


def rank_most_disrupted_lines(line_hours: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` most disrupted lines per city and UTC week, with their prior-week rank.

    No single task ranks all of a city's lines: each emits only its local top N. Prior-week ranks
    are computed by counting the lines that sorted at or ahead of each selected line.
    """
    week = week_start(utc_date("hour_utc")).alias("week_start")
    weekly = (
        line_hours.groupBy(*LINE, week)
        .agg(*disruption_count_aggs())
        .filter("disrupted_hours > 0")
    )
    weekly = materialize(weekly, "line-weeks")
    partition_keys = ["city_id", "week_start"]
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("disrupted_hours"), "line_id"
    )
    ranked = weekly.withColumn("place", F.row_number().over(rank_window))
    top_lines = ranked.filter(F.col("place") <= top_n).withColumn(
        "league", F.struct(*partition_keys)
    )

    previous_week = weekly.select(
        F.struct("city_id", F.date_add("week_start", 7).alias("week_start")).alias(
            "league"
        ),
        "line_id",
        F.struct(-F.col("disrupted_hours"), "line_id").alias("standing"),
    )
    top_sort_keys = top_lines.select("league", "line_id").join(
        previous_week, ["league", "line_id"]
    )
    all_sort_keys = previous_week.selectExpr("league", "standing AS rival")
    previous_ranks = (
        salted_join(all_sort_keys, top_sort_keys, "league", "rival")
        .groupBy("league", "line_id")
        .agg(F.expr("int(count_if(rival <= standing)) AS previous_place"))
    )
    return top_lines.join(previous_ranks, ["league", "line_id"], "left").select(
        *partition_keys,
        "place",
        "line_id",
        "line_hours",
        "disrupted_hours",
        "previous_place",
    )


def find_service_spans(line_hours: DataFrame, min_absent_hours: int = 48) -> DataFrame:
    """Return each line's first and last hour, hour count, and `opened` and `retired` flags.

    A line is `opened` if its city reported statuses at least `min_absent_hours` before its first
    hour, and `retired` if it did so at least that long after its last. Full-history totals are
    misleading for these lines.
    """
    line_bounds = line_hours.groupBy(*LINE).agg(
        F.expr("min(hour_utc) AS first_hour"),
        F.expr("max(hour_utc) AS last_hour"),
        F.expr("count(*) AS listed_hours"),
    )
    spans = materialize(line_bounds, "line-spans")
    city_cutoffs = spans.groupBy("city_id").agg(
        add_hours(F.min("first_hour"), min_absent_hours).alias("opened_from"),
        add_hours(F.max("last_hour"), -min_absent_hours).alias("retired_until"),
    )
    return salted_join(spans, city_cutoffs, "city_id", "line_id").selectExpr(
        *line_bounds.columns,
        "first_hour >= opened_from AS opened",
        "last_hour <= retired_until AS retired",
    )


def line_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's name and mode history, with a validity range per version."""
    return build_line_dimension(
        Dataset(spark, data_dir).status_rows(["line_name", "mode_name"])
    )


def line_daily_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-weighted share of good service per line and day."""
    return compute_daily_reliability(Dataset(spark, data_dir).status_rows([]))


def line_service_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's time range in the feed and whether it was opened or retired."""
    return find_service_spans(Dataset(spark, data_dir).line_hours())


def worst_lines_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's three most disrupted lines per week."""
    return rank_most_disrupted_lines(Dataset(spark, data_dir).line_hours())


def _filter_name_changes(readings: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Keep each partition's first reading and those whose `names` differ from the previous one."""
    previous_names = F.lag("names").over(
        Window.partitionBy(*partition_keys).orderBy("ingested_at")
    )
    with_previous = readings.withColumn("previous", previous_names)
    return with_previous.filter("names IS DISTINCT FROM previous").drop("previous")
