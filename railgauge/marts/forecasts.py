"""Forecast accuracy against the weather archive, and revisions between forecast versions.

Forecasts are keyed by both city and hour to limit skew. Each snapshot covers many hours, so the
rows of a heavily polled city are distributed across one key per hour.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.functions.times import add_hours, to_epoch_hour
from railgauge.operators.envelopes import drop_invalid_timestamps
from railgauge.operators.rows import get_latest_per_key, unpivot_column_groups
from railgauge.operators.status import CITY_HOUR_KEY
from railgauge.operators.weather import FORECAST_ORDER
from railgauge.sources.schemas import MAIN_MEASURES


def compute_errors_by_lead(
    forecasts: DataFrame, archive: DataFrame, measures: Sequence[str] = MAIN_MEASURES
) -> DataFrame:
    """Compute forecast bias, MAE and RMSE per measure and lead time in hours."""
    lead_hours = (to_epoch_hour("hour_utc") - to_epoch_hour("ingested_at")).cast("int")
    actuals = archive.select(*CITY_HOUR_KEY, F.struct(*measures).alias("truth"))
    errors = (
        forecasts.withColumn("lead_hours", lead_hours)
        .filter("lead_hours >= 0")
        .join(actuals, CITY_HOUR_KEY)
        .selectExpr(
            "lead_hours", *(f"{name} - truth.{name} AS {name}" for name in measures)
        )
    )
    metric_aggs = [F.expr(f"""
            struct(
                count({error_col}) AS pairs,
                avg({error_col}) AS bias,
                avg(abs({error_col})) AS mae,
                sqrt(avg({error_col} * {error_col})) AS rmse
            ) AS {error_col}
        """) for error_col in measures]
    metrics_by_lead = errors.groupBy("lead_hours").agg(*metric_aggs)
    return (
        metrics_by_lead.unpivot("lead_hours", None, "measure", "scores")
        .select("measure", "lead_hours", "scores.*")
        .filter("pairs > 0")
    )


def score_heavy_rain_forecasts(
    forecasts: DataFrame, archive: DataFrame, leads: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Compute the heavy rain confusion matrix and threat score per city and lead time.

    Each lead time is scored on the latest forecast made at least that far ahead. Forecasts are
    bucketed by the longest lead time they satisfy, so only one ranking is needed: each lead time
    uses the latest forecast from its smallest eligible bucket.
    """
    lead_buckets = (
        F.when(F.col("ingested_at") <= add_hours("hour_utc", -lead), lead)
        for lead in sorted(leads, reverse=True)
    )
    eligible = forecasts.withColumn("age", F.coalesce(*lead_buckets)).filter(
        "age IS NOT NULL AND precipitation_mm IS NOT NULL"
    )
    flag_aggs = (
        f"min_by(is_heavy_rain, age) FILTER (WHERE age >= {n}) AS lead_{n}"
        for n in leads
    )
    latest_per_bucket = get_latest_per_key(
        eligible, [*CITY_HOUR_KEY, "age"], FORECAST_ORDER
    )
    predictions = latest_per_bucket.groupBy(*CITY_HOUR_KEY).agg(*map(F.expr, flag_aggs))
    actuals = archive.filter("precipitation_mm IS NOT NULL").selectExpr(
        *CITY_HOUR_KEY, "is_heavy_rain AS happened"
    )
    cols_by_lead = {lead: {"foreseen": F.col(f"lead_{lead}")} for lead in leads}
    comparisons = unpivot_column_groups(
        actuals.join(predictions, CITY_HOUR_KEY, "left"),
        ["city_id", "happened"],
        "lead_hours",
        cols_by_lead,
    )
    confusion_matrix = comparisons.groupBy("city_id", "lead_hours").agg(
        F.expr("count_if(happened AND foreseen) AS hits"),
        F.expr("count_if(happened AND NOT foreseen) AS misses"),
        F.expr("count_if(NOT happened AND foreseen) AS false_alarms"),
        F.expr("count_if(NOT happened AND NOT foreseen) AS correct_negatives"),
        F.expr("count_if(foreseen IS NULL) AS unforecast"),
    )
    return confusion_matrix.withColumn(
        "threat_score", F.expr("try_divide(hits, hits + misses + false_alarms)")
    )


def trace_revisions(forecasts: DataFrame) -> DataFrame:
    """Summarize precipitation revisions between consecutive snapshots per city and hour.

    Both windows and the final aggregation share one shuffle and one sort.
    """
    snapshot_window = Window.partitionBy(*CITY_HOUR_KEY).orderBy(*FORECAST_ORDER)
    versions = (
        drop_invalid_timestamps(forecasts)
        .filter("precipitation_mm IS NOT NULL")
        .withColumn("next_snapshot_id", F.lead("snapshot_id").over(snapshot_window))
        .filter("next_snapshot_id IS DISTINCT FROM snapshot_id")
    )
    with_previous = versions.withColumns(
        {
            "previous_mm": F.lag("precipitation_mm").over(snapshot_window),
            "was_heavy_rain": F.lag("is_heavy_rain").over(snapshot_window),
        }
    )
    return with_previous.groupBy(*CITY_HOUR_KEY).agg(
        F.expr("count(*) AS versions"),
        F.expr("max(precipitation_mm) FILTER (WHERE previous_mm IS NULL) AS first_mm"),
        F.expr(
            "max(precipitation_mm) FILTER (WHERE next_snapshot_id IS NULL) AS last_mm"
        ),
        F.expr("count_if(precipitation_mm != previous_mm) AS revisions"),
        F.expr("max(abs(precipitation_mm - previous_mm)) AS largest_step_mm"),
        F.expr("count_if(is_heavy_rain != was_heavy_rain) AS heavy_rain_flips"),
    )


def forecast_error_by_lead(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return forecast error metrics against the archive, by lead time."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    return compute_errors_by_lead(
        dataset.distinct_weather_rows(), dataset.archive_hours()
    )


def heavy_rain_forecast_skill(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return each city's heavy rain forecast skill at lead times of 1, 6 and 24 hours."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    return score_heavy_rain_forecasts(dataset.weather_rows(), dataset.archive_hours())


def forecast_revisions(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return the count and magnitude of precipitation forecast revisions per city-hour."""
    return trace_revisions(
        Dataset(spark, data_dir, as_of=as_of).distinct_weather_rows()
    )
