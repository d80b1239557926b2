"""Detect drift in the weather distribution relative to the training period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_CUTOFF, Dataset
from railgauge.functions.times import instant_literal, utc_date, week_start
from railgauge.operators.rows import unpivot_column_groups

# Inclusive upper bounds of the first four of each measure's five bands, in the measure's units.
BAND_EDGES = {
    "temperature_c": (0, 5, 10, 15),
    "precipitation_mm": (0, 1, 5, 10),
    "wind_speed_kmh": (10, 20, 30, 50),
    "visibility_m": (1_000, 5_000, 10_000, 20_000),
    "cloud_cover_pct": (20, 40, 60, 80),
}
BANDS = 5
# Conventional population stability index (PSI) threshold for significant drift.
DRIFT_THRESHOLD = 0.25


def compute_weekly_drift(weather_hours: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute the PSI per measure and week from `cutoff` on, using earlier hours as the baseline.

    Each band's count is smoothed by adding 0.5, so the index stays finite for empty bands. The
    index is null if the measure has no values before the cutoff.
    """
    week = F.when(
        F.col("hour_utc") >= instant_literal(cutoff), week_start(utc_date("hour_utc"))
    )
    band_cols = {measure: {"band": _band_index(measure)} for measure in BAND_EDGES}
    banded = unpivot_column_groups(
        weather_hours.withColumn("week_start", week),
        ["week_start"],
        "measure",
        band_cols,
    )
    shares_sql = ", ".join(
        f"(count_if(band = {band}) + 0.5D) / (count(*) + {BANDS} * 0.5D)"
        for band in range(BANDS)
    )
    distributions = (
        banded.filter("band IS NOT NULL")
        .groupBy("measure", "week_start")
        .agg(F.count("*").alias("hours"), F.expr(f"array({shares_sql}) AS shares"))
    )
    baseline_shares = F.expr("max(if(week_start IS NULL, shares, NULL))")
    psi_terms = (
        "zip_with(shares, training, (now, before) -> (now - before) * ln(now / before))"
    )
    return (
        distributions.withColumn(
            "training", baseline_shares.over(Window.partitionBy("measure"))
        )
        .filter("week_start IS NOT NULL")
        .selectExpr(
            "measure",
            "week_start",
            "hours",
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS stability_index",
            f"stability_index > {DRIFT_THRESHOLD} AS has_drifted",
        )
    )


def weather_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly weather drift from the training period, to help decide when to retrain."""
    return compute_weekly_drift(
        Dataset(spark, data_dir).weather_hours(), HISTORY_CUTOFF
    )


def _band_index(measure: str) -> Column:
    return sum((F.col(measure) > edge).cast("int") for edge in BAND_EDGES[measure])
