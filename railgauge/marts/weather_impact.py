"""Marts that measure the impact of weather on line disruptions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.functions.times import add_hours, hour_from_number, to_epoch_hour
from railgauge.operators.ranks import with_cumulative_weight
from railgauge.operators.series import run_bounds_aggs, with_run_id
from railgauge.operators.status import (
    CITY_HOUR_KEY,
    LINE,
    aggregate_city_hours,
    disruption_count_aggs,
    disruption_rate,
    disruption_sum_aggs,
)
from railgauge.sources.schemas import CONTINUOUS_MEASURES


def compute_rates_by_conditions(status_weather: DataFrame) -> DataFrame:
    """Compute disruption rates by line, peak and heavy rain, and ratios to the line's mean rate."""
    grouped = status_weather.filter("has_weather").groupBy(
        *LINE, "is_peak_hour", "is_heavy_rain"
    )
    by_line = Window.partitionBy(*LINE)
    overall_rate = F.sum("disrupted_hours").over(by_line) / F.sum("line_hours").over(
        by_line
    )
    return grouped.agg(*disruption_count_aggs()).withColumns(
        {
            "disruption_rate": disruption_rate(),
            "relative_rate": F.try_divide(disruption_rate(), overall_rate),
        }
    )


def compute_excess_rain_disruption(status_weather: DataFrame) -> DataFrame:
    """Compare each city's disrupted hours in heavy rain with the number expected without it.

    The comparison is stratified by line and peak flag to control for confounding by unreliable
    lines and peak hours. `risk_ratio` is the Mantel-Haenszel estimate.
    """
    strata = status_weather.groupBy(*LINE, "is_peak_hour").agg(
        F.expr("count_if(is_heavy_rain) AS wet"),
        F.expr("count_if(is_heavy_rain AND is_disrupted) AS wet_disrupted"),
        F.expr("count_if(NOT is_heavy_rain) AS dry"),
        F.expr("count_if(NOT is_heavy_rain AND is_disrupted) AS dry_disrupted"),
    )
    expected_sql = "sum(wet * dry_disrupted / dry)"
    ratio_args = (
        "sum(wet_disrupted * dry / (wet + dry)), sum(dry_disrupted * wet / (wet + dry))"
    )
    by_city = strata.filter("wet > 0 AND dry > 0").groupBy("city_id")
    return by_city.agg(
        F.expr("sum(wet) AS wet_line_hours"),
        F.expr("sum(wet_disrupted) AS disrupted_hours"),
        F.expr(f"{expected_sql} AS expected_hours"),
        F.expr(f"sum(wet_disrupted) - {expected_sql} AS excess_hours"),
        F.expr(f"try_divide({ratio_args}) AS risk_ratio"),
    )


def compute_rain_spell_impact(
    line_hours: DataFrame, weather_hours: DataFrame, margin_hours: int = 3
) -> DataFrame:
    """Compute the city's disruption rate before, during and after each spell of heavy rain.

    Each spell and its margins are exploded into hours, which turns a range join into an equi-join.
    """
    rain_hours = with_run_id(weather_hours.filter("is_heavy_rain"), ["city_id"])
    spells = rain_hours.groupBy("city_id", "run_id").agg(
        *run_bounds_aggs(), F.sum("precipitation_mm").alias("precipitation_mm")
    )
    hour_range = F.sequence(
        to_epoch_hour("start_hour") - margin_hours,
        to_epoch_hour("end_hour") + (margin_hours - 1),
    )
    spell_hours = spells.withColumn("hour", F.explode(hour_range)).withColumn(
        "hour_utc", hour_from_number(F.col("hour"))
    )

    def phase_rate(alias: str, predicate: str) -> Column:
        in_phase = f"FILTER (WHERE {predicate})"
        return F.expr(
            f"sum(disrupted_hours) {in_phase} / sum(line_hours) {in_phase} AS {alias}"
        )

    return (
        spell_hours.join(aggregate_city_hours(line_hours), CITY_HOUR_KEY, "left")
        .groupBy("city_id", "start_hour", "end_hour", "precipitation_mm")
        .agg(
            phase_rate("rate_before", "hour_utc < start_hour"),
            phase_rate("rate_during", "hour_utc >= start_hour AND hour_utc < end_hour"),
            phase_rate("rate_after", "hour_utc >= end_hour"),
        )
    )


def compute_lag_correlations(
    line_hours: DataFrame, weather_hours: DataFrame, max_lag_hours: int = 6
) -> DataFrame:
    """Compute Pearson's r between disruption rate and lagged weather per city, measure and lag."""
    lagged = (
        aggregate_city_hours(line_hours)
        .withColumn("lag_hours", F.expr(f"explode(sequence(0, {max_lag_hours}))"))
        .withColumns(
            {
                "share": disruption_rate(),
                "hour_utc": add_hours("hour_utc", -F.col("lag_hours")),
            }
        )
    )
    pairs = lagged.join(
        weather_hours.select(*CITY_HOUR_KEY, *CONTINUOUS_MEASURES), CITY_HOUR_KEY
    )

    def moments_struct(measure: str) -> Column:
        # Rounding error can give a constant column non-zero variance, so compare min and max.
        paired_rate_sql = f"if({measure} IS NULL, NULL, share)"
        return F.expr(f"""
            struct(
                count({measure}) AS pairs,
                min({measure}) < max({measure})
                    AND min({paired_rate_sql}) < max({paired_rate_sql}) AS both_vary,
                regr_sxy(share, {measure}) AS joint,
                sqrt(regr_sxx(share, {measure}) * regr_syy(share, {measure})) AS spread
            ) AS {measure}
        """)

    return (
        pairs.groupBy("city_id", "lag_hours")
        .agg(*map(moments_struct, CONTINUOUS_MEASURES))
        .unpivot(["city_id", "lag_hours"], None, "measure", "moments")
        .filter("moments.pairs > 0")
        .selectExpr(
            "city_id",
            "measure",
            "lag_hours",
            "moments.pairs",
            "if(moments.both_vary, try_divide(moments.joint, moments.spread), NULL) AS correlation",
        )
    )


def compute_rates_by_band(
    line_hours: DataFrame, weather_hours: DataFrame, bands: int = 10
) -> DataFrame:
    """Bin each weather measure into `bands` quantile bands and compute their disruption rates.

    The bands are exact: distinct values are ranked, weighted by their line-hours. Ties stay in
    the same band, so a very frequent value causes the following band numbers to be skipped.
    """
    count_cols = ["line_hours", "disrupted_hours"]
    value_counts = (
        aggregate_city_hours(line_hours)
        .join(weather_hours, CITY_HOUR_KEY)
        .unpivot(count_cols, list(CONTINUOUS_MEASURES), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("measure", "value")
        .agg(*disruption_sum_aggs())
    )
    return (
        with_cumulative_weight(value_counts, "measure", "value", "line_hours")
        .groupBy(
            "measure",
            F.expr(f"int(1 + ({bands} * weight_below) DIV total_weight) AS band"),
        )
        .agg(
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            *disruption_sum_aggs(),
        )
        .withColumn("disruption_rate", disruption_rate())
    )


def disruption_rate_by_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return each line's peak and off-peak disruption rates, with and without heavy rain."""
    return compute_rates_by_conditions(
        Dataset(spark, data_dir, as_of=as_of).status_weather()
    )


def rain_attributable_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the disrupted line-hours attributable to heavy rain in each city."""
    return compute_excess_rain_disruption(Dataset(spark, data_dir).status_weather())


def heavy_rain_spell_impact(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return the city's disruption rate before, during and after each spell of heavy rain."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    return compute_rain_spell_impact(dataset.line_hours(), dataset.weather_hours())


def weather_lag_correlation(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Correlate each city's disruption rate with the weather at lags of zero to six hours."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    return compute_lag_correlations(dataset.line_hours(), dataset.weather_hours())


def disruption_by_weather_band(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return the disruption rate by decile of each weather measure."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    return compute_rates_by_band(dataset.line_hours(), dataset.weather_hours())
