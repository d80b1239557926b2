"""Unpenalised logistic regressions: weather odds ratios and an expanding-window backtest.

All lines in a city share the same hourly weather, so both use counts aggregated by city and hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.functions.times import to_epoch_hour
from railgauge.models.linear import fit_logistic_regression
from railgauge.operators.status import (
    CITY_HOUR_KEY,
    aggregate_city_hours,
    disruption_sum_aggs,
)
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.session import map_concurrently, create_small_df
from railgauge.sources.schemas import MAIN_MEASURES
from railgauge.storage.scratch import materialize

ODDS_TERMS = (*MAIN_MEASURES, "visibility_km", "is_peak_hour")

_ODDS_SCHEMA = "term string, coefficient double, training_rows bigint"
_BACKTEST_SCHEMA = """
    fold int, train_rows bigint, test_rows bigint, brier double, baseline_brier double
"""


def compute_weather_odds_ratios(
    line_hours: DataFrame, weather_hours: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the disruption odds ratio for a one-unit increase in each term."""
    joined = aggregate_city_hours(line_hours).join(weather_hours, CITY_HOUR_KEY)
    features = joined.withColumns(
        {
            "visibility_km": F.expr("visibility_m / 1000"),
            "is_peak_hour": rules.calendar(rules.local_time("hour_utc"))[
                "is_peak_hour"
            ],
        }
    )
    complete_cases = features.select(
        *ODDS_TERMS, "line_hours", "disrupted_hours"
    ).dropna()
    counts = materialize(complete_cases, "odds")
    training_rows = counts.agg(F.sum("line_hours")).first()[0] or 0
    coefficients = dict.fromkeys(("intercept", *ODDS_TERMS))
    if training_rows:
        model = fit_logistic_regression(counts, ODDS_TERMS)
        coefficients = {"intercept": model.intercept, **model.weights}
    rows = [
        (term, coefficient, training_rows) for term, coefficient in coefficients.items()
    ]
    return create_small_df(counts.sparkSession, rows, _ODDS_SCHEMA).selectExpr(
        "term", "coefficient", "exp(coefficient) AS odds_ratio", "training_rows"
    )


def backtest(
    line_hours: DataFrame, weather_hours: DataFrame, num_blocks: int = 5
) -> DataFrame:
    """Split history into equal-length time blocks and predict each from all preceding blocks.

    Each fold's Brier score is reported alongside a baseline that always predicts the training rate.
    """
    spark = line_hours.sparkSession
    joined = aggregate_city_hours(line_hours).join(weather_hours, CITY_HOUR_KEY)
    columns = [to_epoch_hour("hour_utc").alias("hour"), "line_hours", "disrupted_hours"]
    city_hours = materialize(
        joined.select(*columns, *MAIN_MEASURES).dropna(), "backtest"
    )
    min_hour, max_hour = city_hours.agg(F.min("hour"), F.max("hour")).first()
    if min_hour is None:
        return create_small_df(spark, [], _BACKTEST_SCHEMA)
    counts = city_hours.selectExpr(
        "*",
        f"({num_blocks} * (hour - {min_hour})) DIV {max_hour - min_hour + 1} AS block",
    )
    block_totals = counts.groupBy("block").agg(*disruption_sum_aggs()).collect()

    def run_fold(fold: int) -> tuple[int, int, int, float, float]:
        train_rows = sum(row.line_hours for row in block_totals if row.block < fold)
        base_rate = (
            sum(row.disrupted_hours for row in block_totals if row.block < fold)
            / train_rows
        )
        model = fit_logistic_regression(counts.filter(f"block < {fold}"), MAIN_MEASURES)
        metrics = counts.filter(f"block = {fold}").agg(
            F.sum("line_hours"),
            _brier_score(model.probability()),
            _brier_score(F.lit(base_rate)),
        )
        return (fold, train_rows, *metrics.first())

    folds = sorted(row.block for row in block_totals if row.block > 0)
    return create_small_df(
        spark, map_concurrently(spark, run_fold, folds), _BACKTEST_SCHEMA
    )


def disruption_weather_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disruption odds ratios for the observed weather measures and peak hours."""
    dataset = Dataset(spark, data_dir)
    return compute_weather_odds_ratios(dataset.line_hours(), dataset.archive_hours())


def disruption_model_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Run an expanding-window backtest of the weather model against a constant-rate baseline."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    return backtest(dataset.line_hours(), dataset.weather_hours())


def _brier_score(probability: Column) -> Column:
    disrupted = F.col("disrupted_hours")
    normal = F.expr("line_hours - disrupted_hours")
    squared_errors = disrupted * (1 - probability) ** 2 + normal * probability**2
    return F.sum(squared_errors) / F.sum("line_hours")
