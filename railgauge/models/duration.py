"""Predict a disruption's duration in hours from the conditions in its first hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, HISTORY_CUTOFF, Dataset
from railgauge.functions.times import instant_literal
from railgauge.marts.episodes import find_episodes
from railgauge.models.evaluation import report_metrics
from railgauge.models.features import WEATHER_FACTORS, get_feature_expressions
from railgauge.models.linear import fit_regression
from railgauge.operators.status import LINE
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.schemas import WEATHER_MEASURES
from railgauge.storage.scratch import materialize, scratch_path

L2_PENALTY = 0.05


def train_duration_model(
    episodes: DataFrame,
    weather_hours: DataFrame,
    cutoff: datetime,
    model_path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit on episodes that recovered before `cutoff`, save the model, and score later episodes.

    The model is a ridge regression on the first hour's severity, weather and calendar features.
    The target is log duration because durations are long-tailed. Test error is reported alongside
    a baseline that always predicts the geometric mean of the training durations.
    """
    start_weather = weather_hours.selectExpr(
        "city_id", "hour_utc AS start_hour", *WEATHER_MEASURES
    )
    examples = materialize(
        episodes.filter("recovered")
        .join(start_weather, ["city_id", "start_hour"], "left")
        .withColumns(rules.calendar(rules.local_time("start_hour")))
        .withColumn("label", F.ln("duration_hours")),
        "episodes",
    )
    train = examples.filter(F.col("end_hour") < instant_literal(cutoff))
    test = examples.filter(F.col("start_hour") >= instant_literal(cutoff))

    # Use one threshold indicator per code, since severities are ordinal but not evenly spaced.
    severity_codes = range(1, rules.normal_severity)
    indicators = {
        f"below_{code}": f"first_severity < {code}" for code in severity_codes
    }
    model = fit_regression(
        train, {**indicators, **get_feature_expressions(WEATHER_FACTORS)}, L2_PENALTY
    )
    model.save(episodes.sparkSession, model_path)

    predictions = test.withColumn(
        "log_hours", F.greatest(model.prediction(), F.lit(0.0))
    )
    baseline = train.agg(F.avg("label")).first()[0]
    metrics = predictions.agg(
        F.count("*").alias("episodes"),
        F.expr("avg(pow(label - log_hours, 2)) AS squared_log_error"),
        F.avg((F.col("label") - F.lit(baseline)) ** 2).alias(
            "baseline_squared_log_error"
        ),
    )
    report_metrics(episodes.sparkSession, model_path, metrics.first().asDict())
    return predictions.selectExpr(
        *LINE, "start_hour", "duration_hours", "exp(log_hours) AS predicted_hours"
    )


def episode_duration_model(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Train the duration model and return each test episode's actual and predicted duration."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    model_path = scratch_path(spark, "duration-model")
    episodes = find_episodes(dataset.line_hours())
    return train_duration_model(
        episodes, dataset.weather_hours(), HISTORY_CUTOFF, model_path
    )
