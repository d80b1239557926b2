"""Predict next-hour disruption for each line from its recent status and the weather forecast."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF
from railgauge.functions.times import to_epoch_hour
from railgauge.models.evaluation import (
    compute_classification_metrics,
    log_loss,
    report_metrics,
)
from railgauge.models.features import (
    WEATHER_FACTORS,
    disruption_feature_table,
    get_feature_expressions,
)
from railgauge.models.linear import fit_classifier
from railgauge.operators.status import LINE_HOUR_KEY
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.session import map_concurrently
from railgauge.storage.scratch import scratch_path

FEATURES = {
    **get_feature_expressions(WEATHER_FACTORS),
    "was_disrupted": "persistence",
    "disrupted_severity": "if(persistence, previous_severity, NULL)",
    "was_unseen": "previous_severity IS NULL",
    "recent_rate": "line_rate_24h",
    "recent_rate_if_unseen": "if(previous_severity IS NULL, line_rate_24h, NULL)",
    "city_rate": "city_rate_1h",
}
REG_PARAM_GRID = (0.001, 0.03)
# The most recent fraction of the training rows, held out to tune the L2 penalty.
VALIDATION_FRACTION = 0.2


def tune_reg_param(
    train: DataFrame, penalties: Sequence[float] = REG_PARAM_GRID
) -> float:
    """Return the penalty with the lowest log loss on a time-based validation split."""
    hour = to_epoch_hour("hour_utc")
    (cutoff,) = train.agg(F.percentile_approx(hour, 1 - VALIDATION_FRACTION)).first()
    if cutoff is None:
        return penalties[0]

    def validation_loss(penalty: float) -> float:
        model = fit_classifier(train.filter(hour < cutoff), FEATURES, penalty)
        predictions = train.filter(hour >= cutoff).withColumn(
            "probability", model.probability()
        )
        return log_loss(predictions)

    losses = map_concurrently(train.sparkSession, validation_loss, penalties)
    return penalties[losses.index(min(losses))]


def train_next_hour_model(
    features: DataFrame, model_path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit on the `train` rows of the feature table, save the model, and score the `test` rows.

    Metrics are also reported for the `persistence` baseline, which predicts no change in status.
    """
    examples = features.withColumn(
        "persistence", rules.is_disrupted(F.col("previous_severity"))
    )
    train = examples.filter("split = 'train'")
    test = examples.filter("split = 'test'")
    penalty = tune_reg_param(train)
    model = fit_classifier(train, FEATURES, penalty)
    model.save(features.sparkSession, model_path)
    probability = model.probability().alias("probability")
    predictions = test.select(*LINE_HOUR_KEY, "label", "persistence", probability)
    model_metrics, baseline_metrics = map_concurrently(
        features.sparkSession,
        lambda score_col: compute_classification_metrics(predictions, score_col),
        ["probability", "persistence"],
    )
    metrics = {
        "penalty": penalty,
        "model": model_metrics,
        "persistence": baseline_metrics,
    }
    report_metrics(features.sparkSession, model_path, metrics)
    return predictions


def disruption_next_hour_model(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Train the next-hour model and return its probability and the baseline per test line-hour."""
    features = disruption_feature_table(spark, data_dir, as_of)
    return train_next_hour_model(features, scratch_path(spark, "next-hour-model"))
