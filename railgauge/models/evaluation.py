"""Compute evaluation metrics on held-out data and save them with the model."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.storage.folder import Folder

log = logging.getLogger(__name__)

METRICS_FILE = "metrics.json"

# Clip probabilities so that log loss stays finite for confidently wrong predictions.
_MIN_PROBABILITY = 1e-15


def log_loss(predictions: DataFrame) -> float | None:
    """Return the mean log loss of `probability` against the boolean `label`, or None if empty."""
    return predictions.agg(F.avg(_log_loss(F.col("probability")))).first()[0]


def compute_classification_metrics(
    predictions: DataFrame, score_col: str = "probability"
) -> dict[str, float | None]:
    """Return `rows`, exact `auc` and `log_loss` for a score in [0, 1] and the boolean `label`.

    Distinct scores are range-partitioned and concordant pairs are counted within each partition,
    so only one row per partition is collected. Tied scores count as half a pair. Undefined
    metrics, such as AUC when only one class is present, are None.
    """
    score = F.col(score_col).cast("double")
    by_score = predictions.groupBy(score.alias("score")).agg(
        F.count_if("label").alias("positives"),
        F.count_if(~F.col("label")).alias("negatives"),
        F.sum(_log_loss(score)).alias("loss"),
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("slice").orderBy("score")
    )
    part_totals = (
        by_score.repartitionByRange("score")
        .withColumn("slice", F.spark_partition_id())
        .withColumn(
            "pairs",
            F.col("positives") * (cumulative_negatives - F.col("negatives") / 2),
        )
        .groupBy("slice")
        .sum("positives", "negatives", "pairs", "loss")
    )
    positives = negatives = concordant_pairs = loss = 0
    for _, part_positives, part_negatives, part_pairs, part_loss in sorted(
        part_totals.collect()
    ):
        concordant_pairs += part_pairs + part_positives * negatives
        positives += part_positives
        negatives += part_negatives
        loss += part_loss
    row_count = positives + negatives
    return {
        "rows": row_count,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "log_loss": loss / row_count if row_count else None,
    }


def compute_calibration_curve(predictions: DataFrame, bands: int = 20) -> DataFrame:
    """Compute the mean `probability` and observed positive rate in each equal-width band."""
    band = F.expr(f"least(int(probability * {bands}), {bands - 1})")
    return predictions.groupBy((band / bands).alias("from_probability")).agg(
        F.expr("count(*) AS line_hours"),
        F.expr("avg(probability) AS mean_probability"),
        F.expr("avg(int(label)) AS disruption_rate"),
    )


def report_metrics(
    spark: SparkSession, model_path: str, metrics: Mapping[str, object]
) -> None:
    """Log a model's test metrics and write them to the model directory."""
    log.info("test figures of %s: %s", model_path, metrics)
    Folder(spark, model_path).write_text(METRICS_FILE, json.dumps(metrics, indent=2))


def _log_loss(score: Column) -> Column:
    likelihood = F.when(F.col("label"), score).otherwise(1 - score)
    return -F.ln(F.greatest(likelihood, F.lit(_MIN_PROBABILITY)))
