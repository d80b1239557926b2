"""Train, score and explain a model of line disruption risk given weather and time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, HISTORY_CUTOFF, Dataset
from railgauge.functions.times import (
    SECONDS_PER_HOUR,
    add_hours,
    instant_literal,
    seconds_between,
)
from railgauge.models.evaluation import (
    compute_calibration_curve,
    compute_classification_metrics,
    report_metrics,
)
from railgauge.models.features import WEATHER_FACTORS, get_feature_expressions
from railgauge.models.linear import LinearModel, fit_classifier
from railgauge.operators.lookups import salted_join
from railgauge.operators.status import LINE, LINE_HOUR_KEY, disruption_count_aggs
from railgauge.operators.weather import get_latest_weather
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.storage.scratch import materialize, scratch_path

RISK_FACTORS = {
    **WEATHER_FACTORS,
    "rain": {**WEATHER_FACTORS["rain"], "heavy_rain": "is_heavy_rain"},
    "line": {"line_record": "line_log_odds"},
}
REG_PARAM = 0.01
# Prior weight in hours. Smooths lines with little history towards the global disruption rate.
PRIOR_HOURS = 100


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression with a target encoding of the line as one of its features.

    The encodings are joined from a table instead of fitting one weight per line, so model size
    is independent of the number of lines. Unseen lines are treated as average.
    """

    classifier: LinearModel
    line_records: DataFrame

    @classmethod
    def fit(cls, status_weather: DataFrame, path: str) -> RiskModel:
        """Fit on materialized line-hours with weather and save to `path`, which must not exist."""
        spark = status_weather.sparkSession
        features = get_feature_expressions(RISK_FACTORS)
        _compute_line_encodings(status_weather).write.parquet(f"{path}/lines")
        encodings = _read_line_encodings(spark, path)
        joined = status_weather.join(encodings, LINE).withColumnRenamed(
            "is_disrupted", "label"
        )
        train = joined.drop(*LINE_HOUR_KEY, "mode_name", "severity").persist()
        try:
            classifier = fit_classifier(train, features, REG_PARAM)
        finally:
            train.unpersist()
        classifier.save(spark, path)
        return cls(classifier, encodings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        return cls(LinearModel.load(spark, path), _read_line_encodings(spark, path))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` to line-hours with weather and calendar columns, which may be null."""
        encoded = df.join(self.line_records, LINE, "left")
        return encoded.withColumn("probability", self.classifier.probability())

    def explain(self, df: DataFrame) -> DataFrame:
        """Decompose each line-hour's log odds into a baseline and one effect per factor.

        The baseline is the log odds of an average training row. The model is linear in log odds,
        so the effects are its Shapley values and, with the baseline, sum exactly to the prediction.
        """
        base = F.lit(self.classifier.intercept).alias("base_log_odds")
        effects = [
            self.classifier.effect(features).alias(f"{factor}_effect")
            for factor, features in RISK_FACTORS.items()
        ]
        explained = self.score(df).select(*LINE_HOUR_KEY, "probability", base, *effects)
        structs = ", ".join(
            f"struct({f}_effect AS effect, '{f}' AS factor)" for f in WEATHER_FACTORS
        )
        return explained.selectExpr(
            "*",
            f"if(greatest({structs}).effect > 0, greatest({structs}).factor, NULL) AS raised_most_by",
            f"if(least({structs}).effect < 0, least({structs}).factor, NULL) AS lowered_most_by",
        )


def train_risk_model(
    status_weather: DataFrame, cutoff: datetime, model_path: str
) -> tuple[RiskModel, DataFrame]:
    """Train on hours before `cutoff`, evaluate on the rest, and save the model and its metrics."""
    df = materialize(status_weather, "status-weather")
    is_training = F.col("hour_utc") < instant_literal(cutoff)
    model = RiskModel.fit(df.filter(is_training), model_path)
    test = df.filter(~is_training).withColumnRenamed("is_disrupted", "label")
    report_metrics(
        df.sparkSession, model_path, compute_classification_metrics(model.score(test))
    )
    return model, test


def score_forecast(
    statuses: DataFrame,
    weather: DataFrame,
    model_path: str,
    scores_path: str,
    scoring_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return each active line's risk for the forecast hours from `scoring_time` on.

    Only silver rows ingested before `scoring_time` are used. A line is active if it had a status
    in the preceding 24 hours. Each scoring time has its own partition, which a rerun overwrites.
    """
    spark = statuses.sparkSession
    now = instant_literal(scoring_time)
    is_available = F.col("ingested_at") < now
    active = statuses.filter(
        is_available & (F.col("ingested_at") >= add_hours(now, -24))
    )
    forecast_hours = (
        get_latest_weather(weather.filter(is_available & (F.col("hour_utc") >= now)))
        .withColumns(rules.calendar(rules.local_time("hour_utc")))
        .withColumn(
            "lead_hours",
            (seconds_between(now, "hour_utc") / SECONDS_PER_HOUR).cast("int"),
        )
    )
    lines = materialize(active.select(*LINE).distinct(), "active-lines")
    line_forecasts = salted_join(lines, forecast_hours, "city_id", "line_id")
    scored = RiskModel.load(spark, model_path).score(line_forecasts)
    scores = scored.select(
        *LINE_HOUR_KEY, "lead_hours", "precipitation_mm", "probability"
    )
    path = f"{scores_path}/clock={scoring_time.astimezone(UTC):%Y%m%dT%H%M%SZ}"
    scores.write.parquet(path, mode="overwrite")
    return spark.read.schema(scores.schema).parquet(path)


def disruption_weather_model(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Train the risk model and return the label and predicted probability per test line-hour."""
    model, test = _train_on_history(Dataset(spark, data_dir, as_of=as_of))
    return model.score(test).select(*LINE_HOUR_KEY, "label", "probability")


def disruption_model_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk model and return each factor's contribution per test line-hour."""
    model, test = _train_on_history(Dataset(spark, data_dir))
    return model.explain(test)


def disruption_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk model and return its calibration curve on the test set."""
    model, test = _train_on_history(Dataset(spark, data_dir))
    return compute_calibration_curve(model.score(test))


def disruption_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    scoring_time: datetime = HISTORY_CUTOFF,
    as_of: datetime | None = HISTORY_AS_OF,
) -> DataFrame:
    """Train on data available at `scoring_time`, then score forecast hours with the saved model."""
    dataset = Dataset(spark, data_dir, as_of=as_of, known_before=scoring_time)
    model_path = scratch_path(spark, "risk-model")
    scores_path = scratch_path(spark, "risk-scores")
    RiskModel.fit(materialize(dataset.status_weather(), "status-weather"), model_path)
    statuses = dataset.status_rows([])
    weather = dataset.weather_hours()
    return score_forecast(statuses, weather, model_path, scores_path, scoring_time)


def _train_on_history(dataset: Dataset) -> tuple[RiskModel, DataFrame]:
    model_path = scratch_path(dataset.spark, "risk-model")
    return train_risk_model(dataset.status_weather(), HISTORY_CUTOFF, model_path)


def _read_line_encodings(spark: SparkSession, path: str) -> DataFrame:
    schema = "city_id bigint, line_id string, line_log_odds double"
    return spark.read.schema(schema).parquet(f"{path}/lines")


def _compute_line_encodings(line_hours: DataFrame) -> DataFrame:
    """Compute each line's log odds of disruption, smoothed towards the global rate."""
    lines = line_hours.groupBy(*LINE).agg(*disruption_count_aggs())
    prior = lines.selectExpr(
        "(sum(disrupted_hours) + 1) / (sum(line_hours) + 2)"
    ).scalar()
    rate = (F.col("disrupted_hours") + PRIOR_HOURS * prior) / (
        F.col("line_hours") + PRIOR_HOURS
    )
    return lines.select(*LINE, (-F.ln(1 / rate - 1)).alias("line_log_odds"))
