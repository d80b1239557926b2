"""Disruption cause classifier, trained on categorised notices and applied to status reasons."""

from __future__ import annotations

import string
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_CUTOFF, Dataset
from railgauge.functions.times import instant_literal
from railgauge.marts.reasons import filter_disruptions_with_reason
from railgauge.models.evaluation import report_metrics
from railgauge.storage.scratch import materialize, scratch_path

# Limit the vocabulary to the most frequent terms; the model has one weight per category and term.
MAX_TERMS = 50_000
PENALTY, MAX_ITERATIONS = 0.001, 25


def fit_cause_model(examples: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression of `category` on the unigrams and bigrams of `text`."""
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(examples)
    stages = [
        CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=MAX_TERMS, binary=True
        ),
        LogisticRegression(
            family="multinomial",
            regParam=PENALTY,
            maxIter=MAX_ITERATIONS,
            standardization=False,
        ),
        IndexToString(inputCol="prediction", outputCol="cause", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(_with_terms(examples, "text")))


def predict_cause(df: DataFrame, text_col: str, model_path: str) -> DataFrame:
    """Add the `cause` predicted by a saved model. The text may be empty or out of vocabulary."""
    model = PipelineModel.load(f"{model_path}/pipeline")
    return model.transform(_with_terms(df, text_col)).select(*df.columns, "cause")


def train_cause_model(
    notices: DataFrame, statuses: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Fit on notices before `cutoff`, save the model, and predict each distinct reason's cause.

    Accuracy is reported on reasons that appear only in later notices and have a single category.
    If there are no training examples, no model is saved and every cause is null.
    """
    labelled = notices.selectExpr(
        "description AS text", "category", "ingested_at"
    ).dropna()
    is_training = (F.min("ingested_at") < instant_literal(cutoff)).alias("is_training")
    examples = materialize(
        labelled.groupBy("text", "category").agg(is_training), "examples"
    )
    train = examples.filter("is_training")
    disrupted = filter_disruptions_with_reason(statuses)
    reasons = disrupted.groupBy("reason").agg(F.count("*").alias("status_rows"))
    if train.isEmpty():
        return reasons.withColumn("cause", F.lit(None).cast("string"))

    fit_cause_model(train).save(f"{model_path}/pipeline")
    predictions = materialize(predict_cause(reasons, "reason", model_path), "causes")
    held_out = (
        examples.groupBy(F.col("text").alias("reason"))
        .agg(
            F.expr(
                "if(count(*) = 1 AND NOT any(is_training), min(category), NULL) AS category"
            )
        )
        .dropna()
    )
    metrics = predictions.join(held_out, "reason").selectExpr(
        "count(*) AS held_out_reasons", "avg(int(cause = category)) AS accuracy"
    )
    report_metrics(notices.sparkSession, model_path, metrics.first().asDict())
    return predictions


def disruption_cause_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cause model and return the predicted cause of each disruption reason."""
    dataset = Dataset(spark, data_dir)
    model_path = scratch_path(spark, "cause-model")
    statuses = dataset.status_rows(["reason"])
    return train_cause_model(dataset.notices(), statuses, HISTORY_CUTOFF, model_path)


def _with_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Add unigram and bigram `terms`, plus an empty token so the vocabulary is never empty."""
    lowercased = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    tokens = F.array_append(F.regexp_extract_all(lowercased, F.lit(r"\p{L}+"), 0), "")

    def to_bigram(token: Column, index: Column) -> Column:
        return F.concat_ws(" ", token, F.get("terms", index + 1))

    tokenised = df.withColumn("terms", tokens)
    return tokenised.withColumn(
        "terms", F.concat("terms", F.transform("terms", to_bigram))
    )
