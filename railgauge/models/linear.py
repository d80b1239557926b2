"""Linear models with features defined as SQL expressions.

Models are fitted with MLlib, but only the coefficients are kept. Predictions are plain column
expressions, so scoring uses Spark codegen and needs no feature vectors or model object in tasks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.operators.status import CITY_HOUR_KEY, disruption_rate
from railgauge.storage.folder import Folder

_MODEL_FILE = "coefficients.json"
# MLlib caches a task's feature values, eight bytes each, and rereads them on every iteration.
VALUES_PER_TASK = 8_000_000


@dataclass(frozen=True)
class LinearModel:
    """A linear model: `intercept` plus the weighted sum of the centred features.

    Null features are imputed with their centre, so predictions are never null.
    """

    features: dict[str, str]
    centres: dict[str, float]
    weights: dict[str, float]
    intercept: float

    def effect(self, feature_names: Iterable[str]) -> Column:
        """Return the given features' contribution to the prediction, excluding the intercept."""
        terms = (
            f"{self.weights[name]!r}D * {_centred_feature_sql(self.features[name], self.centres[name])}"
            for name in feature_names
        )
        return F.expr(" + ".join(terms))

    def prediction(self) -> Column:
        return self.effect(self.features) + self.intercept

    def probability(self) -> Column:
        """Convert the prediction from log odds to a probability."""
        return 1 / (1 + F.exp(-self.prediction()))

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))


def fit_classifier(
    train: DataFrame, features: Mapping[str, str], penalty: float
) -> LinearModel:
    """Fit an L2-regularised logistic regression of the boolean `label`.

    With fewer than two classes, return a constant model at the Laplace-smoothed positive rate.
    """

    def smoothed_log_odds(label: float, row_count: int) -> float:
        return math.log((label * row_count + 1) / ((1 - label) * row_count + 1))

    return _fit_centred(
        train,
        features,
        LogisticRegression(regParam=penalty, tol=1e-4),
        smoothed_log_odds,
    )


def fit_regression(
    train: DataFrame, features: Mapping[str, str], penalty: float
) -> LinearModel:
    """Fit a ridge regression of `label`. Predict the label if it is constant, or 0 with no rows."""
    return _fit_centred(
        train, features, LinearRegression(regParam=penalty), lambda label, _: label
    )


def fit_logistic_regression(counts: DataFrame, terms: Iterable[str]) -> LinearModel:
    """Fit a maximum-likelihood logistic regression of disruption on the `terms` columns.

    `counts` holds `line_hours` and `disrupted_hours` for groups with identical term values. Fitting
    these weighted rates has the same optimum as fitting each line-hour, with far fewer rows.
    """
    features = {term: term for term in terms}
    estimator = GeneralizedLinearRegression(family="binomial", weightCol="line_hours")
    rates = counts.withColumn("label", disruption_rate())
    return _fit(rates, features, dict.fromkeys(features, 0.0), estimator)


def _fit_centred(
    train: DataFrame,
    features: Mapping[str, str],
    estimator: Estimator,
    fallback_intercept: Callable[[float, int], float],
) -> LinearModel:
    """Centre the features on their training means and fit, unless the label is constant or absent.

    In that case, weights are zero and the intercept is `fallback_intercept(label, row_count)`.
    """
    examples = train.withColumn("label", F.expr("double(label)"))
    row_count, min_label, max_label, *means = examples.selectExpr(
        "count(*)",
        "min(label)",
        "max(label)",
        *(f"avg(double({x}))" for x in features.values()),
    ).first()
    centres = {name: mean or 0.0 for name, mean in zip(features, means, strict=True)}
    if min_label == max_label:
        zero_weights = dict.fromkeys(features, 0.0)
        return LinearModel(
            dict(features),
            centres,
            zero_weights,
            fallback_intercept(min_label or 0.0, row_count),
        )
    with _repartition_for_training(
        examples, row_count * len(features)
    ) as repartitioned:
        return _fit(repartitioned, dict(features), centres, estimator)


@contextmanager
def _repartition_for_training(examples: DataFrame, values: int) -> Iterator[DataFrame]:
    """Size a large training set's partitions by feature value count, not compressed file size.

    Rows with the same city and hour share weather values, so that key is the cheapest to shuffle
    on. The result is cached because MLlib plans its input several times, repeating the shuffle.
    """
    num_partitions = math.ceil(values / VALUES_PER_TASK)
    if num_partitions <= examples.sparkSession.sparkContext.defaultParallelism:
        yield examples
        return
    key_cols = (
        CITY_HOUR_KEY
        if set(CITY_HOUR_KEY) <= set(examples.columns)
        else examples.columns
    )
    repartitioned = examples.repartition(num_partitions, *key_cols).persist()
    try:
        yield repartitioned
    finally:
        repartitioned.unpersist()


def _fit(
    examples: DataFrame,
    features: dict[str, str],
    centres: dict[str, float],
    estimator: Estimator,
) -> LinearModel:
    inputs = {
        f"x_{name}": F.expr(_centred_feature_sql(sql, centres[name]))
        for name, sql in features.items()
    }
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    model = estimator.fit(assembler.transform(examples.withColumns(inputs)))
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return LinearModel(features, centres, weights, model.intercept)


def _centred_feature_sql(sql: str, centre: float) -> str:
    return f"coalesce(double({sql}) - {centre!r}D, 0D)"
