"""Per-city linear bias correction of forecast temperatures, fitted against the weather archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, HISTORY_CUTOFF, Dataset
from railgauge.functions.times import instant_literal
from railgauge.operators.status import CITY_HOUR_KEY

# Rounding error can give a constant forecast non-zero variance, so compare min and max.
_MOMENTS = """
    struct(
        count(*) AS pairs,
        min(forecast) < max(forecast) AS varies,
        avg(forecast) AS mean_forecast,
        avg(measured) AS mean_measured,
        var_pop(forecast) AS var_forecast,
        var_pop(measured) AS var_measured,
        covar_pop(forecast, measured) AS covariance,
        avg(pow(forecast - measured, 2)) AS squared_error
    ) AS moments
"""
# MSE is the variance plus the squared mean of (slope * forecast + intercept - measured).
_CORRECTED_SQUARED_ERROR = """
    slope * slope * test.var_forecast - 2 * slope * test.covariance + test.var_measured
    + pow(slope * test.mean_forecast + intercept - test.mean_measured, 2)
"""


def fit_temperature_corrections(
    forecasts: DataFrame, archive: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit a least-squares line per city on hours before `cutoff` and compute RMSE on the rest.

    The fit and the error are both derived from each split's moments, so all cities are fitted and
    evaluated in a single aggregation without collecting any city's forecast/observation pairs.
    """
    predicted = forecasts.filter("ingested_at < hour_utc").selectExpr(
        *CITY_HOUR_KEY, "temperature_c AS forecast"
    )
    pairs = predicted.join(
        archive.selectExpr(*CITY_HOUR_KEY, "temperature_c AS measured"), CITY_HOUR_KEY
    )
    is_training = (F.col("hour_utc") < instant_literal(cutoff)).alias("is_training")
    split_moments = pairs.dropna().groupBy("city_id", is_training).agg(F.expr(_MOMENTS))
    city_moments = split_moments.groupBy("city_id").agg(
        F.expr("first(moments) FILTER (WHERE is_training) AS train"),
        F.expr("first(moments) FILTER (WHERE NOT is_training) AS test"),
    )
    return city_moments.selectExpr(
        "city_id",
        "coalesce(train.pairs, 0) AS train_pairs",
        "coalesce(test.pairs, 0) AS test_pairs",
        "if(train.varies, try_divide(train.covariance, train.var_forecast), NULL) AS slope",
        "train.mean_measured - slope * train.mean_forecast AS intercept",
        "sqrt(test.squared_error) AS raw_rmse",
        f"sqrt(abs({_CORRECTED_SQUARED_ERROR})) AS corrected_rmse",
    )


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return each city's temperature correction with its raw and corrected test RMSE."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    forecasts = dataset.distinct_weather_rows()
    archive = dataset.archive_hours()
    return fit_temperature_corrections(forecasts, archive, HISTORY_CUTOFF)
