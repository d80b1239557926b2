"""Tests that validate the models against holdout data and NumPy reference implementations."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_CUTOFF, Dataset
from railgauge.marts.episodes import find_episodes
from railgauge.models import odds, risk
from railgauge.models.causes import train_cause_model
from railgauge.models.duration import train_duration_model
from railgauge.models.evaluation import (
    METRICS_FILE,
    compute_calibration_curve,
    compute_classification_metrics,
)
from railgauge.models.features import disruption_feature_table
from railgauge.models.linear import fit_classifier, fit_regression
from railgauge.models.next_hour import train_next_hour_model
from railgauge.models.regimes import cluster_weather_regimes
from railgauge.operators.status import CITY_HOUR_KEY, LINE_HOUR_KEY
from railgauge.session import create_small_df
from railgauge.sources.schemas import CONTINUOUS_MEASURES, MAIN_MEASURES
from railgauge.storage.scratch import materialize
from tests.compare import assert_same_rows, run_reference_sql, records

TRAIN_CUTOFF = HISTORY_CUTOFF.replace(tzinfo=None)


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from score ranks, counting tied pairs as 0.5."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def fit_logistic(features: pd.DataFrame, labels: pd.Series) -> np.ndarray:
    """Return the maximum likelihood logistic intercept and coefficients, using Newton's method."""
    x = np.column_stack([np.ones(len(features)), features.to_numpy(float)])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * (p * (1 - p))) @ x, x.T @ (labels.to_numpy(float) - p)
        )
    return weights


def as_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(records(df), columns=df.columns)


def read_metrics(model_path: str) -> dict:
    return json.loads(Path(model_path, METRICS_FILE).read_text())


@pytest.fixture(scope="module")
def dataset(spark, medium_data) -> Dataset:
    return Dataset(spark, medium_data)


@pytest.fixture(scope="module")
def status_weather(medium_data) -> pd.DataFrame:
    return run_reference_sql("status_weather_hourly", medium_data).to_pandas()


@pytest.fixture(scope="module")
def trained_risk(dataset, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "risk")
    return path, *risk.train_risk_model(dataset.status_weather(), HISTORY_CUTOFF, path)


def test_risk_model_holdout_auc_beats_chance(spark, trained_risk, status_weather):
    path, _, test_df = trained_risk
    scored_pdf = as_pandas(risk.RiskModel.load(spark, path).score(test_df))
    assert len(scored_pdf) == (status_weather.hour_utc >= TRAIN_CUTOFF).sum()
    assert scored_pdf.probability.between(0, 1).all()
    exact_auc = auc(scored_pdf.label, scored_pdf.probability)
    assert exact_auc >= 0.56
    assert read_metrics(path)["auc"] == pytest.approx(exact_auc, abs=1e-12)


def test_holdout_labels_do_not_leak_into_risk_model(dataset, trained_risk, tmp_path):
    _, model, test_df = trained_risk
    flipped_label = F.col("is_disrupted") != (F.col("hour_utc") >= HISTORY_CUTOFF)
    flipped_df = dataset.status_weather().withColumn("is_disrupted", flipped_label)
    retrained_model, _ = risk.train_risk_model(
        flipped_df, HISTORY_CUTOFF, str(tmp_path / "risk")
    )
    columns = [*LINE_HOUR_KEY, "probability"]
    assert_same_rows(
        retrained_model.score(test_df).select(*columns),
        model.score(test_df).select(*columns),
    )


def test_feature_effects_sum_to_predicted_log_odds(trained_risk):
    _, model, test_df = trained_risk
    explained_pdf = as_pandas(model.explain(test_df))
    effects = explained_pdf.filter(like="_effect")
    log_odds = np.log(explained_pdf.probability / (1 - explained_pdf.probability))
    np.testing.assert_allclose(
        explained_pdf.base_log_odds + effects.sum(axis=1), log_odds, atol=1e-9
    )

    weather_effects = effects.drop(columns="line_effect")
    top_feature = weather_effects.idxmax(axis=1).str.removesuffix("_effect")
    expected = top_feature.where(weather_effects.max(axis=1) > 0, "")
    assert explained_pdf.raised_most_by.fillna("").tolist() == expected.tolist()


def test_calibration_curve_reports_predicted_and_observed_rates_per_bin(spark):
    rows = [
        (True, 1.0),
        (True, 0.9),
        (False, 0.8),
        (False, 0.0),
        (False, 0.2),
        (True, 0.4),
    ]
    calibration_df = compute_calibration_curve(
        create_small_df(spark, rows, "label boolean, probability double"), bands=2
    )
    assert sorted(records(calibration_df)) == [
        (0.0, 3, pytest.approx(0.2), pytest.approx(1 / 3)),
        (0.5, 3, pytest.approx(0.9), pytest.approx(2 / 3)),
    ]


def test_classification_metrics_handle_ties_and_single_class_labels(spark):
    rows = [(True, 0.5), (False, 0.5), (False, 0.25)]
    scored_df = create_small_df(spark, rows, "label boolean, probability double")
    log_loss = -np.mean(np.log([0.5, 0.5, 0.75]))
    expected = {"rows": 3, "auc": 0.75, "log_loss": log_loss}
    assert compute_classification_metrics(scored_df) == pytest.approx(expected)
    assert compute_classification_metrics(scored_df.where("label"))["auc"] is None


def test_auc_distinguishes_near_zero_probabilities(spark, many_tasks):
    rows = [(i >= 90, i * 1e-9) for i in range(100)]
    scored_df = create_small_df(spark, rows, "label boolean, probability double")
    assert compute_classification_metrics(scored_df)["auc"] == 1


def test_fit_depends_only_on_its_training_data(spark):
    def fit_intercept(fit_fn, *rows: tuple) -> float:
        return fit_fn(
            create_small_df(spark, rows, "x double, label double"), {"x": "x"}, 0.1
        ).intercept

    assert fit_intercept(fit_regression, (1, 10), (3, 14)) == pytest.approx(12)
    assert fit_intercept(fit_regression, (1, 7), (2, 7)) == 7
    assert fit_intercept(fit_classifier, (1, 1), (2, 1)) == pytest.approx(np.log(3))
    assert fit_intercept(fit_regression) == fit_intercept(fit_classifier) == 0


def test_cause_model_classifies_holdout_reasons(dataset, tmp_path):
    path = str(tmp_path / "cause")
    predictions_pdf = as_pandas(
        train_cause_model(
            dataset.notices(), dataset.status_rows(), HISTORY_CUTOFF, path
        )
    )
    notices_pdf = run_reference_sql(
        "disruptions_to_silver", dataset.data_dir
    ).to_pandas()
    by_description = notices_pdf.dropna(subset=["category", "ingested_at"]).groupby(
        "description"
    )
    holdout_labels = by_description.category.first()[
        (by_description.ingested_at.min() >= TRAIN_CUTOFF)
        & (by_description.category.nunique() == 1)
    ]
    holdout_pdf = predictions_pdf.join(holdout_labels, on="reason", how="inner")
    accuracy = (holdout_pdf.cause == holdout_pdf.category).mean()
    assert accuracy >= 0.9 and predictions_pdf.cause.notna().all()
    expected = {"held_out_reasons": len(holdout_pdf), "accuracy": accuracy}
    assert read_metrics(path) == pytest.approx(expected)


@pytest.mark.parametrize(
    "known", [[("Ice", "weather"), ("Strike", "staff")], [("", "weather")]]
)
def test_cause_model_ignores_case_and_post_cutoff_notices(spark, tmp_path, known):
    before_cutoff = HISTORY_CUTOFF - pd.Timedelta("1s")
    examples = [
        *((*pair, before_cutoff) for pair in known),
        *[("ice", "power", HISTORY_CUTOFF)] * 9,
    ]
    notices_df = create_small_df(
        spark, examples, "description string, category string, ingested_at timestamp"
    )
    reasons = [(text, True) for text in ("ice", "ICE", "ICE", "", "new")] + [
        ("fine", False)
    ]
    status_df = create_small_df(spark, reasons, "reason string, is_disrupted boolean")
    predictions = records(
        train_cause_model(
            notices_df, status_df, HISTORY_CUTOFF, str(tmp_path / "cause")
        )
    )
    assert predictions[1:3] == [("ICE", 2, "weather"), ("ice", 1, "weather")]
    assert len(predictions) == 4 and {cause for *_, cause in predictions} <= {
        "weather",
        "staff",
    }


def test_forecast_scores_include_only_active_lines_and_beat_chance(
    spark, medium_data, status_weather
):
    scored_pdf = as_pandas(risk.disruption_forecast_scoring(spark, medium_data))
    lookback_start = TRAIN_CUTOFF - pd.Timedelta("1D")
    lookback_pdf = status_weather[
        status_weather.hour_utc.between(lookback_start, TRAIN_CUTOFF, "left")
    ]
    assert set(zip(scored_pdf.city_id, scored_pdf.line_id)) <= set(
        zip(lookback_pdf.city_id, lookback_pdf.line_id)
    )
    assert (
        scored_pdf.hour_utc
        == TRAIN_CUTOFF + pd.to_timedelta(scored_pdf.lead_hours, "h")
    ).all()
    assert not scored_pdf.duplicated(LINE_HOUR_KEY).any()
    outcomes_pdf = scored_pdf.merge(status_weather, on=LINE_HOUR_KEY)
    assert auc(outcomes_pdf.is_disrupted, outcomes_pdf.probability) >= 0.54


def test_rescoring_same_as_of_time_is_idempotent(
    spark, awkward_data, trained_risk, tmp_path
):
    data = Dataset(spark, awkward_data)
    scoring_args = (
        data.status_rows(),
        data.weather_rows(),
        trained_risk[0],
        str(tmp_path / "scores"),
    )
    initial_scores = records(risk.score_forecast(*scoring_args, HISTORY_CUTOFF))
    assert records(risk.score_forecast(*scoring_args, HISTORY_CUTOFF)) == initial_scores

    def get_keys_before_cutoff(query_name: str, column: str) -> set[tuple]:
        cutoff_sql = "SELECT * FROM result WHERE ingested_at < TIMESTAMP '2024-03-31'"
        return set(
            records(
                run_reference_sql(query_name, awkward_data, cutoff_sql),
                "city_id",
                column,
            )
        )

    line_keys = get_keys_before_cutoff("status_silver_backfill", "line_id")
    weather_keys = get_keys_before_cutoff("weather_silver_backfill", "hour_utc")
    forecast_keys = {
        (city, hour) for city, hour in weather_keys if hour >= TRAIN_CUTOFF
    }
    expected = {
        (city, line, hour)
        for city, line in line_keys
        for forecast_city, hour in forecast_keys
        if forecast_city == city
    }
    assert [row[:3] for row in initial_scores] == sorted(expected)


def test_next_hour_model_beats_persistence_baseline(spark, medium_data, tmp_path):
    path = str(tmp_path / "next-hour")
    scored_pdf = as_pandas(
        train_next_hour_model(disruption_feature_table(spark, medium_data), path)
    )
    baseline_auc = auc(scored_pdf.label, scored_pdf.persistence.astype(float))
    assert scored_pdf.probability.between(0, 1).all()
    assert auc(scored_pdf.label, scored_pdf.probability) >= baseline_auc + 0.01
    assert read_metrics(path)["persistence"]["auc"] == pytest.approx(baseline_auc)


def test_duration_model_beats_geometric_mean_baseline(dataset, tmp_path):
    path = str(tmp_path / "duration")
    weather_df = dataset.weather_hours()
    episodes_df = materialize(find_episodes(dataset.line_hours()), "episodes")
    predictions_pdf = as_pandas(
        train_duration_model(episodes_df, weather_df, HISTORY_CUTOFF, path)
    )
    recovered_pdf = as_pandas(episodes_df).query("recovered")
    assert len(predictions_pdf) == (recovered_pdf.start_hour >= TRAIN_CUTOFF).sum()
    assert (predictions_pdf.predicted_hours >= 1).all()

    actual_log_hours = np.log(predictions_pdf.duration_hours)
    training_mean = np.log(
        recovered_pdf.duration_hours[recovered_pdf.end_hour < TRAIN_CUTOFF]
    ).mean()
    baseline_error = np.mean((actual_log_hours - training_mean) ** 2)
    assert (
        np.mean((actual_log_hours - np.log(predictions_pdf.predicted_hours)) ** 2)
        <= 0.95 * baseline_error
    )
    assert read_metrics(path)["baseline_squared_log_error"] == pytest.approx(
        baseline_error
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_odds_ratios_match_maximum_likelihood_estimates(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hourly_pdf = run_reference_sql("status_weather_hourly", data_dir).to_pandas()
    archive_pdf = run_reference_sql("weather_archive_load", data_dir).to_pandas()
    train_pdf = hourly_pdf[[*LINE_HOUR_KEY, "is_disrupted", "is_peak_hour"]].merge(
        archive_pdf, on=CITY_HOUR_KEY
    )
    train_pdf = train_pdf.assign(visibility_km=train_pdf.visibility_m / 1000).dropna(
        subset=odds.ODDS_TERMS
    )
    expected = fit_logistic(train_pdf[list(odds.ODDS_TERMS)], train_pdf.is_disrupted)

    terms_pdf = as_pandas(odds.disruption_weather_odds(spark, data_dir)).set_index(
        "term"
    )
    terms_pdf = terms_pdf.loc[["intercept", *odds.ODDS_TERMS]]
    np.testing.assert_allclose(terms_pdf.coefficient, expected, atol=1e-6)
    np.testing.assert_allclose(terms_pdf.odds_ratio, np.exp(expected), rtol=1e-5)
    assert set(terms_pdf.training_rows) == {len(train_pdf)}


def test_backtest_folds_use_expanding_training_window(
    spark, medium_data, status_weather
):
    feature_cols = list(MAIN_MEASURES)
    complete_pdf = status_weather.dropna(subset=feature_cols)
    hour_offset = (complete_pdf.hour_utc - complete_pdf.hour_utc.min()) // pd.Timedelta(
        "1h"
    )
    block_index = 5 * hour_offset // (hour_offset.max() + 1)

    def compute_fold_metrics(fold: int) -> list:
        train_pdf = complete_pdf[block_index < fold]
        test_pdf = complete_pdf[block_index == fold]
        intercept, *weights = fit_logistic(
            train_pdf[feature_cols], train_pdf.is_disrupted
        )
        probability = 1 / (
            1 + np.exp(-intercept - test_pdf[feature_cols].to_numpy() @ weights)
        )
        predictions = (probability, train_pdf.is_disrupted.mean())
        brier_scores = (
            np.mean((prediction - test_pdf.is_disrupted) ** 2)
            for prediction in predictions
        )
        return [fold, len(train_pdf), len(test_pdf), *brier_scores]

    actual = records(odds.disruption_model_backtest(spark, medium_data))
    np.testing.assert_allclose(
        actual, [compute_fold_metrics(fold) for fold in range(1, 5)], rtol=1e-8
    )


def test_each_hour_is_assigned_to_nearest_centroid(spark, dataset, tmp_path):
    path = str(tmp_path / "centres")
    feature_cols = list(CONTINUOUS_MEASURES)
    assignments_pdf = as_pandas(cluster_weather_regimes(dataset.weather_hours(), path))
    latest_pdf = run_reference_sql("weather_hour_latest", dataset.data_dir).to_pandas()
    complete_pdf = latest_pdf.dropna(subset=feature_cols)
    joined_pdf = complete_pdf.merge(
        assignments_pdf, on=CITY_HOUR_KEY, validate="one_to_one"
    )
    assert len(joined_pdf) == len(complete_pdf) == len(assignments_pdf)

    mean = joined_pdf[feature_cols].mean()
    std = joined_pdf[feature_cols].std(ddof=0)
    points = (joined_pdf[feature_cols] - mean) / std
    centroids = (pd.read_parquet(path).sort_values("regime")[feature_cols] - mean) / std
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(centroids) == 6
    assert joined_pdf.regime.tolist() == distances.argmin(axis=1).tolist()
    np.testing.assert_allclose(joined_pdf.distance, distances.min(axis=1), atol=1e-9)
    within_cluster_sse = (
        ((points - points.groupby(joined_pdf.regime).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.55 * (points**2).to_numpy().sum()


def test_cluster_count_is_capped_by_distinct_points(spark, tmp_path):
    weather_df = spark.range(40).selectExpr(
        "1L AS city_id",
        "timestamp_seconds(id * 3600) AS hour_utc",
        "double(id % 3) AS temperature_c",
        *(f"0.1D AS {measure}" for measure in CONTINUOUS_MEASURES[1:]),
    )
    assignments_pdf = as_pandas(
        cluster_weather_regimes(weather_df, str(tmp_path / "centres"))
    )
    assert assignments_pdf.regime.nunique() == 3
    np.testing.assert_allclose(assignments_pdf.distance, 0, atol=1e-9)
