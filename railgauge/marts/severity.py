"""Hourly severity transitions and 24-hour Markov chain projections."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.operators.series import value_at_adjacent_hour
from railgauge.operators.status import LINE

_OUTLOOK_SCHEMA = """
    city_id bigint, from_severity int, hours_ahead int, disrupted_probability double,
    unbroken_probability double
"""


def count_transitions(line_hours: DataFrame) -> DataFrame:
    """Count hourly severity transitions per city. `to_severity` is null before a feed gap."""
    transitions = line_hours.select(
        "city_id",
        F.col("severity").alias("from_severity"),
        value_at_adjacent_hour("severity", LINE, 1).alias("to_severity"),
        "is_disrupted",
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("transitions")
    )


def compute_transition_probabilities(line_hours: DataFrame) -> DataFrame:
    """Compute hourly transition counts and probabilities per city and source severity."""
    observed = (
        count_transitions(line_hours)
        .filter("to_severity IS NOT NULL")
        .drop("is_disrupted")
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("city_id", "from_severity")
    )
    return observed.withColumn("probability", F.col("transitions") / outgoing_total)


def project_severities(line_hours: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Project each city's Markov chain forward from every severity.

    `disrupted_probability` is the probability of being disrupted after `hours_ahead` hours, and
    `unbroken_probability` that of being disrupted at every step up to then. A severity with no
    observed outgoing transitions is an absorbing state. Each city's group has one row per pair of
    severity codes, so its size is bounded regardless of data volume.
    """

    def project_city(transitions: pa.Table) -> pa.Table:
        states, first_idx = np.unique(
            transitions["from_severity"].to_numpy(), return_index=True
        )
        is_disrupted = transitions["is_disrupted"].to_numpy()[first_idx].astype(float)
        observed = transitions.drop_null()
        from_idx = np.searchsorted(states, observed["from_severity"].to_numpy())
        to_idx = np.searchsorted(states, observed["to_severity"].to_numpy())
        counts = observed["transitions"].to_numpy()
        outgoing_totals = np.bincount(from_idx, counts, len(states))

        def apply_transition_matrix(values: np.ndarray) -> np.ndarray:
            weighted = np.bincount(from_idx, counts * values[to_idx], len(states))
            return np.divide(
                weighted, outgoing_totals, out=values.copy(), where=outgoing_totals > 0
            )

        disrupted_probs = [is_disrupted]
        unbroken_probs = [np.ones(len(states))]
        for _ in range(horizon_hours):
            disrupted_probs.append(apply_transition_matrix(disrupted_probs[-1]))
            unbroken_probs.append(
                apply_transition_matrix(unbroken_probs[-1] * is_disrupted)
            )
        hours_ahead = np.arange(1, horizon_hours + 1, dtype=np.int32)
        return pa.table(
            {
                "city_id": pa.repeat(
                    transitions["city_id"][0], len(states) * horizon_hours
                ),
                "from_severity": np.tile(states, horizon_hours),
                "hours_ahead": np.repeat(hours_ahead, len(states)),
                "disrupted_probability": np.concatenate(disrupted_probs[1:]),
                "unbroken_probability": np.concatenate(unbroken_probs[1:]),
            }
        )

    return (
        count_transitions(line_hours)
        .groupBy("city_id")
        .applyInArrow(project_city, _OUTLOOK_SCHEMA)
    )


def severity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly severity transition counts and probabilities for each city."""
    return compute_transition_probabilities(Dataset(spark, data_dir).line_hours())


def severity_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of disruption 1 to 24 hours ahead for each starting severity."""
    return project_severities(Dataset(spark, data_dir).line_hours())
