"""Outlier detection for weather values, which silver stores as delivered."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.operators.rows import unpivot_column_groups
from railgauge.operators.series import value_at_adjacent_hour
from railgauge.operators.status import CITY_HOUR_KEY


class MeasureLimits(NamedTuple):
    lowest: float
    highest: float
    # Maximum deviation from both adjacent hours. None skips spike detection for volatile measures.
    largest_spike: float | None = None


PLAUSIBLE_LIMITS = {
    "temperature_c": MeasureLimits(-60, 60, largest_spike=8),
    "precipitation_mm": MeasureLimits(0, 300),
    "wind_speed_kmh": MeasureLimits(0, 300, largest_spike=40),
    "visibility_m": MeasureLimits(0, 200_000),
    "cloud_cover_pct": MeasureLimits(0, 100),
}


def find_outliers(
    weather_hours: DataFrame, limits: Mapping[str, MeasureLimits] = PLAUSIBLE_LIMITS
) -> DataFrame:
    """Return one row per city, hour and measure whose `fault` is `out_of_range` or `spike`.

    A spike is far above or far below both adjacent hours; a sustained change is not a spike.
    """
    flagged = weather_hours.withColumns(
        {
            f"{measure}_fault": _fault(measure, limit)
            for measure, limit in limits.items()
        }
    )
    per_measure = {
        name: {"value": F.col(name), "fault": F.col(f"{name}_fault")} for name in limits
    }
    values = unpivot_column_groups(
        flagged, [*CITY_HOUR_KEY, "snapshot_id"], "measure", per_measure
    )
    return values.filter("fault IS NOT NULL")


def weather_suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-range values and isolated spikes in the latest weather, with snapshot ids."""
    return find_outliers(Dataset(spark, data_dir).weather_hours())


def _fault(measure: str, limits: MeasureLimits) -> Column:
    value = F.col(measure)
    fault = F.when(~value.between(limits.lowest, limits.highest), "out_of_range")
    if limits.largest_spike is None:
        return fault
    rise, fall = (
        value - value_at_adjacent_hour(measure, ["city_id"], step) for step in (-1, 1)
    )
    is_spike = (rise * fall > 0) & (
        F.least(F.abs(rise), F.abs(fall)) > limits.largest_spike
    )
    return fault.when(is_spike, "spike")
