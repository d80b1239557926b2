"""Weather regimes, identified by clustering hourly weather across all cities."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.operators.status import CITY_HOUR_KEY
from railgauge.session import create_small_df
from railgauge.sources.schemas import CONTINUOUS_MEASURES
from railgauge.storage.scratch import materialize, scratch_path

SEED = 1

_CENTRES_SCHEMA = "regime int, " + ", ".join(
    f"{name} double" for name in CONTINUOUS_MEASURES
)


def cluster_weather_regimes(
    weather_hours: DataFrame, centres_path: str, num_regimes: int = 6
) -> DataFrame:
    """Assign each city-hour with no null measures its nearest k-means centre and `distance` to it.

    Features are standardised so that large-scale ones (visibility in metres) do not dominate.
    Centres are written in their original units to `centres_path`, which must not already exist.
    """
    hours = materialize(
        weather_hours.select(*CITY_HOUR_KEY, *CONTINUOUS_MEASURES).dropna(), "weather"
    )
    stats_df = hours.selectExpr(
        *(f"struct(avg({m}), stddev_pop({m}))" for m in CONTINUOUS_MEASURES)
    )
    stats = dict(zip(CONTINUOUS_MEASURES, stats_df.first(), strict=True))
    if any(mean is None for mean, _ in stats.values()):
        return hours.selectExpr(*CITY_HOUR_KEY, "0 AS regime", "0D AS distance")

    scaled = hours.selectExpr(
        *CITY_HOUR_KEY,
        *(
            f"({m} - {mean!r}D) / {stddev or 1.0!r}D AS {m}"
            for m, (mean, stddev) in stats.items()
        ),
    )
    assembler = VectorAssembler(
        inputCols=list(CONTINUOUS_MEASURES), outputCol="features"
    )
    model = KMeans(k=num_regimes, seed=SEED).fit(assembler.transform(scaled))
    centres = [centre.tolist() for centre in model.clusterCenters()]

    unscaled_centres = [
        (
            regime,
            *(mean + z * stddev for z, (mean, stddev) in zip(centre, stats.values())),
        )
        for regime, centre in enumerate(centres)
    ]
    create_small_df(
        hours.sparkSession, unscaled_centres, _CENTRES_SCHEMA
    ).write.parquet(centres_path)

    candidates = ", ".join(
        f"struct({_euclidean_distance_sql(centre)} AS distance, {regime} AS regime)"
        for regime, centre in enumerate(centres)
    )
    nearest = scaled.selectExpr(
        *CITY_HOUR_KEY, f"array_min(array({candidates})) AS nearest"
    )
    return nearest.select(*CITY_HOUR_KEY, "nearest.regime", "nearest.distance")


def weather_regimes(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Assign each city-hour one of six weather regimes, as a compact feature for analyses."""
    hours = Dataset(spark, data_dir, as_of=as_of).weather_hours()
    return cluster_weather_regimes(hours, scratch_path(spark, "centres"))


def _euclidean_distance_sql(centre: list[float]) -> str:
    squares = (
        f"pow({m} - {z!r}D, 2)"
        for m, z in zip(CONTINUOUS_MEASURES, centre, strict=True)
    )
    return f"sqrt({' + '.join(squares)})"
