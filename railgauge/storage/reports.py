"""Reports that are fully overwritten on each run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from railgauge.session import map_concurrently

log = logging.getLogger(__name__)


def publish(
    spark: SparkSession,
    root: str,
    names: Iterable[str],
    build_fn: Callable[[str], DataFrame],
) -> list[str]:
    """Concurrently write each `build_fn(name)` to `<root>/<name>` as Parquet; return the paths."""

    def write_report(name: str) -> str:
        path = f"{root}/{name}"
        build_fn(name).write.parquet(path, mode="overwrite")
        log.info("published %s", path)
        return path

    return map_concurrently(spark, write_report, sorted(set(names)))
