"""Approximate quantiles from bounded-size KLL sketches, built per task and merged by Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch retains about three times this many values. Each quantile is a retained value, with rank
# error below 0.1% at 99% confidence. Quantiles are exact for groups smaller than this.
SKETCH_SIZE = 4096


def percentiles(
    value: Column | str, percents: Sequence[int], suffix: str = ""
) -> list[Column]:
    """Return percentile aggregates named like `p05`, which are null for groups with no values.

    The aggregates share one sketch, so the results are monotonically non-decreasing.
    """
    sketch = F.kll_sketch_agg_double(value, SKETCH_SIZE)
    has_values = F.count(value) > 0

    def get_quantile(percent: int) -> Column:
        return F.when(
            has_values, F.kll_sketch_get_quantile_double(sketch, F.lit(percent / 100))
        )

    return [
        get_quantile(percent).alias(f"p{percent:02d}{suffix}") for percent in percents
    ]
