"""Transformations for hourly time series, with rows unique per key and `hour_utc`.

The windows here are partitioned by the series key. That is safe under skew because a series has
at most one row per hour, 8,784 a year, however many raw rows it was aggregated from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railgauge.functions.times import add_hours, hour_from_number, to_epoch_hour

_HOURS_PER_CHUNK = 1024


def hourly_window(key: Sequence[str]) -> WindowSpec:
    """Return a window over each series, with range frames measured in hours."""
    return Window.partitionBy(*key).orderBy(to_epoch_hour("hour_utc"))


def value_at_adjacent_hour(
    value: Column | str, key: Sequence[str], offset: int
) -> Column:
    """Return the value one hour later (`offset` 1) or earlier (-1); null if that hour is missing."""
    window = hourly_window(key)
    is_adjacent = F.lead("hour_utc", offset).over(window) == add_hours(
        "hour_utc", offset
    )
    return F.when(is_adjacent, F.lead(value, offset).over(window))


def trailing_sum(value: Column, key: Sequence[str], hours: int) -> Column:
    """Sum an integer column over the preceding `hours` hours, excluding the current hour.

    Two running sums cost the same for any span, whereas a sliding frame is recomputed per row.
    """

    def running_sum(hours_ago: int) -> Column:
        frame = hourly_window(key).rangeBetween(Window.unboundedPreceding, -hours_ago)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    return running_sum(1) - running_sum(hours + 1)


def with_run_id(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a `run_id` for each run of consecutive hours in a series (gaps and islands)."""
    rank = F.row_number().over(hourly_window(key))
    return df.withColumn("run_id", to_epoch_hour("hour_utc") - rank)


def run_bounds_aggs() -> list[Column]:
    """Return aggregates for a run's `start_hour` and exclusive `end_hour`."""
    return [
        F.min("hour_utc").alias("start_hour"),
        add_hours(F.max("hour_utc"), 1).alias("end_hour"),
    ]


def fill_missing_hours(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each missing hour between the first and last hour of a series.

    `has_row` flags the original rows. Each row generates the hours up to the next row, avoiding a
    join. Hours are generated in chunks so that an outlier date cannot create a huge array.
    """
    value_columns = [name for name in df.columns if name not in (*key, "hour_utc")]
    first = F.col("first")
    last = F.col("last")
    chunk = F.col("chunk")
    next_hour = F.lead(to_epoch_hour("hour_utc")).over(hourly_window(key))
    hours = (
        df.withColumn("first", to_epoch_hour("hour_utc"))
        .withColumn("last", F.coalesce(next_hour - 1, first))
        .withColumn(
            "chunk", F.explode(F.sequence(first, last, F.lit(_HOURS_PER_CHUNK)))
        )
        .withColumn(
            "hour",
            F.explode(F.sequence(chunk, F.least(chunk + (_HOURS_PER_CHUNK - 1), last))),
        )
    )
    has_row = F.col("hour") == first
    return hours.select(
        *key,
        hour_from_number(F.col("hour")).alias("hour_utc"),
        has_row.alias("has_row"),
        *(F.when(has_row, F.col(name)).alias(name) for name in value_columns),
    )


def interpolate(
    df: DataFrame, key: Sequence[str], column: str, flag: str, max_span_hours: int
) -> DataFrame:
    """Fill nulls in a column by linear interpolation between the nearest non-null values.

    Nulls remain if those values are more than `max_span_hours` apart. `flag` marks filled rows.
    """
    hour = to_epoch_hour("hour_utc")
    window = hourly_window(key)
    point = F.struct(hour.alias("hour"), F.col(column).alias("value"))
    nearest = {
        "before": F.last("known", ignorenulls=True).over(
            window.rowsBetween(-max_span_hours, -1)
        ),
        "after": F.first("known", ignorenulls=True).over(
            window.rowsBetween(1, max_span_hours)
        ),
    }
    span = F.expr("after.hour - before.hour")
    elapsed = hour - F.col("before.hour")
    interpolated = (
        F.col("before.value") + F.expr("after.value - before.value") * elapsed / span
    )
    is_filled = F.isnull(column) & F.coalesce(span <= max_span_hours, F.lit(False))
    return (
        df.withColumn("known", F.when(F.isnotnull(column), point))
        .withColumns(nearest)
        .withColumns(
            {
                column: F.when(is_filled, interpolated).otherwise(F.col(column)),
                flag: is_filled,
            }
        )
        .drop("known", *nearest)
    )
