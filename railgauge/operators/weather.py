"""Weather: from parallel arrays to hourly rows, and on to one row per city and hour."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.times import (
    parse_wall_clock,
    to_instant,
    utc_date,
    utc_hour,
    wall_clock_upper_bound,
)
from railgauge.operators.envelopes import (
    snapshot_partition_key,
    drop_invalid_timestamps,
    deduplicate_snapshots,
)
from railgauge.operators.rows import get_latest_per_key, with_column_evaluated_once
from railgauge.operators.spreading import spread
from railgauge.operators.status import CITY_HOUR_KEY, OUTCOME_KEPT
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.schemas import (
    HOURLY_FIELDS,
    HUMIDITY_FIELD,
    TIME_FIELD,
    WEATHER_FIELDS,
)

# Of several values for one hour, the greatest in these columns counts.
FORECAST_ORDER = ["ingested_at", "snapshot_id", "position"]
ARCHIVE_ORDER = ["fetched_at", "request_id", "position"]

WEATHER_DROP_OUTCOMES = ("missing_array", "no_hours", "bad_time", "future_hour")


def hourly_array(name: str) -> Column:
    return F.col(f"records.hourly.{name}")


def has_all_arrays() -> Column:
    """Whether a forecast has times and all six measures. Humidity is optional."""
    required = (TIME_FIELD, *WEATHER_FIELDS)
    return reduce(
        operator.and_, (hourly_array(field.name).isNotNull() for field in required)
    )


def extract_hourly_arrays(replies: DataFrame) -> DataFrame:
    """Replace `records` by one array column per variable, so that unused ones are pruned."""
    arrays = {field.column: hourly_array(field.name) for field in HOURLY_FIELDS}
    return replies.withColumns(arrays).drop("records")


def explode_hourly_arrays(arrays: DataFrame, zone: str) -> DataFrame:
    """Pair the array columns by `position`: one row per listed time.

    A measure is null where its array is null or too short. `observation_time` is the wall clock
    as written, `observed_at` its instant and `hour_utc` the start of that hour; all three are
    null for a malformed time. A reply without times leaves one row whose position is null.
    """
    entries = arrays.select(
        "*", F.posexplode_outer(TIME_FIELD.column).alias("position", "time")
    )
    measures = [field.column for field in (*WEATHER_FIELDS, HUMIDITY_FIELD)]
    paired = entries.withColumns({name: F.get(name, "position") for name in measures})
    timed = with_column_evaluated_once(
        paired.drop(TIME_FIELD.column),
        "observation_time",
        parse_wall_clock(F.col("time")),
    )
    placed = with_column_evaluated_once(
        timed, "observed_at", to_instant(F.col("observation_time"), zone)
    )
    return placed.withColumn("hour_utc", utc_hour("observed_at")).drop("time")


def flatten_weather_envelopes(
    envelopes: DataFrame, as_of: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Everything in opened forecasts, one row each, with the `outcome` that cleaning gives it.

    An item is a listed hour, or a whole forecast that lacks an array or lists no hours. `as_of`
    may differ from row to row; hours after it are dropped as future ones.
    """
    arrays = extract_hourly_arrays(
        envelopes.withColumn("is_complete", has_all_arrays())
    )
    usable_times = F.when(F.col("is_complete"), F.col(TIME_FIELD.column))
    entries = explode_hourly_arrays(
        arrays.withColumn(TIME_FIELD.column, usable_times), rules.local_zone
    )
    outcome = (
        F.when(~F.col("is_complete"), "missing_array")
        .when(F.col("position").isNull(), "no_hours")
        .when(F.col("observed_at").isNull(), "bad_time")
        .when(F.col("observed_at") <= as_of, OUTCOME_KEPT)
        .otherwise("future_hour")
    )
    return entries.withColumn("outcome", outcome).drop("is_complete")


def filter_valid_weather(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The kept items, with calendar features and the heavy-rain flag."""
    return _with_features(
        items.filter(F.col("outcome") == OUTCOME_KEPT).drop("outcome"), rules
    )


def weather_rows(
    envelopes: DataFrame, as_of: Column | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Silver weather rows of opened forecasts, up to `as_of` or, without one, all of them."""
    return _explode_due_hours(
        extract_hourly_arrays(envelopes.filter(has_all_arrays())), as_of, rules
    )


def distinct_weather_rows(
    envelopes: DataFrame,
    as_of: Column | None,
    rules: Rules = DEFAULT_RULES,
    known_at_fetch: bool = False,
) -> DataFrame:
    """`weather_rows` of one copy of each snapshot. Only the arrays in use are shuffled for that.

    With `known_at_fetch`, an hour must also have begun by its snapshot's own time. Most hours of a
    forecast have not, so they are cut off before the snapshots are sorted and shuffled.
    """
    arrays = extract_hourly_arrays(envelopes.filter(has_all_arrays()))
    if known_at_fetch:
        arrays = _trim_future_hours(arrays, rules.local_zone)
    rows = _explode_due_hours(deduplicate_snapshots(arrays), as_of, rules)
    return rows.filter("observed_at <= ingested_at") if known_at_fetch else rows


def drop_superseded_forecasts(envelopes: DataFrame) -> DataFrame:
    """Drop the forecasts that cannot hold the latest value of any hour.

    All of a city's forecasts of one day list the same times, so only the newest of them matters.
    Deciding that per envelope spares flattening the others, however often the city is polled.
    """
    usable = drop_invalid_timestamps(envelopes).filter(has_all_arrays())
    horizons = usable.withColumn("horizon", hourly_array(TIME_FIELD.name))
    horizons = spread(horizons, snapshot_partition_key(), "horizon")
    newest = get_latest_per_key(
        horizons, ["city_id", "horizon"], ["ingested_at", "snapshot_id"]
    )
    return newest.drop("horizon")


def get_latest_weather(rows: DataFrame) -> DataFrame:
    """Per city and UTC hour, the silver row of the latest snapshot, nulls and all."""
    return get_latest_per_key(
        drop_invalid_timestamps(rows), CITY_HOUR_KEY, FORECAST_ORDER
    )


def get_latest_prior_forecasts(rows: DataFrame) -> DataFrame:
    """Per city and UTC hour, the latest silver row that was known before the hour began."""
    return get_latest_weather(rows.filter(F.col("ingested_at") < F.col("hour_utc")))


def flatten_archive_responses(
    answers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The hours of archive answers that lie on the local days which were asked for."""
    entries = explode_hourly_arrays(extract_hourly_arrays(answers), rules.local_zone)
    local_date = F.col("observation_time").cast("date")
    return entries.filter(
        local_date.between(F.col("start_date"), F.col("end_date"))
    ).withColumns(
        {
            "is_heavy_rain": rules.is_heavy_rain(F.col("precipitation_mm")),
            "partition_date": utc_date("hour_utc"),
        }
    )


def get_latest_archive_entries(entries: DataFrame) -> DataFrame:
    """Per city and UTC hour, the archive entry of the latest answer, nulls and all."""
    return get_latest_per_key(entries, CITY_HOUR_KEY, ARCHIVE_ORDER)


def _trim_future_hours(arrays: DataFrame, zone: str) -> DataFrame:
    """End the arrays at the last listed time that may have begun by `ingested_at`.

    Everything before it stays, so positions do not move and the times may come in any order.
    """
    limited = with_column_evaluated_once(
        arrays, "time_limit", wall_clock_upper_bound("ingested_at", zone)
    )
    lengths = F.transform(
        TIME_FIELD.column,
        lambda time, position: F.when(time < F.col("time_limit"), position + 1),
    )
    begun = {
        field.column: F.slice(field.column, 1, F.col("length"))
        for field in HOURLY_FIELDS
    }
    measured = limited.withColumn("length", F.array_max(lengths))
    return measured.withColumns(begun).select(*arrays.columns)


def _explode_due_hours(
    arrays: DataFrame, as_of: Column | None, rules: Rules
) -> DataFrame:
    is_due = (
        F.isnotnull("observed_at") if as_of is None else F.col("observed_at") <= as_of
    )
    return _with_features(
        explode_hourly_arrays(arrays, rules.local_zone).filter(is_due), rules
    )


def _with_features(entries: DataFrame, rules: Rules) -> DataFrame:
    return entries.withColumns(
        {
            **rules.calendar(F.col("observation_time")),
            "is_heavy_rain": rules.is_heavy_rain(F.col("precipitation_mm")),
        }
    )
