"""Timestamp parsing and arithmetic that are independent of the session time zone.

An *instant* is a `timestamp`; a *wall-clock time* is a `timestamp_ntz`. Spark's `date_trunc`,
`to_date` and day intervals interpret instants in the session time zone, so these helpers use epoch
values instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# Spark's casts accept many more formats than the feeds produce, so validate the format first.
_UP_TO_MINUTE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_WALL_CLOCK_PATTERN = _UP_TO_MINUTE_PATTERN + r"\z"
_INSTANT_PATTERN = _UP_TO_MINUTE_PATTERN + r":\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


def parse_instant(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff]` with `Z` or an offset; return null for other input."""
    return F.when(text.rlike(_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_wall_clock(text: Column) -> Column:
    """Parse exactly `YYYY-MM-DDTHH:MM`; return null for other input."""
    return F.when(text.rlike(_WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def format_instant(instant: Column | str) -> Column:
    """Format an instant as ISO 8601 in UTC, with six fractional digits unless all are zero."""
    iso_seconds = F.translate(_utc_wall_clock(instant).cast("string"), " ", "T")
    micros = F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros != 0, F.format_string(".%06d", micros))
    return F.concat(iso_seconds, F.coalesce(fraction, F.lit("")), F.lit("+00:00"))


def instant_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Reject naive datetimes, which would use the system time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return F.lit(dt)


def to_instant(wall_clock: Column, time_zone: str) -> Column:
    """Convert a wall-clock time in `time_zone` to an instant.

    A time in a DST gap shifts forward one hour; an ambiguous time resolves to the earlier instant.
    """
    as_if_utc = F.timestamp_seconds(F.unix_timestamp(wall_clock))
    return F.to_utc_timestamp(as_if_utc, time_zone)


def to_wall_clock(instant: Column | str, time_zone: str) -> Column:
    """Convert an instant to wall-clock time in `time_zone`, truncated to the second."""
    return _utc_wall_clock(F.from_utc_timestamp(instant, time_zone))


def wall_clock_upper_bound(instant: Column | str, time_zone: str) -> Column:
    """Return an ISO string upper bound on all wall-clock times in `time_zone` up to `instant`.

    Just after clocks go back, earlier instants can have later wall-clock times, so the bound
    ignores the transition for 24 hours. It is capped at year 9999 because longer years do not sort
    correctly as strings.
    """
    with_previous_offset = to_wall_clock(add_hours(instant, -24), time_zone) + F.expr(
        "INTERVAL 24 HOURS"
    )
    upper_bound = F.greatest(to_wall_clock(instant, time_zone), with_previous_offset)
    capped_bound = F.least(upper_bound, F.expr("TIMESTAMP_NTZ '9999-12-31 23:59:59'"))
    return F.when(
        F.isnotnull(instant), F.translate(capped_bound.cast("string"), " ", "T")
    )


def to_epoch_hour(instant: Column | str) -> Column:
    """Return whole hours since the epoch, so consecutive hours map to consecutive integers."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)


def hour_from_number(number: Column) -> Column:
    return F.timestamp_seconds(number * SECONDS_PER_HOUR)


def utc_hour(instant: Column | str) -> Column:
    """Truncate an instant to the start of its UTC hour."""
    return hour_from_number(to_epoch_hour(instant))


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def hours_of_day(day: Column | str) -> Column:
    """Return an array with the start timestamp of each of the 24 hours in a UTC date."""
    start_hour = F.unix_date(day).cast("bigint") * 24
    return F.transform(F.sequence(start_hour, start_hour + 23), hour_from_number)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    micros = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(instant) + micros)


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    return add_seconds(instant, hours * SECONDS_PER_HOUR)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` precedes `start`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def _utc_wall_clock(instant: Column | str) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.unix_seconds(instant).cast("interval second")
