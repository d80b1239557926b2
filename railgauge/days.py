"""Ranges and sets of UTC dates that select the partitions a batch job reads and overwrites."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.times import utc_date


@dataclass(frozen=True)
class DateRange:
    """Dates from `start` to `end`, inclusive. A bound of `None` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.is_bounded and self.end < self.start:
            raise ValueError(
                f"the range ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def of_day(cls, day: date) -> DateRange:
        return cls(day, day)

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse `2024-04-12` or `2024-04-12..2024-04-17`. A range may omit one or both bounds."""
        start, separator, end = text.partition("..")
        if not separator:
            return cls.of_day(date.fromisoformat(start))
        return cls(*(date.fromisoformat(day) if day else None for day in (start, end)))

    @property
    def is_bounded(self) -> bool:
        return self.start is not None and self.end is not None

    @property
    def span(self) -> DateRange:
        return self

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)

    def __iter__(self) -> Iterator[date]:
        if not self.is_bounded:
            raise ValueError("an open range has no list of days")
        return (
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        )

    def overlaps(self, start_date: Column, end_date: Column) -> Column:
        """Return whether the dates from `start_date` to `end_date` overlap this range."""
        return _overlaps_range(start_date, end_date, self.start, self.end)

    def holds_date(self, day: Column) -> Column:
        return self.overlaps(day, day)

    def holds_instant(self, instant: Column) -> Column:
        """Return whether a timestamp is in range, using literal bounds for predicate pushdown."""
        start_ts = self.start and datetime.combine(self.start, time.min, UTC)
        end_ts = self.end and datetime.combine(self.end, time.max, UTC)
        return _overlaps_range(instant, instant, start_ts, end_ts)


class DaySet(frozenset[date]):
    """A set of possibly non-contiguous dates, such as today plus those with late-arriving data."""

    @classmethod
    def found_in(cls, df: DataFrame, day: Column | str = "partition_date") -> DaySet:
        return cls(value for (value,) in df.select(day).distinct().collect())

    @property
    def span(self) -> DateRange:
        """A range that covers every date in the set."""
        return DateRange(min(self, default=None), max(self, default=None))

    def holds_date(self, day: Column) -> Column:
        return day.isin(sorted(self))

    def holds_instant(self, instant: Column) -> Column:
        return self.span.holds_instant(instant) & self.holds_date(utc_date(instant))


type Days = DateRange | DaySet

ALL_DAYS = DateRange()


def _overlaps_range(
    start_col: Column, end_col: Column, range_start: date | None, range_end: date | None
) -> Column:
    meets_lower_bound = (
        F.lit(True) if range_start is None else end_col >= F.lit(range_start)
    )
    return (
        meets_lower_bound
        if range_end is None
        else meets_lower_bound & (start_col <= F.lit(range_end))
    )
