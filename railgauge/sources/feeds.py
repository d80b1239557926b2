"""Definitions of the three polled feeds."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import permutations
from typing import NamedTuple

from railgauge.sources import schemas


@dataclass(frozen=True)
class Feed:
    name: str
    # Value of the envelope's `source` field.
    source: str
    # Path prefix of the feed in the bronze zone.
    prefix: str
    # Name of the table that stores the feed's decoded envelopes.
    snapshot_table: str
    # DDL type of the envelope's `records` field.
    records_type: str

    @property
    def returns_list(self) -> bool:
        """Whether a response is a JSON array of records rather than a single object."""
        return self.records_type.startswith("array")


LINE_STATUS = Feed(
    name="line_status",
    source="transit_api",
    prefix="transit/line_status",
    snapshot_table="status_snapshots",
    records_type=schemas.status_records_type(),
)
DISRUPTIONS = Feed(
    name="disruptions",
    source="transit_api",
    prefix="transit/disruptions",
    snapshot_table="disruption_snapshots",
    records_type=schemas.NOTICE_RECORDS_TYPE,
)
FORECAST = Feed(
    name="forecast",
    source="weather_api",
    prefix="weather/forecast",
    snapshot_table="weather_snapshots",
    records_type=schemas.WEATHER_RECORDS_TYPE,
)


class Feeds(NamedTuple):
    """The three feeds of a deployment, with configurable path prefixes."""

    line_status: Feed = LINE_STATUS
    disruptions: Feed = DISRUPTIONS
    forecast: Feed = FORECAST

    @property
    def prefixes(self) -> tuple[str, ...]:
        return tuple(feed.prefix for feed in self)

    def under(self, **prefixes: str) -> Feeds:
        """Return a copy with the bronze prefixes of the named feeds overridden."""
        overrides = {
            name: replace(self._asdict()[name], prefix=prefix.strip("/"))
            for name, prefix in prefixes.items()
        }
        feeds = self._replace(**overrides)
        if any(f"{a}/".startswith(f"{b}/") for a, b in permutations(feeds.prefixes, 2)):
            raise ValueError(f"one of the folders {feeds.prefixes} lies within another")
        return feeds


FEEDS = Feeds()
TRANSIT_FEEDS = (LINE_STATUS, DISRUPTIONS)
PREFIXES = FEEDS.prefixes


def build_line_status_feed(detail_columns: Collection[str]) -> Feed:
    """Return the line-status feed with only the given detail columns in its schema."""
    return replace(
        LINE_STATUS, records_type=schemas.status_records_type(detail_columns)
    )


# The line-status feed for jobs that need only line IDs and severities.
SEVERITY_ONLY_FEED = build_line_status_feed([])
