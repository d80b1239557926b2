"""Builders for synthetic snapshots. Times are hours since Monday, 8 January 2024, UTC.

London is on UTC that week, so local and UTC hours match. Add `SUMMER_OFFSET_HOURS` to get a
time during DST.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import count, zip_longest

from tests.samples import hourly, line, snapshot, utc

SUMMER_OFFSET_HOURS = 25 * 7 * 24
_ids = count(1000)


def naive_at(hours: float, seconds: int = 0) -> datetime:
    return datetime(2024, 1, 8) + timedelta(hours=hours, seconds=seconds)


def utc_at(hours: float, seconds: int = 0) -> datetime:
    return utc(naive_at(hours, seconds).isoformat())


def taken(
    hours: float, records: object = None, snapshot_id: int | None = None, **fields
) -> dict:
    """Build a snapshot at the given hour offset. The id auto-increments if omitted."""
    return snapshot(
        snapshot_id or next(_ids), naive_at(hours).isoformat(), records, **fields
    )


def make_hourly_snapshots(
    start: int = 0, **severities: list[int | None]
) -> Iterator[dict]:
    """Yield hourly status snapshots for the named lines. None omits a line from that hour."""
    for hour, codes in enumerate(zip_longest(*severities.values()), start):
        line_severities = zip(severities, codes, strict=True)
        yield taken(
            hour,
            [
                line(line_id, str(code))
                for line_id, code in line_severities
                if code is not None
            ],
        )


def forecast(
    hours: float, first_hour: int, rain: list, snapshot_id=None, **arrays
) -> dict:
    payload = hourly(
        naive_at(first_hour).isoformat(), len(rain), precipitation=rain, **arrays
    )
    return taken(hours, payload, snapshot_id)


def make_archive_response(
    request_id: int, first_hour: int, rain: list, fetched: int = 9000, **arrays
) -> dict:
    return {
        "request_id": request_id,
        "city_id": 1,
        "start_date": naive_at(first_hour).date(),
        "end_date": naive_at(first_hour).date(),
        "fetched_at": utc_at(fetched),
        "records": forecast(0, first_hour, rain, **arrays)["records"],
    }


def notice(notice_id: str, *lines: str, **fields) -> str:
    return json.dumps({"id": notice_id, "affectedLines": lines, **fields})
