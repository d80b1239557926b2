"""A small synthetic dataset of edge cases, much of it deliberately corrupted.

It spans both DST transitions, is skewed towards city 1, and includes dozens of duplicates of one
snapshot per feed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date, timedelta, timezone
from itertools import count
from pathlib import Path
from random import Random

from railgauge.sources.feeds import DISRUPTIONS, FEEDS, FORECAST, LINE_STATUS, Feed
from tests.samples import (
    add_parquet_file,
    make_bronze_file,
    clock,
    hourly,
    line,
    make_response,
    snapshot,
    utc,
)

# City, first poll, minutes between polls and number of polls.
POLL_SCHEDULES = [
    (1, "2024-03-30T14:00", 20, 72),
    (2, "2024-03-30T20:00", 60, 32),
    (-3, "2024-03-31T23:00", 60, 1),
    (4, "2024-10-26T22:00", 60, 6),
]
LINE_IDS = ["a", "b", "c", "A", " a", "é", "\U0001f688", "ｚ", "", None]
SEVERITIES = ["10", "10", "10", "9", "3", "3", " 6 ", "+10", "-1", "007", "20", "25"]
BAD_SEVERITIES = ["ten", "", "9.0", "2147483648", "1 0", None]
REASONS = [
    None,
    "",
    "Water on the track",
    "WATER, again\nwater",
    "Überflutung à l'est",
    "x" * 9000,
]
NOTICES = [
    '{"id": "n1", "category": "weather", "description": "first", "affectedLines": ["b", "a", "b"]}',
    '{"id": "n1", "category": 5, "description": "caf\\u00e9\\n", "affectedLines": ["a", 7, null]}',
    '{"id": "N1", "affectedLines": "a", "extra": {"id": 1}}',
    '{"id": "", "description": null, "affectedLines": ["c", "unknown"]}',
    '{"id": 2, "affectedLines": ["a"]}',
    '{"ID": "n3"}',
    '{"id": "n4"} {"id": "n5"}',
    '[{"id": "n6"}]',
    '{"id": "n7"',
    "null",
    None,
]
BAD_BODIES = [
    "",
    "null",
    "<html>busy</html>",
    '{"records": [',
    "[1, 2",
    '"text"',
    "{} {}",
]


def write_edge_case_dataset(data_dir: Path, seed: int = 7) -> str:
    random, ids = Random(seed), count(1)
    responses, files = [], []
    for feed in FEEDS:
        snapshots = []
        for city_id, scheduled in _generate_runs(random):
            records = _RECORD_GENERATORS[feed](random, scheduled)
            snapshots.append(
                _random_snapshot(random, next(ids), city_id, scheduled, records)
            )
            if city_id != 4:
                responses += _random_responses(
                    random, ids, feed, city_id, scheduled, records
                )
                files.append(
                    _random_bronze_file(
                        random, next(ids), feed, city_id, scheduled, records
                    )
                )
        snapshots += [snapshots[5]] * 60 + random.sample(snapshots, 10)
        random.shuffle(snapshots)
        add_parquet_file(data_dir, feed.snapshot_table, snapshots[::2])
        add_parquet_file(data_dir, feed.snapshot_table, snapshots[1::2])
    add_parquet_file(
        data_dir, "api_responses", responses + random.sample(responses, 20)
    )
    add_parquet_file(data_dir, "bronze_files", files)
    add_parquet_file(
        data_dir, "weather_archive", _random_archive_responses(random, ids)
    )
    return str(data_dir)


def _generate_runs(random: Random) -> Iterator[tuple[int, str]]:
    """Yield scheduled runs, randomly dropping some and duplicating others."""
    for city_id, first_poll, interval_minutes, num_polls in POLL_SCHEDULES:
        for n in range(num_polls):
            scheduled = (
                clock(first_poll) + timedelta(minutes=n * interval_minutes)
            ).isoformat()
            yield from [(city_id, scheduled)] * random.choice([0, 1, 1, 1, 1, 1, 1, 2])


def _random_lines(random: Random, _scheduled: str) -> list | None:
    def random_line(line_id: str | None) -> dict | None:
        severities = BAD_SEVERITIES if random.random() < 0.1 else SEVERITIES
        complete_line = line(
            line_id,
            *random.choices(severities, k=random.choice([1, 1, 1, 2])),
            reason=random.choice(REASONS),
            name=random.choice(["Line"] * 12 + ["LINE", None]),
            modeName=random.choice(["metro"] * 12 + ["tram", None]),
        )
        lines_without_status = [
            {**complete_line, "lineStatuses": statuses}
            for statuses in (None, [], [None])
        ]
        return random.choice([complete_line] * 40 + lines_without_status + [None])

    lines = [
        random_line(line_id) for line_id in LINE_IDS[:3] + random.choices(LINE_IDS, k=4)
    ]
    return random.choice([lines] * 20 + [[], None])


def _random_notices(random: Random, _scheduled: str) -> list | None:
    return random.choice([random.choices(NOTICES, k=3)] * 8 + [[], None])


def _random_weather(random: Random, scheduled: str) -> dict | None:
    def random_values(*choices: float) -> list | None:
        values = random.choices([*choices, *choices, None], k=48)
        return random.choice([values] * 40 + [values[:20], values + values, [], None])

    payload = hourly(
        scheduled[:10],
        48,
        temperature_2m=random_values(-0.0, 0.0, 4.5, 7.25, 18.0, 99.0),
        precipitation=random_values(0.0, 0.0, -0.5, 5.0, 5.1, 12.0),
        wind_speed_10m=random_values(3.0, 12.5, 70.0),
        visibility=random_values(-1.0, 800.0, 24000.0),
        weather_code=random_values(0, 3, 61, 95),
        cloud_cover=random_values(0.0, 55.0, 140.0),
        relative_humidity_2m=random_values(40.0, 90.0),
    )
    times = payload["hourly"]["time"]
    if random.random() < 0.3:
        bad_times = [
            None,
            "",
            "2024-02-30T01:00",
            times[0] + ":00",
            times[20],
            times[9][:14] + "30",
        ]
        times[random.randrange(48)] = random.choice(bad_times)
    return random.choice([payload] * 30 + [{"hourly": None}, None])


_RECORD_GENERATORS = {
    LINE_STATUS: _random_lines,
    DISRUPTIONS: _random_notices,
    FORECAST: _random_weather,
}


def _random_delay(random: Random) -> timedelta:
    return timedelta(seconds=random.choice([-5, 60, 60, 60, 90.5, 3600, 3601, 200_000]))


def _random_snapshot(
    random: Random, snapshot_id: int, city_id: int, scheduled: str, records: object
) -> dict:
    scheduled_at = utc(scheduled)
    row = snapshot(
        snapshot_id,
        scheduled,
        records,
        city_id=city_id,
        landed_at=scheduled_at + _random_delay(random),
    )
    timestamp_variants = [
        scheduled_at.astimezone(timezone(timedelta(hours=-5, minutes=-30))).isoformat(),
        f"{scheduled}.25Z",
        scheduled,
        "soon",
        None,
    ]
    row["ingested_at"] = random.choice([row["ingested_at"]] * 20 + timestamp_variants)
    row["record_count"] = random.choice([row["record_count"]] * 10 + [99, None])
    return row


def _random_responses(
    random: Random,
    ids: Iterator[int],
    feed: Feed,
    city_id: int,
    scheduled: str,
    records: object,
) -> list[dict]:
    body = json.dumps(records, indent=random.choice([None, 1]))
    return [
        make_response(
            next(ids),
            feed,
            scheduled + random.choice([""] * 9 + [".000250"]),
            random.choice([body] * 20 + BAD_BODIES + ["[]", "{}"]),
            city_id=city_id,
            attempt=attempt,
            http_status=random.choice([200] * 8 + [399, 400, 503, None]),
        )
        for attempt in range(1, random.choice([2, 2, 3]))
    ]


def _random_bronze_file(
    random: Random,
    file_id: int,
    feed: Feed,
    city_id: int,
    scheduled: str,
    records: object,
) -> dict:
    row = make_bronze_file(feed, scheduled, records, file_id=file_id, city_id=city_id)
    key, body = row["object_key"], row["body"]
    bad_keys = [
        key + ".tmp",
        key.upper(),
        key.replace(".json", "_copy.json"),
        key.replace("hour=", "extra/hour="),
        key.replace("hour=", "batch="),
        key.replace("month=03", "month=02"),
    ]
    multiline_body = json.dumps(json.loads(body), indent=2)
    body_without_tz = body.replace("+00:00", "")
    row["object_key"] = random.choice([key] * 40 + bad_keys)
    row["body"] = random.choice(
        [body] * 40 + BAD_BODIES + [multiline_body, body_without_tz, body[:-3], "[]"]
    )
    row["landed_at"] = utc(scheduled) + _random_delay(random)
    return row


def _random_archive_responses(random: Random, ids: Iterator[int]) -> list[dict]:
    def random_response(city_id: int, start_date: date) -> dict:
        return {
            "request_id": next(ids),
            "city_id": city_id,
            "start_date": start_date,
            "end_date": start_date + timedelta(days=random.choice([0, 1])),
            "fetched_at": utc("2024-11-01") + timedelta(days=random.choice([0, 1])),
            "records": _random_weather(random, start_date.isoformat()),
        }

    spring_requests = [
        (city_id, date(2024, 3, day)) for city_id in (1, 2, 9) for day in (30, 30, 31)
    ]
    return [
        random_response(*request)
        for request in [*spring_requests, (4, date(2024, 10, 27))]
    ]
