"""Bronze object keys: `<prefix>/year=YYYY/month=MM/day=DD/hour=HH/YYYYMMDD_HHMMSS.json` in UTC."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.times import format_instant

FOLDER_LEVELS = ("year", "month", "day", "hour")

_ISO_PARTS_PATTERN = r"^(\d+)-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d).*"
_DAY_FOLDER_PATTERN = r"/year=((?!0000)\d{4})/month=(\d\d)/day=(\d\d)"
_FILE_NAME_PATTERN = r"/[^/]+\.json\z"


def object_key(prefix: Column, instant: Column | str) -> Column:
    """Build the key for the envelope scheduled at `instant`. Reruns for that second reuse it."""
    replacement = "/year=$1/month=$2/day=$3/hour=$4/$1$2$3_$4$5$6.json"
    return F.concat(
        prefix,
        F.regexp_replace(format_instant(instant), _ISO_PARTS_PATTERN, replacement),
    )


def day_folder(prefix: str, day: date) -> str:
    return f"{prefix}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def key_folders(key: Column | str) -> dict[str, Column]:
    """Extract the zero-padded partition values from a well-formed key, by partition level."""
    return {
        level: F.regexp_extract(key, rf"/{level}=(\d+)/", 1) for level in FOLDER_LEVELS
    }


def key_prefix(key: Column, prefixes: Iterable[str]) -> Column:
    """Return the first of `prefixes` that matches the key, or null if none does."""
    return F.coalesce(
        *(F.when(key.startswith(f"{prefix}/"), prefix) for prefix in prefixes)
    )


def key_date(key: Column, prefixes: Iterable[str]) -> Column:
    """Return the date of a JSON file exactly one directory below a valid day partition, or null."""
    pattern = (
        _build_prefix_pattern(prefixes)
        + _DAY_FOLDER_PATTERN
        + "/[^/]+"
        + _FILE_NAME_PATTERN
    )
    return _rewrite_match(key, pattern, "$1-$2-$3").try_cast("date")


def key_hour(key: Column, prefixes: Iterable[str]) -> Column:
    """Return the UTC hour of a JSON file directly inside a valid hour partition, or null."""
    pattern = (
        _build_prefix_pattern(prefixes)
        + _DAY_FOLDER_PATTERN
        + r"/hour=(\d\d)"
        + _FILE_NAME_PATTERN
    )
    return _rewrite_match(key, pattern, "$1-$2-$3T$4:00:00Z").try_cast("timestamp")


def _build_prefix_pattern(prefixes: Iterable[str]) -> str:
    return "^(?:" + "|".join(map(re.escape, prefixes)) + ")"


def _rewrite_match(text: Column, pattern: str, replacement: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))
