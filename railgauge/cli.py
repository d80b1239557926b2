"""The `railgauge` CLI. Jobs print either a table or JSON for a scheduler to parse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, is_dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from railgauge.catalog import all_queries, get_docstring_summary
from railgauge.commands import COMMANDS, STREAMS
from railgauge.days import DateRange
from railgauge.plans.feed_health import AUDITS
from railgauge.plans.marts import MARTS
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.session import get_session
from railgauge.sources.feeds import FEEDS, Feeds

MAX_DISPLAY_ROWS = 50


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, requiring an offset so the host time zone has no effect."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(f"{text} needs Z or an offset such as +01:00")
    return timestamp


def date_range(text: str) -> DateRange:
    try:
        return DateRange.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def feed_folders(text: str) -> Feeds:
    """Read `line_status=metro/status,forecast=weather`."""
    return FEEDS.under(**_parse_assignments(text, FEEDS._fields))


def rule_values(text: str) -> Rules:
    """Read `local_zone=Europe/Paris,heavy_rain_mm=4,peak_hours=7+8+17`."""
    defaults = asdict(DEFAULT_RULES)

    def cast_value(name: str, value: str) -> object:
        field_type = type(defaults[name])
        return (
            tuple(map(int, value.split("+")))
            if field_type is tuple
            else field_type(value)
        )

    overrides = _parse_assignments(text, defaults)
    return Rules(**{name: cast_value(name, value) for name, value in overrides.items()})


OPTIONS = {
    "data": {"help": "folder of the input tables"},
    "bronze": {"help": "root of the bronze zone"},
    "silver": {"help": "root of the silver zone"},
    "gold": {"help": "root of the gold zone"},
    "model": {"help": "folder of the model"},
    "out": {"help": "folder for the output"},
    "feeds": {"type": feed_folders, "help": "folders in bronze, as FEED=FOLDER,..."},
    "rules": {
        "type": rule_values,
        "help": "such as local_zone=Europe/Paris,peak_hours=7+8+17",
    },
    "days": {"type": date_range, "help": "DAY or FIRST..LAST; an end may be left out"},
    "as_of": {
        "type": instant,
        "help": "leave out weather hours after this time (loads: now)",
    },
    "loaded_at": {
        "type": instant,
        "help": "time of the last load; leave out for the first",
    },
    "cut": {
        "type": instant,
        "help": "train on the hours before this time, test on the rest",
    },
    "clock": {
        "type": instant,
        "help": "score from this time on, using only what was known then",
    },
    "every": {"help": 'interval such as "1 minute"; without it, catch up and stop'},
    "batch_files": {"type": int, "help": "new files per micro-batch (default: all)"},
    "known_at_fetch": {
        "action": "store_true",
        "help": "leave out hours that were only forecast",
    },
    "only": {"nargs": "+", "choices": MARTS, "metavar": "MART", "help": "default: all"},
    "audits": {
        "nargs": "+",
        "choices": AUDITS,
        "metavar": "AUDIT",
        "help": "default: all",
    },
    "job": {"choices": STREAMS},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "see the queries command",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="railgauge",
        description="Transit status and weather analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers, command)
    subparsers.add_parser("queries", help="List the queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in all_queries().items():
            print(f"{name}: {get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("railgauge").setLevel(logging.INFO)
    result = command(get_session(f"railgauge {command.__name__}"), **options)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=100)
    elif result is not None:
        print(json.dumps(_stringify_keys(result), default=str, indent=2))


def _parse_assignments(text: str, names: Collection[str]) -> dict[str, str]:
    assignments = dict(part.partition("=")[::2] for part in text.split(","))
    if not all(name in names and value for name, value in assignments.items()):
        raise argparse.ArgumentTypeError(
            f"expected NAME=VALUE with one of {', '.join(names)}"
        )
    return assignments


def _stringify_keys(report: object) -> object:
    fields = asdict(report) if is_dataclass(report) else report
    if not isinstance(fields, dict):
        return fields
    return {str(key): _stringify_keys(value) for key, value in fields.items()}


def _add_command(subparsers, command: Callable) -> None:
    name = command.__name__.replace("_", "-")
    summary = get_docstring_summary(command)
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(command=command)
    _spark, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=is_required,
            default=None if is_required else parameter.default,
            **OPTIONS[parameter.name],
        )
