"""Run a corpus query and write its result to Parquet: `python -m railgauge.llm NAME DATA OUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from railgauge.catalog import is_query, get_docstring_summary
from railgauge.llm import queries
from railgauge.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m railgauge.llm")
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, is_query):
        subparser = subparsers.add_parser(
            name,
            help=get_docstring_summary(query),
            description=get_docstring_summary(query),
        )
        subparser.add_argument("data", help="folder of the corpus tables")
        subparser.add_argument("out", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
