"""Registry of dataset-level queries, each a function that takes `(spark, data_dir)`."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("plans", "audits", "marts", "streaming", "models")


@cache
def all_queries() -> dict[str, Query]:
    """Return the query packages' public `(spark, data_dir)` functions, keyed by name."""
    queries = {}
    for package in (import_module(f"railgauge.{name}") for name in QUERY_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), is_query
            ):
                queries.setdefault(name, function)
    return queries


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]


def is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
