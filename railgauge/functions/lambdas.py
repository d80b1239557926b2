"""Reuse of a common subexpression within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def compute_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]
