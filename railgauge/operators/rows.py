"""Generic DataFrame transformations with no transit or weather logic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by `order_by` descending with nulls last.

    Spark plans this as a window group limit before and after the shuffle. Each task emits one row
    per key, so hot keys are reduced map-side instead of being shuffled in full to one task.
    """
    newest_first = Window.partitionBy(*key).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("recency", F.row_number().over(newest_first))
    return ranked.filter(F.col("recency") == 1).drop("recency")


def explode_structs(
    df: DataFrame, column: str, renames: Mapping[str, str]
) -> DataFrame:
    """Explode an array of structs into rows, with the fields as columns renamed by `renames`.

    A null or empty array yields one row of nulls, so that callers can account for it.
    """
    return (
        df.select("*", F.inline_outer(column))
        .drop(column)
        .withColumnsRenamed(dict(renames))
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    Spark inlines a column's expression into each downstream filter on it. Generator output is
    not inlined, so the value is passed through a one-element explode.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def unpivot_column_groups(
    df: DataFrame,
    id_columns: Sequence[str],
    label: str,
    groups: Mapping[object, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot column groups to one row per input row and group, with the group name in `label`."""
    structs = [
        F.struct(
            F.lit(name).alias(label),
            *(value.alias(key) for key, value in columns.items()),
        )
        for name, columns in groups.items()
    ]
    return df.select(*id_columns, F.inline(F.array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
