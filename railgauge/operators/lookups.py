"""Join helpers for skewed keys and for tables whose size Spark underestimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.operators.rows import unique_column_name

NUM_SALT_BUCKETS = 1024


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of `df`, regardless of Spark's size estimates.

    Spark estimates size from compressed files and ignores rows added by an explode or a Python
    step, so it may broadcast gigabytes through the driver when it expects a few megabytes.
    """
    return df.hint("merge")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `table` with few rows per `key`, salting the key to mitigate skew.

    Table rows are replicated only for the salts present for their key, so rare keys stay cheap.
    `df` is scanned twice and should be cheap to read.
    """
    salt = unique_column_name(df, "salt")
    salted = df.withColumn(salt, F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS)))
    replicated = salted.select(key, salt).distinct().join(table, key)
    return salted.join(replicated, [key, salt], how).drop(salt)
