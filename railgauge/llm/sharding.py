"""Shard documents with best-fit decreasing bin packing, keeping each group in a single shard.

Best fit is sequential, so it runs on batches (lots): hash partitions of the groups that fit in one
task. Each batch leaves at most one bin half full or less, and those bins are repacked together
until at most one remains. No process needs to hold all the groups.

Packing reads only `group_key` and `size` and passes the other columns through, so use a manifest
without the text unless the shards will be written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railgauge.llm.best_fit import best_fit, best_fit_into
from railgauge.llm.documents import text_or_empty
from railgauge.operators.lookups import salted_join
from railgauge.operators.rows import unique_column_name
from railgauge.storage.scratch import materialize

PACKING_BATCH_SIZE = 50_000
# Target number of intermediate bins (parcels) for a fixed shard count: total and per-shard minimum.
_PARCELS, _PARCELS_PER_SHARD = 16_384, 16
# A bin id encodes the packing pass, the batch and the bin's index within the batch.
_PASS_SHIFT, _LOT_SHIFT = 56, 24


def with_size_and_group(docs: DataFrame) -> DataFrame:
    """Add `size` (UTF-8 byte length plus one separator) and `group_key` (a hash of the text).

    Null text is treated as empty.
    """
    size = F.octet_length(text_or_empty()).cast("long") + 1
    return docs.withColumns(
        {"size": size, "group_key": F.unhex(F.sha2(text_or_empty(), 256))}
    )


def shard_by_capacity(
    df: DataFrame, capacity: int, lot_size: int = PACKING_BATCH_SIZE
) -> DataFrame:
    """Bin-pack rows into shards of at most `capacity`, adding zero-based `shard` and `slot`.

    A shard exceeds the capacity only when it holds a single oversized group.
    """
    assignments = _pack_bins(_compute_group_sizes(df), capacity, lot_size)
    bins = assignments.select(F.lit(0).alias("shard"), "bin").distinct()
    bin_to_shard = _with_slots(bins, "bin").select("bin", F.col("slot").alias("shard"))
    return _with_shards(df, assignments, bin_to_shard)


def shard_evenly(
    df: DataFrame, num_shards: int, lot_size: int = PACKING_BATCH_SIZE
) -> DataFrame:
    """Balance rows by size across `num_shards` shards, adding zero-based `shard` and `slot`.

    Groups are first packed into small intermediate bins, at most twice the target number. One task
    then packs those bins at the smallest capacity that fits them into `num_shards`. A group above
    that capacity gets its own shard, and some shards stay empty if there are few groups.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    groups = _compute_group_sizes(df)
    total_size = groups.agg(F.sum("size")).first()[0] or 0
    target_num_bins = num_shards * max(_PARCELS // num_shards, _PARCELS_PER_SHARD)
    assignments = _pack_bins(groups, total_size // target_num_bins + 1, lot_size)
    packed = _pack_batches(
        _bins_as_items(assignments), 1, 0, partial(best_fit_into, count=num_shards)
    )
    bin_to_shard = materialize(
        packed.selectExpr("item AS bin", "bin AS shard"), "parcels"
    )
    return _with_shards(df, assignments, bin_to_shard)


def write_shards(df: DataFrame, path: str) -> None:
    """Write sharded rows to a new `path`, partitioned by `shard` and sorted by `slot`."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_group_sizes(df: DataFrame) -> DataFrame:
    sizes = df.groupBy(F.col("group_key").alias("item")).agg(
        F.sum("size").alias("size")
    )
    return materialize(sizes, "groups")


def _pack_bins(items: DataFrame, capacity: int, lot_size: int) -> DataFrame:
    """Return each `item` with its `size` and `bin`. At most one bin is half full or less."""
    if not 2 <= lot_size < 1 << (_LOT_SHIFT - 1):
        raise ValueError(f"lot_size must be from 2 to below {1 << (_LOT_SHIFT - 1)}")
    assignments = None
    for pass_idx in count():
        num_batches = max(-(-items.count() // lot_size), 1)
        packed = _pack_batches(
            items, num_batches, pass_idx, partial(best_fit, capacity=capacity)
        )
        packed = materialize(packed, "bins")
        assignments = (
            packed if assignments is None else _reassign_bins(assignments, packed)
        )
        if num_batches == 1:
            return assignments
        items = _bins_as_items(packed).filter(F.col("size") <= capacity // 2)


def _pack_batches(
    items: DataFrame,
    num_batches: int,
    pass_idx: int,
    packer: Callable[[list[int]], list[int]],
) -> DataFrame:
    def pack_batch(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        ordered = batch.drop_columns("lot").sort_by(
            [("size", "descending"), ("item", "ascending")]
        )
        first_bin = pass_idx << _PASS_SHIFT | key[0].as_py() << _LOT_SHIFT
        bins = [first_bin + bin_idx for bin_idx in packer(ordered["size"].to_pylist())]
        return ordered.append_column("bin", pa.array(bins, pa.int64()))

    schema = (
        f"item {items.schema['item'].dataType.simpleString()}, size bigint, bin bigint"
    )
    batched = items.withColumn("lot", F.pmod(F.xxhash64("item"), F.lit(num_batches)))
    return batched.groupBy("lot").applyInArrow(pack_batch, schema)


def _bins_as_items(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("bin").agg(F.sum("size")).toDF("item", "size")


def _reassign_bins(assignments: DataFrame, repacked: DataFrame) -> DataFrame:
    bin_mapping = repacked.selectExpr("item AS bin", "bin AS target")
    return assignments.join(bin_mapping, "bin", "left").selectExpr(
        "item", "size", "nvl(target, bin) AS bin"
    )


def _with_shards(
    df: DataFrame, assignments: DataFrame, bin_to_shard: DataFrame
) -> DataFrame:
    group_to_shard = salted_join(assignments, bin_to_shard, "bin", "item").select(
        F.col("item").alias("group_key"), F.col("shard").cast("int")
    )
    sharded = salted_join(
        df.drop("shard", "slot"), group_to_shard, "group_key", "doc_id"
    )
    return _with_slots(sharded, "doc_id", "group_key")


def _with_slots(df: DataFrame, *order_by: str) -> DataFrame:
    """Add `slot`, the zero-based row number within each shard, sorted by `order_by`, nulls first.

    A shard may be too large for one task, so its rows are range-partitioned. Each partition numbers
    its own rows and adds the counts of the preceding ones. Both id-generating steps are
    materialized so that task retries cannot renumber rows, and duplicate rows get distinct slots.
    """
    id_col, partition_col, offset_col = (
        unique_column_name(df, name) for name in ("serial", "piece", "shift")
    )
    with_ids = materialize(
        df.withColumn(id_col, F.monotonically_increasing_id()), "sharded"
    )
    sort_keys = ["shard", *order_by, id_col]
    ordered = with_ids.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_columns = {
        id_col: F.monotonically_increasing_id(),
        partition_col: F.spark_partition_id(),
    }
    partitioned = materialize(ordered.withColumns(position_columns), "slices")
    preceding_count = F.sum(F.count("*")).over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - F.count("*")
    offsets = partitioned.groupBy("shard", partition_col).agg(
        (preceding_count - F.min(id_col)).alias(offset_col)
    )
    # Safe to broadcast: partitions are ordered by shard, so there are < shards + partitions rows.
    with_offsets = partitioned.join(F.broadcast(offsets), ["shard", partition_col])
    return with_offsets.withColumn("slot", F.col(id_col) + F.col(offset_col)).drop(
        id_col, partition_col, offset_col
    )
