"""A count-min sketch of any size, sharded by hash range so one task merges and queries each shard.

Each hash maps to an address: a shard and a code that selects one counter in each row of that shard.
Per-block sketches are sparse, so they are shuffled as sorted, delta-encoded addresses of a few
bytes each. Only unique versus repeated matters, so a block emits each address at most twice, which
keeps hot hashes from skewing a shard. Counters can only overestimate: there are no false negatives.

With millions of shards, a block has barely one address per shard and delta encoding saves nothing.
In that case blocks write to a few wide shard ranges instead. An intermediate task (a relay) merges
several blocks' lists for one range, repartitions them into narrower ranges, and routes the
estimates back.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from railgauge.llm.batches import lengths_to_offsets, find_run_starts

_ESTIMATE_SCHEMA = "block bigint, shard bigint, repeated array<boolean>"

_CODE_BITS = 28
_COUNT_LIMIT = 2
# One odd multiplier per sketch row. At this width the false positive rate is about 6%.
_ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77)
_COUNTERS_PER_ENTRY = 4


@dataclass(frozen=True)
class ShardedSketch:
    """A sketch with `fan_out ** hops` shards. Each hop partitions addresses `fan_out` ways."""

    fan_out: int
    hops: int

    @classmethod
    def of_at_least(cls, min_shards: int, max_fan_out: int) -> ShardedSketch:
        """Create a sketch of at least `min_shards` with the fewest hops `max_fan_out` allows."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        hops = next(hops for hops in count(1) if max_fan_out**hops >= min_shards)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= min_shards), hops
        )

    @property
    def schema(self) -> str:
        """The row schema. The deltas' upper bits are small, so storing them apart compresses well."""
        upper_type = from_arrow_type(
            pa.from_numpy_dtype(self._upper_type)
        ).simpleString()
        return f"block bigint, shard bigint, upper array<{upper_type}>, lower array<smallint>"

    def of_block(
        self, block_id: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Encode a block's ascending 64-bit hashes and their counts as at most `fan_out` rows."""
        bucket_width = np.uint64((1 << 64) // (self.fan_out * self._span) + 1)
        return self._lists(block_id, (hashes // bucket_width).astype(np.int64), counts)

    def estimates(self, sketches: DataFrame) -> DataFrame:
        """Merge all blocks' sketches and flag the entries of each row that are likely `repeated`."""
        if self.hops == 1:
            return sketches.groupBy("shard").applyInArrow(
                _merge_and_estimate, _ESTIMATE_SCHEMA
            )
        next_hop = replace(self, hops=self.hops - 1)

        def group_by_relay():
            """Group one list from each of `fan_out` senders, about one sender's volume in total."""
            relay = F.expr(f"block DIV {self.fan_out} AS relay")
            return (
                sketches.toDF(*sketches.columns)
                .select("*", relay)
                .groupBy("relay", "shard")
            )

        def merge_and_forward(lists: pa.Table) -> pa.Table:
            codes, counts = np.unique(_decode_addresses(lists), return_counts=True)
            addresses = lists["shard"][0].as_py() * self._span + codes
            return next_hop._lists(lists["relay"][0].as_py(), addresses, counts)

        def propagate_estimates(lists: pa.Table, estimates: pa.Table) -> pa.Table:
            _, inverse, counts = np.unique(
                _decode_addresses(lists), return_inverse=True, return_counts=True
            )
            return _build_estimate_table(
                lists, get_repeat_flags(estimates, counts)[inverse]
            )

        estimates = next_hop.estimates(
            group_by_relay().applyInArrow(merge_and_forward, next_hop.schema)
        )
        keyed_estimates = estimates.withColumn(
            "wide_shard", F.expr(f"shard DIV {self.fan_out}")
        )
        cogrouped = group_by_relay().cogroup(
            keyed_estimates.groupBy("block", "wide_shard")
        )
        return cogrouped.applyInArrow(propagate_estimates, _ESTIMATE_SCHEMA)

    @property
    def _span(self) -> int:
        """The number of addresses that one list covers."""
        return self.fan_out ** (self.hops - 1) << _CODE_BITS

    @property
    def _upper_type(self) -> np.dtype:
        return np.min_scalar_type(-(self._span >> 16))

    def _lists(
        self, sender_id: int, addresses: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        shards, codes = np.divmod(
            np.repeat(addresses, np.minimum(counts, _COUNT_LIMIT)), self._span
        )
        starts = find_run_starts(shards)
        deltas = np.diff(codes, prepend=0)
        deltas[starts] = codes[starts]
        offsets = np.append(starts, len(deltas))
        columns = {
            "block": np.full(len(starts), sender_id),
            "shard": shards[starts],
            "upper": pa.ListArray.from_arrays(
                offsets, (deltas >> 16).astype(self._upper_type)
            ),
            "lower": pa.ListArray.from_arrays(offsets, deltas.astype(np.int16)),
        }
        return pa.table(columns)


def get_repeat_flags(estimates: pa.Table, counts: np.ndarray) -> np.ndarray:
    """Convert a block's estimates into one repeat flag per input hash."""
    flags = estimates.sort_by("shard")["repeated"].combine_chunks().flatten()
    starts = lengths_to_offsets(np.minimum(counts, _COUNT_LIMIT))[:-1]
    return flags.to_numpy(zero_copy_only=False)[starts]


def _merge_and_estimate(lists: pa.Table) -> pa.Table:
    """Merge one shard's sketches and return repeat flags for each sender's entries."""
    codes = _decode_addresses(lists).astype(np.uint32)
    width = min(_COUNTERS_PER_ENTRY * len(codes), 1 << _CODE_BITS) + 1
    repeated = np.ones(len(codes), bool)
    for multiplier in _ROW_MULTIPLIERS:
        hashed = codes * np.uint32(multiplier)
        buckets = (hashed ^ hashed >> 15) % np.uint32(width)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        repeated &= counters[buckets] >= _COUNT_LIMIT
    return _build_estimate_table(lists, repeated)


def _decode_addresses(lists: pa.Table) -> np.ndarray:
    """Decode the delta-encoded lists into one flat array of shard-relative addresses."""
    upper, lower = (lists[part].combine_chunks() for part in ("upper", "lower"))
    lengths = lower.value_lengths().to_numpy()
    upper_bits = upper.flatten().to_numpy().astype(np.int64) << 16
    prefix_sums = lengths_to_offsets(
        upper_bits | lower.flatten().to_numpy().view(np.uint16)
    )
    return prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )


def _build_estimate_table(lists: pa.Table, repeated: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(
        lists["lower"].combine_chunks().value_lengths().to_numpy()
    )
    flags = pa.ListArray.from_arrays(offsets, repeated)
    return lists.select(["block", "shard"]).append_column("repeated", flags)
