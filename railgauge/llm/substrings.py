"""Remove passages that duplicate an earlier document, using a count-min sketch as a prefilter.

The texts are shuffled once into blocks of a few megabytes, then processed in three passes:

1. Sketch each block's word windows. The merged sketch flags the possible duplicates.
2. Emit each flagged window once per block and group by digest to find its earliest document.
3. Remove the words of every window that also occurs in an earlier document.

Most windows are unique, and the prefilter cuts their shuffle cost from thirty bytes to a few.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railgauge.llm.batches import (
    WHITESPACE_TO_SPACE,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_words,
)
from railgauge.llm.count_min import ShardedSketch, get_repeat_flags
from railgauge.llm.documents import text_or_empty
from railgauge.llm.joins import MAX_BROADCAST_ROWS, get_shuffle_partitions
from railgauge.operators.rows import union_all
from railgauge.storage.scratch import materialize

_CANDIDATE_SCHEMA = (
    "high bigint, low bigint, earliest bigint, block bigint, window int, later boolean"
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)
_BYTES_PER_WORD = 6
# Odd multipliers for the two 64-bit halves of a window's digest.
_HASH_MULTIPLIERS = np.array([[0xD1342543DE82EF95], [0xAF251AF3B0F025B5]], np.uint64)
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings. They affect performance only, not results.

    Each block holds about `block_bytes` of text and each sketch shard about `shard_windows`
    windows. A block emits its sketch as at most `fan_out` lists, which are relayed if there are
    more shards than that. Windows shared by many blocks are resolved by tree aggregation, with
    `fan_in` inputs per group at each level.
    """

    block_bytes: int = 4 << 20
    shard_windows: int = 2 << 20
    fan_in: int = 4096
    fan_out: int = 4096


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, `kept_text` and `removed_spans` for each row.

    A word is removed if it is part of a sequence of `window` words that also occurs in a document
    with a smaller id. Sequences are taken from the original input and compared by 128-bit digest.
    `kept_text` joins the remaining words with single spaces. Each span is a half-open range
    [`start`, `end`) of word offsets.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    never lose words or cause removals elsewhere. Null text is treated as empty. Only `doc_id` and
    `text` are read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    text_sizes = texts.groupBy(F.xxhash64("text").alias("text_hash")).agg(
        F.sum(F.octet_length("text") + _BYTES_PER_WORD).alias("size")
    )
    text_sizes = materialize(text_sizes, "text-sizes")
    total_bytes = text_sizes.agg(F.sum("size")).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs)
    n_blocks = max(total_bytes // layout.block_bytes, n_partitions)
    n_shards = max(total_bytes // _BYTES_PER_WORD // layout.shard_windows, n_partitions)
    sketch = ShardedSketch.of_at_least(n_shards, layout.fan_out)
    partitioned = _partition_into_blocks(
        texts, text_sizes, n_blocks, total_bytes // n_blocks + 1
    )

    def by_block():
        """Group by block. All three calls build the same plan, so Spark reuses one shuffle."""
        return partitioned.toDF(*partitioned.columns).groupBy("block")

    def build_sketch(rows: pa.Table) -> pa.Table:
        return _Block(rows, window).sketch(sketch)

    def find_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        return _Block(rows, window).candidates(estimates)

    def remove_repeats(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        return _Block(rows, window).without(repeats)

    estimates = sketch.estimates(by_block().applyInArrow(build_sketch, sketch.schema))
    candidates = (
        by_block()
        .cogroup(estimates.groupBy("block"))
        .applyInArrow(find_candidates, _CANDIDATE_SCHEMA)
    )
    repeats = _find_repeated_windows(candidates, n_blocks, layout.fan_in)
    return (
        by_block()
        .cogroup(repeats.groupBy("block"))
        .applyInArrow(remove_repeats, _RESULT_SCHEMA)
    )


def _partition_into_blocks(
    texts: DataFrame, text_sizes: DataFrame, n_blocks: int, block_bytes: int
) -> DataFrame:
    """Assign rows to blocks by text hash, so identical texts are tokenized together only once.

    A text whose copies would fill more than half a block is salted to avoid skew.
    """
    salt_counts = text_sizes.select(
        "text_hash", F.ceil(2 * F.col("size") / block_bytes).alias("spread")
    )
    # There are at most two skewed texts per block. Past the broadcast limit, the smallest are
    # left unsalted.
    ranked_keys = salt_counts.filter("spread > 1").orderBy(
        F.desc("spread"), "text_hash"
    )
    hot_keys = materialize(
        ranked_keys.limit(min(2 * n_blocks, MAX_BROADCAST_ROWS)), "heavy-texts"
    )
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "spread").alias("salt")
    salted = hashed.join(F.broadcast(hot_keys), "text_hash").select(
        *hashed.columns, salt
    )
    unsalted = hashed.join(F.broadcast(hot_keys), "text_hash", "anti")
    # Ids may be null or duplicated, so salt by row position and materialize to keep it stable.
    combined = union_all([unsalted, materialize(salted, "spread-copies")])
    block = F.pmod(F.xxhash64("text_hash", "salt"), F.lit(n_blocks))
    return combined.select(block.alias("block"), "doc_id", "text")


def _find_repeated_windows(
    candidates: DataFrame, n_blocks: int, fan_in: int
) -> DataFrame:
    """Return (`block`, `window`, `earliest`) for candidates repeated by a later document there.

    Each level of the tree aggregation compares a window within groups of blocks and forwards only
    the earliest occurrence, so no task receives a window's rows from every block. A candidate may
    be returned by more than one level.
    """
    level_results, blocks_per_group = [], 1
    while not level_results or blocks_per_group < n_blocks:
        blocks_per_group *= fan_in
        group = Window.partitionBy(
            "high", "low", F.floor(F.col("block") / blocks_per_group)
        )
        compared = candidates.withColumn("least", F.min("earliest").over(group))
        repeated = compared.filter("later OR earliest > least")
        level_results.append(
            repeated.selectExpr("block", "window", "least AS earliest")
        )
        candidates = compared.filter("earliest = least").drop("least")
    return union_all(level_results)


class _Block:
    """A block's rows, with the word windows of its distinct texts grouped by digest."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self.rows, self.window = rows, window
        self.number = rows["block"][0].as_py()
        texts = rows["text"].combine_chunks().dictionary_encode()
        self.text_of_row = texts.indices.to_numpy()
        self.words = split_words(texts.dictionary, WHITESPACE_TO_SPACE)
        starts = concat_ranges(
            self.words.starts[:-1], np.maximum(self.words.lengths - window + 1, 0)
        )
        high, low = self._digests()
        # Sort by digest so that the window order is the same on every pass over the block.
        starts = starts[np.argsort(high[starts])]
        if len(find_run_starts(high[starts])) != len(
            find_run_starts(high[starts], low[starts])
        ):
            starts = starts[np.lexsort((low[starts], high[starts]))]
        self.starts = starts
        self.firsts = find_run_starts(high[starts], low[starts])
        self.counts = np.diff(self.firsts, append=len(starts))
        self.high, self.low = high[starts[self.firsts]], low[starts[self.firsts]]

    def sketch(self, sharded_sketch: ShardedSketch) -> pa.Table:
        return sharded_sketch.of_block(self.number, self.high, self.counts)

    def candidates(self, estimates: pa.Table) -> pa.Table:
        """Return the windows that the sketch flags as possible duplicates.

        `earliest` is a window's smallest id in this block; `later` is true if a larger id has it.
        """
        doc_ids = self._owners[self.words.text_of_word[self.starts]]
        earliest = np.minimum.reduceat(doc_ids, self.firsts)
        columns = {
            "high": self.high.view(np.int64),
            "low": self.low.view(np.int64),
            "earliest": earliest,
            "block": np.full(len(earliest), self.number),
            "window": np.arange(len(earliest), dtype=np.int32),
            "later": np.maximum.reduceat(doc_ids, self.firsts) > earliest,
        }
        return pa.table(columns).filter(get_repeat_flags(estimates, self.counts))

    def without(self, repeats: pa.Table) -> pa.Table:
        """Return rows with duplicate passages removed, given each repeated window's earliest id."""
        min_ids = np.full(len(self.firsts), _NO_ID)
        np.minimum.at(
            min_ids, repeats["window"].to_numpy(), repeats["earliest"].to_numpy()
        )
        window_doc_ids = self._owners[self.words.text_of_word[self.starts]]
        earliest = np.full(len(self.words.codes), _NO_ID)
        earliest[self.starts] = np.minimum(
            np.repeat(min_ids, self.counts), window_doc_ids
        )

        lengths = self.words.lengths[self.text_of_row]
        word_indices = concat_ranges(self.words.starts[self.text_of_row], lengths)
        doc_ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        repeat_cumsum = np.cumsum(earliest[word_indices] < np.repeat(doc_ids, lengths))
        is_removed = (
            repeat_cumsum
            > np.pad(repeat_cumsum, (self.window, 0))[: len(repeat_cumsum)]
        )

        offsets = lengths_to_offsets(lengths)
        kept_offsets = lengths_to_offsets(~is_removed)[offsets]
        kept_words = self.words.terms.take(self.words.codes[word_indices[~is_removed]])
        space = pa.scalar(" ", kept_words.type)
        columns = {
            "doc_id": self.rows["doc_id"],
            "n_words": lengths,
            "n_removed": lengths - np.diff(kept_offsets),
            "kept_text": pc.binary_join(
                pa.ListArray.from_arrays(kept_offsets, kept_words), space
            ).cast(options=pc.CastOptions(pa.string(), allow_invalid_utf8=True)),
            "removed_spans": _build_removed_spans(is_removed, offsets),
        }
        return pa.table(columns)

    @property
    def _owners(self) -> np.ndarray:
        """The smallest document id for each distinct text."""
        min_ids = np.full(len(self.words.lengths), _NO_ID)
        np.minimum.at(
            min_ids, self.text_of_row, self.rows["doc_id"].fill_null(_NO_ID).to_numpy()
        )
        return min_ids

    def _digests(self) -> np.ndarray:
        """Compute two polynomial hashes per window, one for each half of its words' XXH128."""
        terms = self.words.terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh128_digest, terms)), "<u8"
        ).reshape(-1, 2)
        word_hashes = hashes.T.take(self.words.codes, axis=1)
        n_windows = max(len(self.words.codes) - self.window + 1, 0)
        digests = np.zeros((2, n_windows), np.uint64)
        for offset in range(self.window):
            digests *= _HASH_MULTIPLIERS
            digests += word_hashes[:, offset : offset + n_windows]
        return digests


def _build_removed_spans(is_removed: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each row's spans of consecutive removed words. `offsets` marks the row boundaries."""
    positions = np.flatnonzero(is_removed)
    row = np.searchsorted(offsets, positions, side="right") - 1
    run_starts = find_run_starts(row, positions - np.arange(len(positions)))
    starts = positions[run_starts] - offsets[row[run_starts]]
    ends = starts + np.diff(run_starts, append=len(positions))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(row[run_starts], np.arange(len(offsets))), spans
    )
