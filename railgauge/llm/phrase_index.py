"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document, as in search engines. Each row is a segment holding the
postings for a few megabytes of whole documents. Even the most frequent term's posting list is
spread across all segments, neither indexing nor searching shuffles, and a stored index is reusable.

Words are runs of ASCII alphanumeric and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.llm.batches import (
    LOWERCASE_ALNUM_TRANSLATION,
    split_by_size,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    use_small_batches,
)
from railgauge.llm.documents import DOCUMENT_KEY_TYPE, document_key
from railgauge.storage.scratch import materialize, scratch_path

# Positions are segment-relative. `starts` holds each document's offset, then the total word count.
# `positions` concatenates the terms' sorted posting lists, and `counts` holds their lengths.
SEGMENT_SCHEMA = (
    f"documents array<{DOCUMENT_KEY_TYPE}>, starts array<int>, "
    "terms array<string>, counts array<int>, positions array<int>"
)
# Delta encoding suits sorted positions. Rows are large, so check the page size after every row.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_CANDIDATE_BATCH_SIZE = 1 << 20
_NO_WORD = -1


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the inverted index of `docs` to `path` (default: scratch space) and read it back."""
    spark = docs.sparkSession
    use_small_batches(spark)
    path = path or scratch_path(spark, "phrase-index")
    keyed = docs.select(document_key().alias("document"), "text")
    keyed.mapInArrow(_build_segments, SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)
    return spark.read.schema(SEGMENT_SCHEMA).parquet(path)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `document` key and `n_words` for each indexed row."""
    lengths = F.transform(
        "documents",
        lambda document, i: F.struct(
            document.alias("document"),
            (F.get("starts", i + 1) - F.get("starts", i)).cast("long").alias("n_words"),
        ),
    )
    return index.select(F.inline(lengths))


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Find all matches for each sliding window of `items` (columns `item_id` and `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter but has
    at least one word. It matches wherever its words appear in order with at most `slop` extra words
    in between. Each output row has the `document` key, `item_id`, `item_start` (the window's first
    offset in the item), the document word range from `start` to the earliest `end` (exclusive), and
    `exact`, which is true if the match has no extra words.

    Executors split the items into windows and materialize them in blocks of about `block_chars`.
    One job then searches every segment for every block, with tasks reading the blocks directly.
    """
    use_small_batches(index.sparkSession)
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = (
        f"document {DOCUMENT_KEY_TYPE}, item_id {id_type}, "
        "item_start bigint, start bigint, end bigint, exact boolean"
    )
    blocks = _materialize_window_blocks(items, id_type, window, block_chars)
    # Avoid a broadcast join, which would collect all blocks in one process.
    paired = index.crossJoin(blocks.hint("shuffle_replicate_nl"))
    matches = paired.mapInArrow(partial(_search_segments, window, slop), schema)
    return materialize(matches, "phrase-matches")


@dataclass(frozen=True)
class _Windows:
    """The distinct windows of each item. Each row of `words` holds indices into `terms`."""

    terms: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    item_starts: np.ndarray

    @classmethod
    def of(cls, block: dict[str, pa.Array], window: int) -> _Windows:
        codes, bounds, starts = (
            block[name].to_numpy()
            for name in ("item_words", "item_bounds", "window_firsts")
        )
        item_idx = np.searchsorted(bounds, starts, side="right") - 1
        words = _extract_window_words(codes, starts, bounds[item_idx + 1], window)
        return cls(
            block["item_terms"],
            words,
            block["item_ids"].take(item_idx),
            starts - bounds[item_idx],
        )


class _Postings:
    """A segment's posting lists, encoded as one sorted array of `term * stride + position`."""

    def __init__(self, segment: dict[str, pa.Array]) -> None:
        self.counts = segment["counts"].to_numpy()
        self.positions = segment["positions"].to_numpy()
        self.firsts = lengths_to_offsets(self.counts)
        self.stride = len(self.positions) + 1
        bases = np.repeat(np.arange(len(self.counts)) * self.stride, self.counts)
        self.keys = np.append(bases + self.positions, np.iinfo(np.int64).max)

    def of(self, terms: np.ndarray) -> np.ndarray:
        return self.positions[concat_ranges(self.firsts[terms], self.counts[terms])]

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or `stride` if none."""
        bases = terms * self.stride
        next_positions = (
            self.keys[np.searchsorted(self.keys, bases + positions)] - bases
        )
        return np.minimum(next_positions, self.stride)


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches):
        words = split_words(docs["text"], LOWERCASE_ALNUM_TRANSLATION)
        columns = {
            "documents": docs["document"],
            "starts": pa.array(words.starts, pa.int32()),
            "terms": words.terms,
            "counts": pa.array(np.bincount(words.codes), pa.int32()),
            "positions": pa.array(np.argsort(words.codes, stable=True), pa.int32()),
        }
        yield _to_single_row_batch(columns)


def _to_single_row_batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def _materialize_window_blocks(
    items: DataFrame, id_type: str, window: int, block_chars: int
) -> DataFrame:
    """Materialize one row per block, with its items' concatenated words and window offsets."""
    items = materialize(
        items.select("item_id", "text").filter(F.length("text") > 0), "items"
    )
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    schema = (
        f"item_ids array<{id_type}>, item_terms array<string>, item_words array<int>, "
        "item_bounds array<bigint>, window_firsts array<bigint>"
    )
    num_partitions = total_chars // block_chars + 1
    partitioned = items.withColumn("text", F.make_valid_utf8("text")).repartition(
        num_partitions
    )
    return materialize(
        partitioned.mapInArrow(partial(_build_blocks, window, block_chars), schema),
        "windows",
    )


def _build_blocks(
    window: int, block_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    items = pa.concat_batches(input_batches)
    for chunk in split_by_size(pc.utf8_length(items["text"]).to_numpy(), block_chars):
        words = split_words(items["text"][chunk], LOWERCASE_ALNUM_TRANSLATION)
        window_counts = np.maximum(words.lengths - window + 1, words.lengths > 0)
        item_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = concat_ranges(words.starts[:-1], window_counts)
        codes = _extract_window_words(
            words.codes, starts, words.starts[item_idx + 1], window
        )
        _, unique_idx = np.unique(
            np.column_stack([item_idx, codes]), axis=0, return_index=True
        )
        columns = {
            "item_ids": items["item_id"][chunk],
            "item_terms": words.terms,
            "item_words": pa.array(words.codes, pa.int32()),
            "item_bounds": pa.array(words.starts, pa.int64()),
            "window_firsts": pa.array(starts[unique_idx], pa.int64()),
        }
        yield _to_single_row_batch(columns)


def _extract_window_words(
    codes: np.ndarray, starts: np.ndarray, item_ends: np.ndarray, window: int
) -> np.ndarray:
    positions = starts[:, None] + np.arange(window)
    return np.where(
        positions < item_ends[:, None], codes.take(positions, mode="clip"), _NO_WORD
    )


def _search_segments(
    window: int, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            columns = {name: batch[name][row_idx].values for name in batch.schema.names}
            yield from _search_segment(columns, _Windows.of(columns, window), slop)


def _search_segment(
    segment: dict[str, pa.Array], windows: _Windows, slop: int
) -> Iterator[pa.RecordBatch]:
    segment_term_ids = (
        pc.index_in(windows.terms, segment["terms"]).fill_null(_NO_WORD).to_numpy()
    )
    is_word = windows.words != _NO_WORD
    words = np.where(is_word, segment_term_ids[windows.words], _NO_WORD).astype(
        np.int64
    )
    candidates = np.flatnonzero(((words != _NO_WORD) == is_word).all(axis=1))
    if not len(candidates):
        return
    postings = _Postings(segment)
    bounds = segment["starts"].to_numpy()
    frequencies = np.where(
        is_word[candidates], postings.counts[words[candidates]], postings.stride
    )
    rarest_first = np.argsort(frequencies, axis=1)
    for chunk in split_by_size(
        frequencies.min(axis=1), _CANDIDATE_BATCH_SIZE // (slop + 1) + 1
    ):
        window_idx, starts = _intersect_postings(
            postings, words[candidates[chunk]], rarest_first[chunk], slop
        )
        window_idx = candidates[chunk][window_idx]
        ends = _find_earliest_ends(postings, words, window_idx, starts)
        doc_idx = np.searchsorted(bounds, starts, side="right") - 1
        gap_sizes = ends - starts - is_word[window_idx].sum(axis=1)
        matches = {
            "document": segment["documents"].take(doc_idx),
            "item_id": windows.item_ids.take(window_idx),
            "item_start": windows.item_starts[window_idx],
            "start": starts - bounds[doc_idx],
            "end": ends - bounds[doc_idx],
            "exact": gap_sizes == 0,
        }
        yield pa.record_batch(matches).filter(
            (ends <= bounds[doc_idx + 1]) & (gap_sizes <= slop)
        )


def _intersect_postings(
    postings: _Postings, words: np.ndarray, rarest_first: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (window, start) pairs where every term occurs near its expected offset.

    Candidate starts are the rarest term's positions minus its offset. The other posting lists are
    probed from rarest to most frequent at the remaining starts, so long lists are never scanned.
    """
    offsets = rarest_first[:, 0]
    rarest_terms = words[np.arange(len(words)), offsets]
    window_idx = np.repeat(np.arange(len(words)), postings.counts[rarest_terms])
    candidates = (postings.of(rarest_terms) - offsets[window_idx])[:, None] - np.arange(
        slop + 1
    )
    unique_keys = np.unique(
        (window_idx[:, None] * postings.stride + candidates)[candidates >= 0]
    )
    window_idx, starts = np.divmod(unique_keys, postings.stride)
    for offsets in rarest_first.T:
        offset = offsets[window_idx]
        term = words[window_idx, offset]
        expected = starts + offset
        within_slop = postings.next_from(term, expected) <= expected + slop * (
            offset > 0
        )
        keep_mask = within_slop | (term == _NO_WORD)
        window_idx = window_idx[keep_mask]
        starts = starts[keep_mask]
    return window_idx, starts


def _find_earliest_ends(
    postings: _Postings, words: np.ndarray, window: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Find each window's earliest end by greedily matching its words in order from its start."""
    ends = starts
    for terms in words.T:
        term = terms[window]
        ends = np.where(term == _NO_WORD, ends, postings.next_from(term, ends) + 1)
    return ends
