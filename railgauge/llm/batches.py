"""Vectorised tokenisation of Arrow text batches, without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text processed at a time. A task needs about 30x this in memory, at any batch size.
SLICE_BYTES = 3 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Byte translation tables that map every separator to a space.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_ALNUM_TRANSLATION = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words: text i has `terms[codes[starts[i]:starts[i + 1]]]`."""

    terms: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), self.lengths)


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Apply a byte translation table to the texts and split on spaces. Nulls yield no words."""
    encoded_texts = to_utf8_bytes(texts)
    data = b" ".join([b"", *encoded_texts, b""]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    word_starts = boundaries[::2]
    word_ends = boundaries[1::2]
    words = strings_from_offsets(
        data.translate(None, b" "), lengths_to_offsets(word_ends - word_starts)
    ).dictionary_encode()
    text_starts = np.searchsorted(
        word_starts, lengths_to_offsets([len(text) + 1 for text in encoded_texts])
    )
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), text_starts)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def strings_from_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a buffer and its byte offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below `limit`."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about `SLICE_BYTES`, unless the session already sets a limit.

    Spark's default is about 20x larger, and the JVM and the Python worker each hold a copy.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def slice_batches[B: (pa.Array, pa.RecordBatch)](batches: Iterable[B]) -> Iterator[B]:
    """Split text arrays, or batches with a `text` column, into slices of about `SLICE_BYTES`."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in split_by_size(sizes, SLICE_BYTES))
    # Python workers are reused across tasks, so release unused memory for the next stage.
    pa.default_memory_pool().release_unused()
