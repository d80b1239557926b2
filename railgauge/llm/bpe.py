"""Byte-level BPE encoding and decoding, producing the same ids as the `tokenizers` library.

Both are narrow transformations with no shuffle. Each task processes a few megabytes of text at a
time and encodes each distinct pre-token in that slice once; `merge_tree` implements the merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.llm.batches import (
    SLICE_BYTES,
    split_by_size,
    slice_batches,
    lengths_to_offsets,
    use_small_batches,
    to_utf8_bytes,
)
from railgauge.llm.merge_tree import TreeMerger
from railgauge.llm.vocabulary import Vocabulary, substitute
from railgauge.operators.rows import unique_column_name, with_column_evaluated_once

_PACKED_ID = np.dtype("<u4")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize `text`, adding `token_ids` and `n_tokens`. Null or empty text yields no tokens.

    No extra tokens are inserted and nothing is truncated. Special tokens in the text map to their
    ids, and invalid UTF-8 is replaced with U+FFFD. Ids are returned as an array or, if `packed`,
    as little-endian 32-bit binary that trainers can memory-map. `round_trip` also adds
    `decoded_text` (see `decode`) in the same pass. Only the `text` column is read.
    """
    fields = {"token_ids": "binary" if packed else "array<int>", "n_tokens": "bigint"}
    if round_trip:
        fields["decoded_text"] = "string"

    @F.arrow_udf(
        ", ".join(f"{field} {data_type}" for field, data_type in fields.items())
    )
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = TreeMerger(vocabulary)
        decode_table = _build_decode_table(vocabulary)
        for texts in slice_batches(batches):
            pre_tokens, pre_token_indices = vocabulary.split(texts)
            ids = substitute(pre_token_indices, merger.encode(pre_tokens))
            output_ids = _pack(ids) if packed else ids.cast(pa.list_(pa.int32()))
            columns = [output_ids, ids.value_lengths()]
            if round_trip:
                columns.append(_decode(ids, decode_table))
            yield pa.StructArray.from_arrays(columns, list(fields))

    use_small_batches(docs.sparkSession)
    temp_col = unique_column_name(docs, "encoded")
    encoded_df = with_column_evaluated_once(
        docs, temp_col, encode_texts(F.make_valid_utf8("text"))
    )
    return encoded_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` (an array or packed binary) into a new `decoded_text` column.

    Special tokens are included in the output. Null and unknown ids are skipped, a null list yields
    an empty string, and invalid UTF-8, such as a truncated character, is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = _build_decode_table(vocabulary)
        for batch in batches:
            ids = batch if pa.types.is_list(batch.type) else _unpack(batch)
            sizes = ids.value_lengths().fill_null(0).to_numpy()
            for chunk in split_by_size(sizes, SLICE_BYTES // _PACKED_ID.itemsize):
                yield _decode(ids[chunk], decode_table)

    use_small_batches(df.sparkSession)
    return df.withColumn("decoded_text", decode_ids("token_ids"))


def _build_decode_table(vocabulary: Vocabulary) -> pa.LargeListArray:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    offsets = lengths_to_offsets([*map(len, vocabulary.tokens), 0])
    data = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
    return pa.LargeListArray.from_arrays(offsets, data)


def _decode(ids: pa.Array, decode_table: pa.LargeListArray) -> pa.Array:
    unknown_id = len(decode_table) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    lookup_ids = pa.LargeListArray.from_arrays(
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id),
    )
    byte_strings = _as_bytes(substitute(lookup_ids, decode_table), np.dtype(np.uint8))
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


def _pack(ids: pa.LargeListArray) -> pa.Array:
    return pa.array(_as_bytes(ids, _PACKED_ID), pa.binary())


def _unpack(packed: pa.Array) -> pa.Array:
    id_arrays = [np.frombuffer(ids, _PACKED_ID) for ids in to_utf8_bytes(packed)]
    return pa.array(id_arrays, pa.large_list(pa.uint32()))


def _as_bytes(lists: pa.LargeListArray, dtype: np.dtype) -> list[bytes]:
    values = lists.values.to_numpy().astype(dtype, copy=False)
    return [
        values[start:end].tobytes() for start, end in pairwise(lists.offsets.to_numpy())
    ]
