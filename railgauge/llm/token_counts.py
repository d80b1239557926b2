"""Exact byte-level BPE token counts, for budgets and length filters that need no token ids."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.llm.batches import slice_batches, lengths_to_offsets, use_small_batches
from railgauge.llm.vocabulary import Vocabulary
from railgauge.operators.rows import with_column_evaluated_once

# Together these limits keep each task's piece cache below about 100 MB.
_PIECE_CACHE_SIZE = 300_000
_MAX_CACHED_PIECE_BYTES = 64
# Pieces up to this size store their linked-list pointers in Python lists, which are faster.
# Larger pieces use packed arrays, which take a tenth of the memory.
_MAX_LISTED_BYTES = 1 << 16


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `n_tokens` column without a shuffle. Null or empty text has 0 tokens.

    A special token in the text counts as one token, and none are inserted. Invalid UTF-8 bytes
    are replaced with U+FFFD. Only `text` is read.
    """

    @F.arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _make_piece_counter(vocabulary)
        cached_count = lru_cache(_PIECE_CACHE_SIZE)(count)
        for texts in slice_batches(batches):
            pieces, piece_indices = vocabulary.split(texts)
            counts = [
                (
                    cached_count(piece)
                    if len(piece) <= _MAX_CACHED_PIECE_BYTES
                    else count(piece)
                )
                for piece in pieces.cast(pa.large_binary()).to_numpy(
                    zero_copy_only=False
                )
            ]
            cumulative = lengths_to_offsets(
                pa.array(counts, pa.int64()).take(piece_indices.values)
            )
            offsets = piece_indices.offsets.to_numpy()
            yield pa.array(cumulative[offsets[1:]] - cumulative[offsets[:-1]])

    use_small_batches(docs.sparkSession)
    return with_column_evaluated_once(
        docs, "n_tokens", count_tokens_udf(F.make_valid_utf8("text"))
    )


def _make_piece_counter(vocabulary: Vocabulary) -> Callable[[bytes], int]:
    """Build a function that counts a piece's tokens as its byte length minus the merges applied.

    Symbols form a doubly linked list, and a heap orders mergeable pairs by rank and position.
    Merges leave stale entries for neighbouring pairs in the heap, which are skipped when popped.
    """
    left_ids, right_ids, merged_ids = vocabulary.merges.T.tolist()
    get_rank = {
        pair: rank for rank, pair in enumerate(zip(left_ids, right_ids, strict=True))
    }.get
    byte_symbols = vocabulary.byte_ids.tolist()
    special_tokens = {text.encode() for text in vocabulary.special_ids}
    int_array = partial(array, "i")

    def count_piece_tokens(piece: bytes) -> int:
        if piece in special_tokens:
            return 1
        size = len(piece)
        # The trailing None is a sentinel for both ends, since it is also at index -1.
        symbols = [*map(byte_symbols.__getitem__, piece), None]
        make_links = list if size <= _MAX_LISTED_BYTES else int_array
        next_pos = make_links(range(1, size + 2))
        prev_pos = make_links(range(-1, size))
        ranks = map(get_rank, pairwise(symbols))
        heap = [rank * size + pos for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        n_merges = 0
        while heap:
            rank, left = divmod(heappop(heap), size)
            if (
                symbols[left] != left_ids[rank]
                or symbols[right := next_pos[left]] != right_ids[rank]
            ):
                continue
            n_merges += 1
            merged = symbols[left] = merged_ids[rank]
            symbols[right] = None
            before, after = prev_pos[left], next_pos[right]
            next_pos[left], prev_pos[after] = after, left
            if (rank := get_rank((symbols[before], merged))) is not None:
                heappush(heap, rank * size + before)
            if (rank := get_rank((merged, symbols[after]))) is not None:
                heappush(heap, rank * size + left)
        return size - n_merges

    return count_piece_tokens
