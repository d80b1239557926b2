"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf i stores the rank of the pair starting at symbol i, with i packed into its low bits. Each
internal node stores the minimum of its children, so the root identifies the leftmost lowest-rank
pair. A merge updates three leaves, and each update propagates to the root in logarithmic time.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from railgauge.llm.batches import split_by_size, lengths_to_offsets, concat_ranges
from railgauge.llm.vocabulary import Vocabulary

_GAP = -1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_MERGE = 1 << 62
# Batches contain too few trees wider than this to benefit from vectorization.
_MAX_FOREST_WIDTH = 512
_LEAVES_PER_FOREST = 1 << 16


class TreeMerger:
    """Applies BPE merges to convert pre-tokens into token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        left, right, self.merged_ids = vocabulary.merges.astype(np.int64).T
        self.pairs_by_rank = pd.Index(left << _POSITION_BITS | right)

    def encode(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each pre-token. A special token maps to a single id."""
        lengths = pc.binary_length(pre_tokens).to_numpy().copy()
        starts = lengths_to_offsets(lengths)[:-1]
        data = b"".join(
            pre_tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        symbols = self.vocabulary.byte_ids[np.frombuffer(data, np.uint8)]
        for special_token, token_id in self.vocabulary.special_ids.items():
            if (index := pc.index(pre_tokens, special_token).as_py()) >= 0:
                symbols[starts[index] : starts[index] + lengths[index]] = _GAP
                symbols[starts[index]], lengths[index] = token_id, 1
        # Pad to the next larger power of two, so each tree ends in a gap that no pair can cross.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            group_indices = np.flatnonzero(widths == width)
            is_narrow = width <= _MAX_FOREST_WIDTH
            for chunk in split_by_size(
                widths[group_indices], _LEAVES_PER_FOREST if is_narrow else width
            ):
                batch = group_indices[chunk]
                src_indices = concat_ranges(starts[batch], lengths[batch])
                dst_indices = concat_ranges(
                    np.arange(len(batch)) * width, lengths[batch]
                )
                padded = np.full(len(batch) * width, _GAP, np.int64)
                padded[dst_indices] = symbols[src_indices]
                merged = (
                    self._merge_forest(padded, width)
                    if is_narrow
                    else self._merge_one(padded)
                )
                symbols[src_indices] = merged[dst_indices]
        token_positions = np.flatnonzero(symbols != _GAP)
        offsets = np.append(
            np.searchsorted(token_positions, starts), len(token_positions)
        )
        return pa.LargeListArray.from_arrays(offsets, symbols[token_positions])

    def _merge_forest(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Apply vectorized merges to a batch of equal-width trees, one merge per tree per step."""
        positions = np.arange(len(symbols))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        levels = _build_levels(self._leaves(symbols, next_pos, positions), width)
        while len(roots := levels[-1][levels[-1] < _NO_MERGE]):
            left = roots & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = (
                self.merged_ids[roots >> _POSITION_BITS],
                _GAP,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            dirty_leaves = np.concatenate([prev_pos[left], left])
            levels[0][dirty_leaves] = self._leaves(symbols, next_pos, dirty_leaves)
            levels[0][right] = _NO_MERGE
            nodes = np.concatenate([dirty_leaves, right])
            for children, parents in pairwise(levels):
                min_values = np.minimum(children[nodes], children[nodes ^ 1])
                nodes >>= 1
                parents[nodes] = min_values
        return symbols

    def _merge_one(self, padded: np.ndarray) -> np.ndarray:
        """Apply merges using one wide, array-backed tree (root at 1, children at 2n and 2n + 1).

        Updates use memoryviews, so multi-megabyte pre-tokens need no Python object per symbol.
        """
        width, ranks = len(padded), self._ranks
        positions = np.arange(width, dtype=np.int32)
        next_pos, prev_pos = np.roll(positions, -1), np.roll(positions, 1)
        levels = _build_levels(self._leaves(padded, next_pos, positions), width)
        tree = np.hstack([_NO_MERGE, *reversed(levels)])
        symbols, next_pos, prev_pos, tree = map(
            memoryview, (padded, next_pos, prev_pos, tree)
        )

        def compute_leaf(pos: int) -> int:
            rank = ranks.get(symbols[pos] << _POSITION_BITS | symbols[next_pos[pos]])
            return _NO_MERGE if rank is None else rank << _POSITION_BITS | pos

        while tree[1] < _NO_MERGE:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = (
                int(self.merged_ids[tree[1] >> _POSITION_BITS]),
                _GAP,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (prev_pos[left], right, left):
                node, min_value = width + pos, compute_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    min_value = min(min_value, tree[node ^ 1])
                    node >>= 1
        return padded

    def _leaves(
        self, symbols: np.ndarray, next_pos: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        ranks = self.pairs_by_rank.get_indexer(
            symbols[pos] << _POSITION_BITS | symbols[next_pos[pos]]
        )
        return np.where(ranks < 0, _NO_MERGE, ranks << _POSITION_BITS | pos)

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs_by_rank.tolist())}


def _build_levels(leaves: np.ndarray, width: int) -> list[np.ndarray]:
    """Build segment trees of `width` leaves each, returning their levels from leaves to roots."""
    levels = [leaves]
    while len(levels) < width.bit_length():
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    return levels
