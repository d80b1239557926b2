"""Locality-sensitive hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4096 codewords. Flipping one bit
yields either the same codeword or one of five others. Each word therefore has its own codeword
index and at most five neighboring ones, which together cover every word at distance 1.

A fingerprint is split into two 23-bit Golay segments and two raw 9-bit segments. However three
differing bits are distributed, one of the `_LAYOUTS` matches. Each layout produces keys of at least
30 bits, so two unrelated fingerprints collide with a probability of about 1e-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_LENGTH, _CHECK_BITS = 23, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# The bit offset and width of each segment.
_SEGMENTS = ((0, _LENGTH), (23, _LENGTH), (46, 9), (55, 9))
# Per-segment constraints: exact match, at most one differing bit, or unconstrained.
_SAME, _NEAR, _ANY = "same", "near", "any"
_LAYOUTS = (
    # Each long segment has at most one bit error, and one short segment has none.
    (_NEAR, _NEAR, _SAME, _ANY),
    (_NEAR, _NEAR, _ANY, _SAME),
    # Both short segments have errors, which leaves at most one for the long ones.
    (_NEAR, _SAME, _ANY, _ANY),
    (_SAME, _NEAR, _ANY, _ANY),
    # The first long segment has two or more errors, which leaves at most one for the others.
    (_ANY, _NEAR, _SAME, _SAME),
    (_ANY, _SAME, _SAME, _ANY),
    (_ANY, _SAME, _ANY, _SAME),
    # Likewise when the second long segment has two or more errors.
    (_NEAR, _ANY, _SAME, _SAME),
    (_SAME, _ANY, _SAME, _ANY),
    (_SAME, _ANY, _ANY, _SAME),
)


class GolayKeys:
    """Generates keys so that, of two fingerprints within 3 bits, one probes the other's bucket."""

    def __init__(self) -> None:
        bit_flips = (
            bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
        )
        error_patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_flips])
        self._error_of_syndrome = error_patterns[
            np.argsort(_compute_syndromes(error_patterns))
        ]

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each 23-bit word."""
        return (
            words ^ self._error_of_syndrome[_compute_syndromes(words)]
        ) >> _CHECK_BITS

    def homes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket keys to index by, and their fingerprints, for each layout."""
        for keys in self._keys(fingerprints, nearby=False):
            yield keys[:, 0], fingerprints

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe keys to look up, and their fingerprints, for each layout.

        Matching is symmetric, so only the fingerprint with the smaller bucket key needs to probe.
        """
        keys_by_layout = self._keys(fingerprints, nearby=False)
        for bucket_keys, keys in zip(
            keys_by_layout, self._keys(fingerprints, nearby=True), strict=True
        ):
            keys.sort(axis=1)
            row, column = np.nonzero(
                (keys >= bucket_keys) & (np.diff(keys, axis=1, prepend=-1) != 0)
            )
            yield keys[row, column], fingerprints[row]

    def _keys(self, fingerprints: np.ndarray, nearby: bool) -> Iterator[np.ndarray]:
        """Yield each layout's keys: a row per fingerprint, a column per segment index combination."""
        segments = [
            (fingerprints[:, None] >> shift) & ((1 << width) - 1)
            for shift, width in _SEGMENTS
        ]
        indices = [
            (self._nearby if nearby else self.decode)(segment)
            for segment in segments[:2]
        ]
        for layout_id, layout in enumerate(_LAYOUTS):
            keys = np.zeros((len(fingerprints), 1), np.int64)
            for pos, constraint in enumerate(layout):
                if constraint != _ANY:
                    parts = indices[pos] if constraint == _NEAR else segments[pos]
                    width = (
                        _LENGTH - _CHECK_BITS
                        if constraint == _NEAR
                        else _SEGMENTS[pos][1]
                    )
                    keys = np.hstack(
                        [keys << width | part[:, None] for part in parts.T]
                    )
            yield keys * len(_LAYOUTS) + layout_id

    def _nearby(self, words: np.ndarray) -> np.ndarray:
        """Return the codeword indices of each word's one-bit neighbors, padded to six per row."""
        indices = np.sort(self.decode(words ^ (1 << np.arange(_LENGTH))), axis=1)
        is_duplicate = np.diff(indices, axis=1, prepend=-1) == 0
        return np.take_along_axis(
            indices, np.argsort(is_duplicate, axis=1)[:, :6], axis=1
        )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is zero exactly for codewords."""
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (
            (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS))
        )
    return words
