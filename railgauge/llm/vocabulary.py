"""Byte-level BPE vocabulary, and pre-tokenization of texts into pieces that merges never cross."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from railgauge.llm.batches import (
    lengths_to_offsets,
    strings_from_offsets,
    to_utf8_bytes,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level BPE split pattern: contractions, letters, digits, other symbols, whitespace.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_END_OF_LETTER_PLANES = 0x40000
# Unicode has no whitespace above U+3000.
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, ids of single bytes and special tokens, and merges.

    Row r of `merges` holds the left, right and merged ids for the merge of rank r.
    `unassigned` holds the Unicode letters and digits too new for `tokenizers` to recognise.
    """

    tokens: list[bytes]
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    merges: np.ndarray
    unassigned: frozenset[str]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Read a `tokenizers` JSON file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`.

        The vocabulary is serialized with the tasks, so executors do not need access to the file.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalisation"
            )
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = {
            token_id: bytes(map(alphabet.get, token)) for token, token_id in ids.items()
        }
        tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            np.array([ids[char] for char in alphabet], np.int32),
            special_ids,
            np.array(merges, np.int32).reshape(-1, 3),
            _unassigned_letters_and_digits(),
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, pa.LargeListArray]:
        """Pre-tokenize texts, returning the distinct pieces and each text's list of piece indices.

        Each special token is a separate piece. The pattern runs once per distinct chunk.
        """
        chunks, chunk_indices = _split_into_chunks(texts)
        pattern = regex.compile(_PRETOKENIZER_PATTERN)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_re = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        translation = dict.fromkeys(map(ord, self.unassigned), "\ufffd")

        def split_with_special_cases(chunk: str) -> list[str]:
            result = []
            for part in special_re.split(chunk):
                spans = (
                    match.span()
                    for match in pattern.finditer(part.translate(translation))
                )
                result += (
                    [part]
                    if part in self.special_ids
                    else [part[a:b] for a, b in spans]
                )
            return result

        joined = "".join(chunks)
        use_fast_path = self.unassigned.isdisjoint(joined) and not special_re.search(
            joined
        )
        split_fn = pattern.findall if use_fast_path else split_with_special_cases
        lists = pa.array(
            map(split_fn, chunks), pa.large_list(pa.large_string()), size=len(chunks)
        )
        pieces = lists.values.dictionary_encode()
        piece_indices = pa.LargeListArray.from_arrays(lists.offsets, pieces.indices)
        return pieces.dictionary, substitute(chunk_indices, piece_indices)


def substitute(lists: pa.Array, replacements: pa.LargeListArray) -> pa.LargeListArray:
    """Replace each index in each list with the elements of `replacements[index]`."""
    expanded = replacements.take(lists.flatten())
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    return pa.LargeListArray.from_arrays(
        expanded.offsets.to_numpy()[offsets], expanded.values
    )


def _split_into_chunks(texts: pa.Array) -> tuple[list[str], pa.LargeListArray]:
    """Split texts before spaces that follow non-whitespace, a boundary that no piece crosses."""
    parts = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(parts), np.uint8)
    text_offsets = lengths_to_offsets([len(part) for part in parts])
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_MAY_END_WHITE_SPACE[data[spaces - 1]]]] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = strings_from_offsets(data, offsets).dictionary_encode()
    indices = pa.LargeListArray.from_arrays(
        np.searchsorted(offsets, text_offsets), chunks.indices
    )
    return chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), indices


def _byte_alphabet() -> dict[str, int]:
    """Map the characters used in the tokenizer file to byte values.

    Printable non-space bytes represent themselves; the rest use code points from 256 upwards.
    """
    placeholders = count(256)
    return {
        chr(
            byte if chr(byte).isprintable() and byte != ord(" ") else next(placeholders)
        ): byte
        for byte in range(256)
    }


def _unassigned_letters_and_digits() -> frozenset[str]:
    """Return the letters and digits that `regex` recognises but `tokenizers` does not.

    The libraries may use different Unicode versions, and `tokenizers` is the source of truth.
    """
    all_chars = "".join(map(chr, range(_END_OF_LETTER_PLANES)))
    candidates = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    strip_known = tokenizers.normalizers.Replace(tokenizers.Regex(r"[\p{L}\p{N}]+"), "")
    return frozenset(strip_known.normalize_str(candidates))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(map(model.get, unsupported))
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
