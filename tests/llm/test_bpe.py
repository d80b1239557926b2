"""Test BPE encoding, decoding and token counting against the `tokenizers` library."""

import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railgauge.llm import queries
from railgauge.llm.bpe import decode, encode
from railgauge.llm.merge_tree import TreeMerger
from railgauge.llm.token_counts import count_tokens
from railgauge.llm.vocabulary import Vocabulary, substitute
from railgauge.session import create_small_df
from tests.compare import records
from tests.llm.corpus import documents, edge_case_documents, with_clashing_columns

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "'s",
    "'ll",
    "'",
    "a",
    "the",
    "à",
    "Ж",
    "漢",
    "7",
    "½",
    "!",
    "...",
    "😀",
    "\x00",
    "<|endoftext|>",
    "<|",
    "\u088f",
    "\U00011de0",
]


def edge_case_texts() -> list[str | None]:
    rng = random.Random(4)
    mixed = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(500)]
    sizes = (2, 3, 255, 256, 511, 512, 513, 5000, 70_000)
    runs = [
        "".join(rng.choices(chars, k=n))
        for chars in ("a", "=-", "thein", " ")
        for n in sizes
    ]
    return [*mixed, *runs, *(text for _, text in edge_case_documents())]


def test_encode_decode_and_count_match_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    texts = edge_case_texts()
    docs = documents(spark, enumerate(texts))
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    expected = [(n, ids[n], len(ids[n]), text or "") for n, text in enumerate(texts)]
    assert records(encode(docs, vocabulary, round_trip=True).drop("text")) == expected
    assert (
        records(decode(encode(docs, vocabulary), vocabulary).drop("text")) == expected
    )
    assert records(count_tokens(docs, vocabulary).drop("text")) == list(
        enumerate(map(len, ids))
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_encoding_arbitrary_unicode_matches_reference_tokenizer(
    vocabulary, tokenizer, texts
):
    pieces, pieces_per_text = vocabulary.split(pa.array(texts))
    ids = substitute(pieces_per_text, TreeMerger(vocabulary).encode(pieces))
    assert ids.to_pylist() == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


def test_packed_ids_round_trip_and_preserve_other_columns(spark, vocabulary):
    docs = with_clashing_columns(documents(spark, edge_case_documents()))
    decoded = decode(
        encode(count_tokens(docs, vocabulary), vocabulary, packed=True), vocabulary
    )
    is_valid = "decoded_text = nvl(text, '') AND length(token_ids) = 4 * n_tokens"
    assert decoded.filter(f"{is_valid} AND encoded = 'mine'").count() == len(
        edge_case_documents()
    )


def test_decoding_truncated_utf8_and_unknown_ids_matches_reference(
    spark, vocabulary, tokenizer
):
    rng = random.Random(5)
    seqs = [[rng.randrange(300) for _ in range(8)] for _ in range(200)] + [
        [50256, 99999, 64],
        [],
    ]
    df = create_small_df(
        spark, enumerate([*seqs, None, [None, -1, 64]]), "n int, token_ids array<int>"
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in seqs] + [
        "",
        "a",
    ]
    assert records(decode(df, vocabulary), "n", "decoded_text") == list(
        enumerate(expected)
    )


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    docs = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert (
        encode(docs, vocabulary, round_trip=True).select("decoded_text").first()[0]
        == "a\ufffdb"
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_queries_match_reference_on_sample_corpus(spark, medium_data, tokenizer):
    expected_digests, expected_lengths = [], []
    for doc_id, text in records(
        queries.read_table(spark, medium_data, "documents"), "doc_id", "text"
    ):
        ids = tokenizer.encode(text).ids
        hashes = (
            hashlib.sha256(data)
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected_digests.append((doc_id, len(ids), *(h.hexdigest() for h in hashes)))
        expected_lengths.append((doc_id, len(text.encode()), len(ids), len(ids) > 1024))
    assert records(queries.bpe_round_trip(spark, medium_data)) == expected_digests
    assert records(queries.token_lengths(spark, medium_data)) == expected_lengths
