"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railgauge.session import create_small_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Intermediate and output column names used by the operators, plus two names that need quoting.
CLASHING_NAMES = (
    "address",
    "bin",
    "block",
    "clean_text",
    "content",
    "count",
    "Document",
    "encoded",
    "finding",
    "fingerprint",
    "item",
    "judgement",
    "kept",
    "key",
    "leaf",
    "line",
    "lines",
    "n_tokens",
    "n_words",
    "piece",
    "predicted",
    "row",
    "salt",
    "score",
    "serial",
    "shard",
    "shift",
    "size",
    "slot",
    "text_hash",
    "token_ids",
    "tokens",
    "toxic",
    "verdict",
    "windows",
    "words",
    "a.b",
    "a b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_sentence(rng: random.Random, n_words: int, vocab_size: int = 2000) -> str:
    """Generate a sentence of synthetic words with a Zipf-like frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return (
        " ".join(
            str(n).translate(str.maketrans("0123456789", "aeioustnré"))
            for n in word_ids
        )
        + "."
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    rng = random.Random(1)
    passage = random_sentence(rng, 80)
    other_passage = random_sentence(rng, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\n "),
        (4, passage),
        (4, passage),
        (4, other_passage),
        (5, f"{random_sentence(rng, 20)}\n{passage}"),
        (None, passage),
        (None, None),
        (None, random_sentence(rng, 60)),
        (-7, f"{other_passage}\n{other_passage}\nHome"),
        (2**62, "one"),
        (8, "\n".join(random_sentence(rng, 500) for _ in range(60))),
        (9, "x" * 30_000),
        (10, "la " * 5_000),
        (11, "Ünï\u00a0cödé 漢字。\x00 😀\x0b<|endoftext|> it's"),
        *(
            (20 + n, f"{random_sentence(rng, 60)}\nSeen {n} times so far.")
            for n in range(8)
        ),
    ]


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
