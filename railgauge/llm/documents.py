"""Column expressions and joins shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.operators.rows import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a composite key that tolerates null or reused ids. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def earliest_document(key: Column) -> Column:
    """Return an aggregate that selects the document key with the smallest id, nulls last."""
    return F.min(F.struct(key["doc_id"].isNull(), key.alias("key")))["key"]


def attach_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join `findings`, which must be unique on `document`, to `docs` as one struct column.

    Returns the joined DataFrame and the name of that column, which is null for unmatched rows.
    """
    finding_col = unique_column_name(docs, "finding")
    struct_df = findings.select(F.struct("*").alias(finding_col))
    return (
        docs.join(struct_df, document_key() == F.col(finding_col)["document"], "left"),
        finding_col,
    )
