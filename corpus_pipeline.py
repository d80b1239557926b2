"""Five-stage pipeline that cleans, deduplicates and tokenises raw documents for training.

Each stage takes `(spark, docs, data_dir)` and consumes the previous stage's output. `data_dir`
contains the `documents` table, its `labels` and the `benchmark`; `docs` may be any batch. All
stages except the last preserve their input columns, and all return empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.llm import queries
from railgauge.llm.decontamination import drop_contaminated
from railgauge.llm.documents import WORD_PATTERN
from railgauge.llm.line_templates import drop_recurring_lines
from railgauge.llm.simhash import drop_near_duplicates
from railgauge.llm.toxicity import drop_toxic
from railgauge.session import get_session
from railgauge.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `data_dir`.

    Rows with null or empty text are kept. Nothing is dropped if the labels lack either class.
    """
    corpus, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, queries.fit_toxicity(corpus, labels))


def remove_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove recurring lines from each document and update `n_chars`.

    A document is dropped only if this removes all its words. Rows with no lines removed, including
    those with null or empty text, are unchanged. A few exact duplicates remain for the next stage.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    stripped = drop_recurring_lines(packed, spare_copies=True)
    is_unchanged = F.size("dropped_lines") == 0
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        cleaned_row = cleaned_row.withField("n_chars", length)
    return (
        stripped.filter(is_unchanged | F.col("clean_text").rlike(WORD_PATTERN))
        .select(F.when(is_unchanged, F.col("row")).otherwise(cleaned_row).alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Repeated rows count as duplicates, and all texts without words form a single group.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a 10-word n-gram from a benchmark item, or all of a shorter item.

    Each row is checked independently, so rows with null or empty text are kept.
    """
    benchmark = queries.read_table(spark, data_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text into packed token ids, with digests of the ids and the decoded text.

    Null or empty text produces a row with no tokens.
    """
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`.

    Each stage's output is materialised as Parquet in the shared scratch space, so losing an
    executor recomputes at most one stage's tasks.
    """
    docs = queries.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenise a corpus."
    )
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("out", help="new folder for the token table")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
