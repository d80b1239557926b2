"""Detect and remove documents that overlap with a benchmark, to prevent test set leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.llm.documents import attach_findings
from railgauge.llm.phrase_index import build_index, get_indexed_documents, search
from railgauge.storage.scratch import materialize


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure the benchmark overlap of each row in an indexed corpus.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by any match), `item_ids` (ascending) and
    `contaminated`; see `phrase_index.search` for the matching rules. Null text in either table has
    no words. Items sharing an id count as one; items with a null id contribute to `n_hit` but not
    to `item_ids`. Rows with a duplicate or null `doc_id` are each evaluated on their own text.
    """
    matches = search(index, benchmark, window, slop)
    match_stats = matches.groupBy("document").agg(
        _count_covered_words(F.collect_set(F.struct("start", "end"))).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return (
        get_indexed_documents(index)
        .join(match_stats, "document", "left")
        .select(
            "document.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows that `measure_contamination` would flag, preserving all columns."""
    matches = search(build_index(docs), benchmark, window, slop)
    contaminated_keys = materialize(
        matches.select("document").distinct(), "contaminated"
    )
    joined_df, finding_col = attach_findings(docs, contaminated_keys)
    return joined_df.filter(F.col(finding_col).isNull()).drop(finding_col)


def _count_covered_words(spans: Column) -> Column:
    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(covered.alias("covered"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        start, end = (
            F.greatest(span[bound], acc["reach"]) for bound in ("start", "end")
        )
        return make_state(acc["covered"] + end - start, end)

    zero = F.lit(0).cast("long")
    return F.aggregate(F.sort_array(spans), make_state(zero, zero), merge_span)[
        "covered"
    ]
