"""Test the corpus-level queries on sample, edge-case and empty tables."""

import re
from collections import Counter

import pytest

from railgauge.definitions import has_sql_definition
from railgauge.llm import queries
from railgauge.llm.__main__ import main
from tests.compare import assert_same_rows, run_reference_sql, get_query_plan, records
from tests.faults import collect_and_drop_shuffle_output

COLUMNS = {
    queries.line_quality: "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint "
    "n_dup_lines:bigint n_repeat_words:bigint base_failed:boolean kept:boolean "
    "n_removed_lines:bigint lost_share:double",
    queries.bpe_round_trip: "doc_id:bigint n_tokens:bigint ids_sha256:string decoded_sha256:string",
    queries.benchmark_overlap: "doc_id:bigint n_words:bigint n_hit:bigint n_items:bigint "
    "items_sha256:string contaminated:boolean",
    queries.toxicity_scores: "doc_id:bigint held_out:boolean score:double predicted:int",
    queries.url_verdicts: "page_id:bigint host:string path:string rule:string verdict:string "
    "learned_rule:string",
    queries.shard_manifest: "doc_id:bigint size:bigint text_crc32:bigint law:string shard:int "
    "slot:bigint grown_shard:int",
    queries.token_lengths: "doc_id:bigint n_bytes:bigint n_tokens:bigint over_limit:boolean",
    queries.simhash_groups: "doc_id:bigint fingerprint:string component_id:bigint",
    queries.repeated_passages: "doc_id:bigint n_words:bigint n_removed:bigint kept_sha256:string",
    queries.boilerplate_free_texts: "doc_id:bigint n_lines:bigint n_dropped:bigint text:string",
}


@pytest.mark.parametrize("corpus", ["medium_data", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_one_row_per_input_row(
    request, spark, query, corpus
):
    data_dir = request.getfixturevalue(corpus)
    df = query(spark, data_dir)
    assert " ".join(f"{name}:{dtype}" for name, dtype in df.dtypes) == COLUMNS[query]
    result, key_col = df.toArrow(), df.columns[0]
    source = queries.read_table(
        spark, data_dir, "pages" if key_col == "page_id" else "documents"
    )
    assert records(result, key_col) == records(source.select(key_col))
    if has_sql_definition(query.__name__):
        assert_same_rows(result, run_reference_sql(query.__name__, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        queries.line_quality,
        queries.bpe_round_trip,
        queries.toxicity_scores,
        queries.token_lengths,
    ],
)
def test_row_wise_queries_have_no_shuffle_and_at_most_one_python_operator(
    spark, odd_corpus, query
):
    plan = get_query_plan(query(spark, odd_corpus))
    assert "Exchange" not in plan
    assert len(re.findall(r"\(\d+\) \w*(?:Python|Arrow)", plan)) <= 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    "query",
    [queries.line_quality, queries.url_verdicts, queries.boilerplate_free_texts],
)
def test_rule_based_queries_avoid_python_udfs_and_nested_loop_joins(
    spark, odd_corpus, query
):
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_query_plan(query(spark, odd_corpus))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.url_verdicts,
        queries.shard_manifest,
        queries.simhash_groups,
        queries.repeated_passages,
        queries.boilerplate_free_texts,
    ],
)
def test_same_rows_after_shuffle_output_loss(
    spark, odd_corpus, many_tasks, shuffled_joins, query
):
    df = query(spark, odd_corpus)
    expected = collect_and_drop_shuffle_output(df)
    assert Counter(df.collect()) == Counter(expected)


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    main(["token_lengths", odd_corpus, str(tmp_path / "lengths")])
    written = spark.read.parquet(str(tmp_path / "lengths"))
    assert_same_rows(written, queries.token_lengths(spark, odd_corpus))
