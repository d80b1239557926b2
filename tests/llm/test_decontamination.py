import random
import re

import pytest

from railgauge.llm.decontamination import measure_contamination, drop_contaminated
from railgauge.llm.phrase_index import build_index, search
from railgauge.session import create_small_df
from tests.compare import sort_rows, records
from tests.llm.corpus import documents, with_clashing_columns


def make_items_df(spark, rows, id_type="bigint"):
    return create_small_df(spark, rows, f"item_id {id_type}, text string")


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(docs, items, window, slop):
    """Yield matches by checking each item's distinct n-grams at every document position."""
    for item_id, item_text in items:
        item_terms = terms(item_text)
        ngrams = [
            item_terms[i : i + window]
            for i in range(max(len(item_terms) - window, 0) + 1)
        ]
        for item_start, ngram in enumerate(ngrams):
            if not ngram or ngrams.index(ngram) < item_start:
                continue
            for doc_id, text in docs:
                doc_terms = terms(text)
                for start in (
                    i for i, term in enumerate(doc_terms) if term == ngram[0]
                ):
                    for end in range(start + len(ngram), start + len(ngram) + slop + 1):
                        remaining = iter(doc_terms[start:end])
                        if all(term in remaining for term in ngram):
                            is_exact = end - start == len(ngram)
                            yield doc_id, item_id, item_start, start, end, is_exact
                            break


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force(spark, slop):
    rng = random.Random(6)

    def random_text(length):
        return "".join(
            rng.choice("aaabBcdéÉ") + rng.choice(" ,_\n") for _ in range(length)
        )

    docs = [(n, random_text(rng.randrange(60))) for n in range(40)] + [
        (40, None),
        (41, "!"),
    ]
    items = [(n, random_text(rng.randrange(9))) for n in range(25)] + [
        (25, None),
        (26, "a z"),
    ]
    index = build_index(documents(spark, docs))
    matches = search(
        index, make_items_df(spark, items), window=4, slop=slop, block_chars=100
    )
    expected = sort_rows(brute_force_matches(docs, items, 4, slop))
    assert records(matches.withColumn("document", matches.document.doc_id)) == expected
    assert {is_exact for *_, is_exact in expected} == {True, slop == 0}


def test_hits_count_each_word_once_and_do_not_span_documents(spark):
    docs = [
        (1, "x a b c d y A-B-C"),
        (2, "q a"),
        (3, "b c"),
        (1, "solo"),
        (None, "b c d"),
        (4, None),
    ]
    items = make_items_df(
        spark, [("k", "a b c d"), ("j", "b c d"), (None, "Solo!")], "string"
    )
    index = build_index(
        documents(spark, docs + docs[:1]).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert records(measure_contamination(index, items, window=3)) == [
        (None, 3, 3, ["j", "k"], True),
        (1, 1, 1, [], True),
        (1, 9, 7, ["j", "k"], True),
        (1, 9, 7, ["j", "k"], True),
        (2, 2, 0, [], False),
        (3, 2, 0, [], False),
        (4, 0, 0, [], False),
    ]


def test_match_with_inserted_word_is_dropped_only_with_slop(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "a b c"), (2, "a b um c"), (3, "c b a")])
    )
    items = make_items_df(spark, [(1, "a b c")])
    assert records(drop_contaminated(docs, items), "doc_id") == [(2,), (3,)]
    assert records(drop_contaminated(docs, items, slop=1)) == records(
        docs.where("doc_id = 3")
    )


def test_saved_index_can_be_reloaded_and_searched(spark, tmp_path):
    build_index(documents(spark, [(1, "to be or not to be")]), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert records(search(index, make_items_df(spark, [(7, "TO BE")])), "start") == [
        (0,),
        (4,),
    ]


def test_items_are_not_collected_and_job_count_is_independent_of_block_count(
    spark, monkeypatch
):
    rows = [(n, f"a{n} b{n} c{n}") for n in range(12)]
    index = build_index(documents(spark, rows))
    items = make_items_df(spark, [*rows, (12, "?!" * 20)])
    sc, job_counts = spark.sparkContext, []
    for block_chars in (100, 10):
        with monkeypatch.context() as patcher:
            for collect_method in ("toLocalIterator", "toArrow", "toPandas"):
                patcher.setattr(type(items), collect_method, None)
            sc.setLocalProperty("spark.jobGroup.id", f"search-{block_chars}")
            matches = search(index, items, block_chars=block_chars)
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"search-{block_chars}"))
        )
        assert records(matches.select("document.doc_id", "item_id")) == [
            (n, n) for n in range(12)
        ]
    assert job_counts[0] == job_counts[1]
