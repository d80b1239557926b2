import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from railgauge.llm.count_min import ShardedSketch, get_repeat_flags
from railgauge.llm.substrings import PartitionLayout, remove_repeated_passages
from tests.compare import sort_rows, get_query_plan, records
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_sentence,
    with_clashing_columns,
    words,
)


def brute_force_substring_dedup(rows, window_size):
    def get_ngrams(text):
        tokens = words(text)
        return [
            (pos, tuple(tokens[pos : pos + window_size]))
            for pos in range(len(tokens) - window_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in get_ngrams(text)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in starts for offset in range(window_size)
        }
        kept_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        yield doc_id, len(words(text)), len(removed_positions), " ".join(kept_words)


@pytest.mark.parametrize(
    ("window", "layout"),
    [
        (13, PartitionLayout()),
        (4, PartitionLayout(block_bytes=9000, shard_windows=2000, fan_in=4)),
        (5, PartitionLayout(block_bytes=9000, shard_windows=2000, fan_out=4)),
    ],
)
def test_substring_dedup_matches_brute_force(spark, many_tasks, window, layout):
    rng = random.Random(14)
    passages = [random_sentence(rng, rng.randrange(5, 40), 40) for _ in range(60)]
    rows = [
        (rng.randrange(900), "\n".join(rng.sample(passages, 3))) for _ in range(200)
    ]
    rows += [
        (doc_id, passages[0] * 3) for doc_id in range(1000, 1150)
    ] + edge_case_documents()
    docs = with_clashing_columns(documents(spark, rows))
    result = remove_repeated_passages(docs, window, layout).drop("removed_spans")
    assert records(result) == sort_rows(brute_force_substring_dedup(rows, window))


def test_matches_windows_against_original_text_and_reports_removed_spans(spark):
    rows = [
        (1, "a b c"),
        (2, "x a b c d y a b c"),
        (3, "c d y z"),
        (4, "A b c p q r p q r"),
    ]
    result = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in result] == [
        "a b c",
        "x d y",
        "z",
        "A b c p q r p q r",
    ]
    spans = [[tuple(span) for span in row.removed_spans] for row in result]
    assert spans == [[], [(1, 4), (6, 9)], [(0, 3)], []]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicate_rows_do_not_skew_partitions(spark, many_tasks, doc_id):
    text = random_sentence(random.Random(19), 40)
    rows = [(doc_id, text)] * 600 + [(3, text[:90]), (9, text)]
    layout = PartitionLayout(block_bytes=4000, fan_in=4)
    result = remove_repeated_passages(documents(spark, rows), 13, layout).drop(
        "removed_spans"
    )
    with_partition_ids = result.withColumn("task", F.spark_partition_id()).toArrow()
    assert records(with_partition_ids.drop_columns("task")) == sort_rows(
        brute_force_substring_dedup(rows, 13)
    )
    assert np.bincount(with_partition_ids["task"]).max() < len(rows) / 2


def test_text_is_shuffled_once(spark, odd_corpus):
    result = remove_repeated_passages(
        spark.read.parquet(f"{odd_corpus}/documents.parquet")
    )
    result.collect()
    assert (
        len(re.findall(r"\(\d+\) ReusedExchange .*\n.*text#", get_query_plan(result)))
        == 2
    )


def test_multi_hop_routing_reuses_text_and_sketch_exchanges(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    result = remove_repeated_passages(docs, layout=PartitionLayout(fan_out=3))
    result.collect()
    reused_exchanges = re.findall(
        r"\(\d+\) ReusedExchange .*\n.*(text|upper)#", get_query_plan(result)
    )
    assert sorted(reused_exchanges) == ["text", "text", "upper"]


def test_block_sketch_has_bounded_fan_out_and_size_with_many_shards():
    sketch = ShardedSketch.of_at_least(8_000_000, max_fan_out=4096)
    hashes = np.unique(np.random.default_rng(20).integers(0, 2**64, 700_000, np.uint64))
    sketch_rows = sketch.of_block(0, hashes, np.ones(len(hashes), int))
    assert (sketch.hops, len(sketch_rows)) == (2, 2829)
    assert sketch_rows.nbytes < 7 * len(hashes)


@pytest.mark.parametrize(("fan_out", "hops"), [(3, 1), (2, 3), (9, 2)])
def test_merged_sketch_has_no_false_negatives_and_few_false_positives(
    spark, fan_out, hops
):
    rng = np.random.default_rng(15)
    shared_hashes = rng.integers(0, 2**64, 2000, np.uint64)
    blocks = []
    for _ in range(5):
        local_hashes = rng.integers(0, 2**64, 20_000, np.uint64)
        hashes = np.unique(
            [
                *local_hashes,
                *rng.choice(shared_hashes, 1000),
                np.uint64(0),
                np.uint64(2**64 - 1),
            ]
        )
        blocks.append((hashes, rng.choice([1, 70_000], len(hashes), p=[0.99, 0.01])))
    sketch = ShardedSketch(fan_out, hops)
    sketch_rows = pa.concat_tables(
        sketch.of_block(block_id, *block) for block_id, block in enumerate(blocks)
    )
    estimates = sketch.estimates(
        spark.createDataFrame(sketch_rows, sketch.schema)
    ).toArrow()
    distinct_hashes, block_counts = np.unique(
        np.concatenate([hashes for hashes, _ in blocks]), return_counts=True
    )
    for block_id, (hashes, counts) in enumerate(blocks):
        flags = get_repeat_flags(
            estimates.filter(pc.field("block") == block_id), counts
        )
        is_repeated = (counts > 1) | np.isin(hashes, distinct_hashes[block_counts > 1])
        assert flags[is_repeated].all() and flags[~is_repeated].mean() < 0.08
