import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from railgauge.llm import joins, queries
from railgauge.llm.golay import GolayKeys
from railgauge.llm.simhash import (
    candidates,
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from railgauge.session import create_small_df
from railgauge.storage.scratch import materialize
from tests.compare import sort_rows, get_query_plan, records
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_sentence,
    with_clashing_columns,
)


def simhash(text) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_distance(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_near_duplicates(rows):
    hashed = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = [fp for _, fp in hashed]
    groups = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints)
    )
    ids = {
        fp: [n for n, f in hashed if f in groups[fp] and n is not None]
        for fp in fingerprints
    }
    return sort_rows((doc_id, fp, min(ids[fp], default=None)) for doc_id, fp in hashed)


def test_golay_code_corrects_three_bit_errors_and_has_4096_codewords():
    golay = GolayKeys()
    assert set(np.bincount(golay.decode(np.arange(1 << 23)))) == {2048}
    assert not golay.decode(np.array([0, 0b111, 1 << 22 | 1 << 11 | 1])).any()


@pytest.mark.parametrize("seed", range(6))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    golay = GolayKeys()
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ]
    originals = np.random.default_rng(seed).integers(-(2**63), 2**63, len(flip_masks))
    flipped = originals ^ np.array(flip_masks, np.uint64).view(np.int64)
    has_shared_key = np.zeros(len(flip_masks), bool)
    for probe, index in ((originals, flipped), (flipped, originals)):
        order = np.argsort(probe)
        for (keys, fps), (index_keys, _) in zip(
            golay.probes(probe), golay.homes(index), strict=True
        ):
            pair_ids = order[np.searchsorted(probe, fps, sorter=order)]
            has_shared_key[pair_ids[keys == index_keys[pair_ids]]] = True
    assert has_shared_key.all()


@pytest.mark.parametrize(("distance", "limit"), [(3, 256), (3, 8), (1, 256), (2, 8)])
def test_dense_clusters_match_brute_force_components_with_fewer_edges(
    spark, distance, limit
):
    rng = random.Random(12)
    centres = [rng.getrandbits(64) for _ in range(3)]
    noisy_bits = rng.sample(range(64), 14)
    clustered = {
        c ^ sum(1 << b for b in rng.sample(noisy_bits, rng.randrange(6)))
        for c in centres * 500
    }
    signed = [
        value - 2**63 for value in clustered | {rng.getrandbits(64) for _ in range(200)}
    ]
    df = create_small_df(spark, zip(signed), "fingerprint bigint")
    edges = records(build_similarity_edges(df, distance, limit))
    all_edges = pairs_within_hamming_distance(signed, distance)
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, all_edges)
    assert len(edges) < len(all_edges)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_hot_keys_avoid_all_pairs_comparison(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    fingerprints = random.Random(18).sample(range(1 << 23), 2000)
    result = candidates(create_small_df(spark, zip(fingerprints), "fingerprint bigint"))
    assert (
        result.selectExpr("sum(size(members))").first()[0] < len(fingerprints) ** 2 / 20
    )


def test_groups_match_brute_force_for_edge_cases_and_transitive_chains(
    spark, many_tasks
):
    rng = random.Random(13)
    rows = edge_case_documents()
    edited_words = random_sentence(rng, 400).split()
    for doc_id in range(100, 160):
        edited_words[rng.randrange(len(edited_words))] = f"Edit{doc_id}"
        rows.append((doc_id, " ".join(edited_words)))
    result = records(
        find_near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    )
    assert sort_rows(
        (n, fp % 2**64, group) for n, fp, group in result
    ) == brute_force_near_duplicates(rows)


def test_simhash_groups_match_brute_force_on_sample_corpus(spark, small_data):
    rows = records(queries.read_table(spark, small_data, "documents"), "doc_id", "text")
    expected = [
        (n, f"{fp:016x}", group) for n, fp, group in brute_force_near_duplicates(rows)
    ]
    assert records(queries.simhash_groups(spark, small_data)) == expected
    assert any(n != group for n, _, group in expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (None, "a b c"),
        (5, "A b  C"),
        (5, "A b  C"),
        (6, "a b c"),
        (None, "z"),
        (None, "z"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (5, "other"), (9, ""), (8, None)])
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert records(deduped, "doc_id", "text") == [
        (None, "z"),
        (5, "A b  C"),
        (5, "other"),
        (8, None),
    ]


def test_exploded_keys_of_small_fingerprint_table_are_not_broadcast(spark):
    df = materialize(
        spark.range(500).selectExpr("xxhash64(id) AS fingerprint"), "fingerprints"
    )
    plan = get_query_plan(candidates(df))
    assert set(re.findall(r"BroadcastHashJoin (\w+) Build", plan)) == {
        "LeftAnti",
        "LeftSemi",
    }


def test_grouping_broadcasts_only_hot_keys(spark, stored_plans):
    """The documents are synthetic."""
    text = random_sentence(random.Random(5), 600)
    groups = find_near_duplicate_groups(
        documents(spark, [(1, text), (2, f"{text} Amen."), (3, "x")])
    )
    plans = "".join([*stored_plans, get_query_plan(groups)])
    assert set(re.findall(r"BroadcastHashJoin (\w+) Build", plans)) == {
        "LeftAnti",
        "LeftSemi",
    }
