import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railgauge.llm import queries
from railgauge.llm.best_fit import best_fit, best_fit_into
from railgauge.llm.sharding import (
    shard_by_capacity,
    shard_evenly,
    with_size_and_group,
    write_shards,
)
from tests.compare import records
from tests.llm.corpus import documents, edge_case_documents, with_clashing_columns

SIZES_STRATEGY = st.lists(st.integers(1, 60), max_size=200).map(
    lambda sizes: sorted(sizes, reverse=True)
)


@settings(database=None)
@given(SIZES_STRATEGY, st.integers(1, 100))
def test_best_fit_matches_linear_scan(sizes, capacity):
    free_space, expected = [], []
    for size in sizes:
        candidate_bins = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        if not candidate_bins:
            free_space.append(capacity)
        expected.append(
            min(candidate_bins)[1] if candidate_bins else len(free_space) - 1
        )
        free_space[expected[-1]] -= size
    assert best_fit(sizes, capacity) == expected


def test_best_fit_tree_stays_balanced_with_sorted_remaining_capacities():
    sizes = [*range(99_999, 50_000, -1), 1]
    assert best_fit(sizes, 100_000) == [*range(len(sizes) - 1), 0]


@settings(database=None)
@given(SIZES_STRATEGY, st.integers(1, 9))
def test_best_fit_into_never_exceeds_bin_count(sizes, n_bins):
    loads = Counter()
    for size, bin_id in zip(sizes, best_fit_into(sizes, n_bins), strict=True):
        loads[bin_id] += size
    assert set(loads) <= set(range(n_bins))
    assert all(load <= sum(sizes) / n_bins + sizes[0] for load in loads.values())


def validate_and_measure_shards(sharded) -> Counter:
    """Assert that slots are contiguous and duplicate texts share a shard; return shard sizes."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for text, size, shard, slot in records(sharded, "text", "size", "shard", "slot"):
        assert size == len((text or "").encode()) + 1
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_text[text or ""].add(shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return shard_sizes


@pytest.fixture(scope="module")
def manifest(spark):
    """Skewed manifest in which a third of the rows are duplicates of one document."""
    rng = random.Random(11)
    rows = [
        (n, f"{n % 1800}é" * random.Random(n % 1800).randrange(1, 30))
        for n in range(2000)
    ]
    rows += [(7, "the same" * 10)] * 1000
    rng.shuffle(rows)
    return with_size_and_group(documents(spark, rows))


def test_isolates_oversized_group_and_balances_remaining_shards(manifest, many_tasks):
    sharded = shard_evenly(manifest, 8, lot_size=40).toArrow()
    *other_sizes, largest = sorted(validate_and_measure_shards(sharded).values())
    assert len(sharded) == 3000 and len(other_sizes) == 7 and largest == 81_000
    assert other_sizes[-1] < 1.01 * other_sizes[0]
    assert records(sharded) == records(
        shard_evenly(manifest.repartition(5), 8, lot_size=40)
    )


def test_respects_capacity_with_near_minimal_shard_count(manifest, many_tasks):
    sizes = validate_and_measure_shards(shard_by_capacity(manifest, 2000, lot_size=400))
    *other_sizes, largest = sorted(sizes.values())
    assert (
        set(sizes) == set(range(len(sizes)))
        and largest == 81_000
        and other_sizes[-1] <= 2000
    )
    assert len(other_sizes) <= 1.05 * sum(other_sizes) / 2000 + 1


def test_writes_edge_case_rows_in_slot_order_and_preserves_columns(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, edge_case_documents()))
    write_shards(shard_evenly(with_size_and_group(docs), 4), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert len(validate_and_measure_shards(written)) == 4
    preserved_cols = (
        "doc_id",
        "text",
        "serial",
        "piece",
        "shift",
        "salt",
        "bin",
        "item",
        "a.b",
    )
    assert records(written, *preserved_cols) == records(docs, *preserved_cols)
    slots = [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards/shard=3")).collect()
    ]
    assert slots == sorted(slots)


def test_sample_corpus_is_balanced_across_sixteen_shards(spark, medium_data):
    manifest = queries.shard_manifest(spark, medium_data)
    sizes = dict(manifest.groupBy("shard").sum("size").collect())
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
