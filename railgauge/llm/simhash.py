"""Near-duplicate detection: group documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated before the search. Golay blocking keys generate candidates, whose
distance is then verified. Hot keys are replaced with finer-grained keys, which bounds the number of
comparisons per fingerprint. Each task emits a spanning forest of its edges, so a large group is
never compared or written out pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.llm.batches import slice_batches, use_small_batches, to_utf8_bytes
from railgauge.llm.documents import document_key, earliest_document
from railgauge.llm.golay import MAX_DISTANCE, GolayKeys
from railgauge.llm.joins import lookup, get_shuffle_partitions
from railgauge.operators.components import connected_components
from railgauge.operators.lookups import disable_broadcast, salted_join
from railgauge.operators.rows import get_latest_per_key, unique_column_name
from railgauge.storage.scratch import materialize

# A Golay key probed by more fingerprints than this is treated as a hot key.
MAX_BUCKET_SIZE = 1024
_SHINGLE_BATCH_SIZE = 1 << 16


def compute_fingerprint(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute the signed 64-bit SimHash of a text's word shingles, including repeated shingles.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes (seed 42). Text with fewer than `shingle_size` words is
    a single shingle. Null text or text with no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            yield pa.array(
                [
                    _simhash(text_bytes, shingle_size)
                    for text_bytes in to_utf8_bytes(texts)
                ],
                pa.int64(),
            )

    return fingerprint_texts(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Texts with no words form a regular group. Rows with a null id are grouped but never supply the
    `component_id`, which is null only if every id in the group is null.
    """
    grouped = _with_canonical_documents(docs, shingle_size, max_distance)
    return grouped.selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the full row with the smallest id in each group from `find_near_duplicate_groups`.

    Null ids sort last. Ties between rows with the same id are broken by a content hash.
    """
    grouped = _with_canonical_documents(docs, shingle_size, max_distance)
    key_col = unique_column_name(docs, "document")
    hash_col = unique_column_name(docs, "content")
    canonical_keys = (
        grouped.filter("document = keeper")
        .select(F.col("document").alias(key_col))
        .distinct()
    )
    metadata_hash = F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    keyed = docs.select(
        "*", document_key().alias(key_col), metadata_hash.alias(hash_col)
    )
    deduplicated = get_latest_per_key(keyed, [key_col], [hash_col])
    return deduplicated.join(disable_broadcast(canonical_keys), key_col, "semi").drop(
        key_col, hash_col
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph.

    `fingerprints` must be distinct and materialized.
    """

    def is_neighbor(member: Column) -> Column:
        return F.bit_count(member.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    verified = (
        candidates(fingerprints, max_distance, max_bucket_size)
        .filter(F.exists("members", is_neighbor))
        .select("fingerprint", F.filter("members", is_neighbor).alias("linked"))
    )
    # A fingerprint's keys span many tasks, so group its edges and prune them again.
    by_source = _materialize_spanning_forests(verified).groupBy(
        F.col("a").alias("fingerprint")
    )
    return _materialize_spanning_forests(
        by_source.agg(F.collect_set("b").alias("linked"))
    ).distinct()


def candidates(
    fingerprints: DataFrame,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each `fingerprint` with the `members` of each bucket it probes.

    Every pair within `max_distance` is found in at least one direction. If their Golay key is hot,
    both fall back to finer-grained keys, so `max_bucket_size` affects the cost but not the matches.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances from 0 to {MAX_DISTANCE} bits")
    schema = "key bigint, fingerprint bigint"
    index_keys = fingerprints.mapInArrow(
        partial(_emit_blocking_keys, GolayKeys.homes), schema
    )
    probe_keys = fingerprints.mapInArrow(
        partial(_emit_blocking_keys, GolayKeys.probes), schema
    )
    probe_counts = probe_keys.groupBy("key").count()
    hot_keys = materialize(
        probe_counts.filter(F.col("count") > max_bucket_size).select("key"),
        "crowded-keys",
    )
    join_hot_keys = partial(lookup, table=hot_keys, key="key", spread_by="fingerprint")

    members = F.collect_list("fingerprint").alias("members")
    buckets = disable_broadcast(
        join_hot_keys(index_keys, how="anti").groupBy("key").agg(members)
    )
    regular_candidates = (
        join_hot_keys(probe_keys, how="anti")
        .join(buckets, "key")
        .select("fingerprint", "members")
    )
    hot_key_candidates = (
        _explode_masked_keys(
            join_hot_keys(probe_keys, how="semi").select("fingerprint"), max_distance
        )
        .groupBy("mask", "key")
        .agg(members)
        .filter(F.size("members") > 1)
        .select(F.explode("members").alias("fingerprint"), "members")
    )
    return regular_candidates.union(hot_key_candidates)


def _materialize_spanning_forests(adjacency: DataFrame) -> DataFrame:
    """Materialize spanning forests before any shuffle, as a task retry may pick different edges."""
    return materialize(
        adjacency.mapInArrow(_build_spanning_forests, "a bigint, b bigint"), "forests"
    )


def _explode_masked_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit a blocking `key` for each `mask` covering `max_distance` of the 16 hex digits.

    A distance of 3 gives 560 keys. Each masks 12 bits, so at most 4096 fingerprints can share a
    key, regardless of the corpus.
    """
    digit_sets = combinations(range(16), max_distance)
    masks = np.array(
        [sum(0xF << 4 * digit for digit in digits) for digits in digit_sets], np.uint64
    )
    return (
        fingerprints.repartition(get_shuffle_partitions(fingerprints), "fingerprint")
        .distinct()
        .withColumn("mask", F.explode(F.lit(masks.view(np.int64))))
        .withColumn("key", F.col("fingerprint").bitwiseOR(F.col("mask")))
    )


def _with_canonical_documents(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and its group's canonical key (`keeper`)."""
    use_small_batches(docs.sparkSession)
    hashed = docs.select(
        document_key().alias("document"),
        compute_fingerprint("text", shingle_size).alias("fingerprint"),
    )
    fingerprinted = materialize(hashed, "fingerprints")
    first_docs = fingerprinted.groupBy("fingerprint").agg(
        earliest_document(F.col("document")).alias("first")
    )
    distinct = materialize(first_docs, "distinct-fingerprints")
    edges = build_similarity_edges(distinct.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected = distinct.join(disable_broadcast(components), "fingerprint")
    connected = materialize(connected, "linked-fingerprints")
    canonical_docs = connected.groupBy("component").agg(
        earliest_document(F.col("first")).alias("leader")
    )
    with_canonical = salted_join(
        disable_broadcast(connected.drop("first")),
        canonical_docs,
        "component",
        "fingerprint",
    )
    canonical_lookup = distinct.join(
        disable_broadcast(with_canonical), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", "first").alias("keeper"))
    return salted_join(
        disable_broadcast(fingerprinted), canonical_lookup, "fingerprint", "document"
    )


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(42)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _emit_blocking_keys(
    keys_of: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    golay = GolayKeys()
    for batch in batches:
        for keys, fingerprints in keys_of(golay, batch["fingerprint"].to_numpy()):
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each fingerprint to the smallest in its connected component, per batch."""
    for batch in batches:
        sources = batch["fingerprint"].take(batch["linked"].value_parent_indices())
        endpoints = np.stack([sources.to_numpy(), batch["linked"].flatten().to_numpy()])
        nodes, edges = np.unique(endpoints, return_inverse=True)
        root = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while (root != root[root]).any():
                root = root[root]
            edges = root[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_child = nodes != nodes[root]
        yield pa.record_batch({"a": nodes[is_child], "b": nodes[root[is_child]]})
