"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.operators.lookups import disable_broadcast
from railgauge.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative node, `component`.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    This shrinks any graph by a constant fraction on average, so even a long chain takes O(log n)
    iterations. Each is materialized to scratch tables, so executor loss reruns only the current one.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    labels = None
    for iteration in count():
        merges = materialize(_find_merge_targets(edges, iteration), "merges")
        labels = merges if labels is None else _relabel(labels, "component", merges)
        merged = _relabel(_relabel(edges, "a", merges), "b", merges).filter("a != b")
        remaining = merged.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges = materialize(remaining, "edges")
        if edges.isEmpty():
            return labels


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node: str):
        return F.struct(
            F.xxhash64(F.lit(iteration), node).alias("rank"), F.col(node).alias("node")
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    targets = disable_broadcast(merges.toDF(column, "target"))
    relabelled = df.join(targets, column, "left").withColumn(
        column, F.coalesce("target", column)
    )
    return relabelled.select(*df.columns)
