"""Connected components of lines, linked by the similarity of their disrupted hours.

The output has one row per line, so the full edge list is never built. Four exact optimizations
keep the work close to the output size when many lines are disrupted at once:

1. Deduplicate lines with identical disrupted hours into one *pattern*.
2. Apply prefix filtering: similar patterns share one of their rarest hours, so search only those.
3. Compare each pattern with one pivot per prefix hour, which connects most of a dense cluster.
4. Compare the remaining candidate pairs only if they are still in different components.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.functions.times import to_epoch_hour
from railgauge.operators.components import connected_components
from railgauge.operators.lookups import disable_broadcast
from railgauge.operators.status import LINE
from railgauge.storage.scratch import materialize

_CITY_HOUR_KEY = ["city_id", "hour"]


def group_lines(
    line_hours: DataFrame, min_shared_hours: int = 3, min_jaccard: float = 0.25
) -> DataFrame:
    """Label each line with the minimum line id and the size of its connected component.

    Two lines in a city have an edge if they share at least `min_shared_hours` disrupted hours and
    the Jaccard similarity of their disrupted hours is at least `min_jaccard`.
    """
    disrupted_hour = F.when(F.col("is_disrupted"), to_epoch_hour("hour_utc"))
    lines = line_hours.groupBy(*LINE).agg(
        F.sort_array(F.collect_set(disrupted_hour)).alias("hours")
    )
    lines = materialize(lines, "disrupted-hours")
    by_pattern = lines.filter(F.size("hours") >= min_shared_hours).groupBy(
        "city_id", "hours"
    )
    patterns = by_pattern.agg(
        F.min(F.struct(*LINE)).alias("pattern"), F.count("*").alias("lines")
    )
    patterns = materialize(patterns, "patterns")
    rare_hours = materialize(
        _select_rarest_hours(patterns, min_shared_hours, min_jaccard), "rare-hours"
    )

    def find_edges(pairs: DataFrame) -> DataFrame:
        return _filter_similar_pairs(pairs, patterns, min_shared_hours, min_jaccard)

    pivot_components = connected_components(
        find_edges(_generate_pivot_pairs(rare_hours))
    )
    labelled_hours = materialize(
        _relabel_components(
            rare_hours.withColumn("label", F.col("pattern")), pivot_components
        ),
        "labels",
    )
    cross_edges = (
        find_edges(_generate_cross_label_pairs(labelled_hours))
        .select("label_a", "label_b")
        .distinct()
    )
    merged_components = connected_components(cross_edges.toDF("a", "b"))

    labelled_patterns = reduce(
        _relabel_components,
        [pivot_components, merged_components],
        patterns.withColumn("label", F.col("pattern")),
    )
    groups = labelled_patterns.groupBy("label").agg(
        F.min("pattern.line_id").alias("group_id"), F.sum("lines").alias("group_size")
    )
    pattern_groups = labelled_patterns.join(disable_broadcast(groups), "label")
    return lines.join(
        disable_broadcast(pattern_groups), ["city_id", "hours"], "left"
    ).selectExpr(
        *LINE,
        "coalesce(group_id, line_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def line_disruption_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of lines linked directly or transitively by shared disruptions."""
    return group_lines(Dataset(spark, data_dir).line_hours())


def _select_rarest_hours(
    patterns: DataFrame, min_shared_hours: int, min_jaccard: float
) -> DataFrame:
    """Select each pattern's least frequent hours for prefix filtering.

    If a match requires n shared hours, at least one must lie outside the n - 1 most frequent.
    """
    pattern_hours = patterns.select(
        "city_id", "pattern", F.explode("hours").alias("hour")
    )
    hour_frequencies = pattern_hours.groupBy(*_CITY_HOUR_KEY).agg(
        F.count("*").alias("crowd")
    )
    ranked = (
        pattern_hours.join(disable_broadcast(hour_frequencies), _CITY_HOUR_KEY)
        .groupBy("city_id", "pattern")
        .agg(
            F.sort_array(F.collect_list(F.struct("crowd", "hour")))["hour"].alias(
                "hours"
            )
        )
        .withColumn("size", F.size("hours"))
    )
    min_overlap = F.greatest(
        F.floor(min_jaccard * F.col("size")), F.lit(min_shared_hours)
    ).cast("int")
    prefix = F.slice("hours", 1, F.col("size") - min_overlap + 1)
    return ranked.select("city_id", "pattern", "size", F.explode(prefix).alias("hour"))


def _generate_pivot_pairs(rare_hours: DataFrame) -> DataFrame:
    pivots = rare_hours.groupBy(*_CITY_HOUR_KEY).agg(
        F.min(F.struct("size", "pattern")).alias("least")
    )
    return (
        rare_hours.join(disable_broadcast(pivots), _CITY_HOUR_KEY)
        .selectExpr(
            "pattern AS a",
            "size AS size_a",
            "least.pattern AS b",
            "least.size AS size_b",
        )
        .filter("a != b")
    )


def _generate_cross_label_pairs(labelled_hours: DataFrame) -> DataFrame:
    """Generate candidate pairs that share a prefix hour but have different component labels.

    Joining to each hour's distinct labels first avoids enumerating pairs within a component.
    """
    left, right = (
        labelled_hours.selectExpr(
            *_CITY_HOUR_KEY,
            f"pattern AS {side}",
            f"size AS size_{side}",
            f"label AS label_{side}",
        )
        for side in "ab"
    )
    labels = right.select(*_CITY_HOUR_KEY, "label_b").distinct()
    candidates = left.join(disable_broadcast(labels), _CITY_HOUR_KEY).filter(
        "label_a < label_b"
    )
    return candidates.join(disable_broadcast(right), [*_CITY_HOUR_KEY, "label_b"]).drop(
        *_CITY_HOUR_KEY
    )


def _filter_similar_pairs(
    pairs: DataFrame, patterns: DataFrame, min_shared_hours: int, min_jaccard: float
) -> DataFrame:
    pairs = pairs.filter(
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= min_jaccard
    )
    pairs = pairs.distinct()
    for side in "ab":
        pattern_hours = patterns.selectExpr(
            f"pattern AS {side}", f"hours AS hours_{side}"
        )
        pairs = pairs.join(disable_broadcast(pattern_hours), side)
    overlap = F.size(F.array_intersect("hours_a", "hours_b"))
    jaccard = overlap / (F.col("size_a") + F.col("size_b") - overlap)
    return pairs.filter((overlap >= min_shared_hours) & (jaccard >= min_jaccard))


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    label_mapping = disable_broadcast(components.withColumnRenamed("node", "label"))
    joined = rows.join(label_mapping, "label", "left")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )
