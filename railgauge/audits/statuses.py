"""Consistency audits of the line-status feed: rerun differences and line id spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.operators.envelopes import drop_invalid_timestamps
from railgauge.operators.status import OUTCOME_KEPT, LINE, flatten_status_envelopes
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.feeds import SEVERITY_ONLY_FEED
from railgauge.storage.scratch import materialize


def compare_reruns(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare the first and last landed snapshots of each run that has multiple versions.

    Reruns are identified from the headers alone and materialised, so Spark knows their size when
    choosing a join strategy. Only the records of those runs are flattened.
    """
    run_key = ["city_id", "ingested_at"]
    versions = (
        drop_invalid_timestamps(snapshots)
        .select(*run_key, "landed_at", "snapshot_id")
        .distinct()
    )
    runs = versions.groupBy(*run_key).agg(
        F.expr("count(*) AS versions"),
        F.expr("min(struct(landed_at, snapshot_id)).snapshot_id AS first_snapshot_id"),
        F.expr("max(struct(landed_at, snapshot_id)).snapshot_id AS final_snapshot_id"),
    )
    reruns = materialize(runs.filter("versions > 1"), "reruns")

    def min_severity_agg(version: str):
        condition = (
            f"outcome = '{OUTCOME_KEPT}' AND snapshot_id = {version}_snapshot_id"
        )
        return F.expr(f"min(severity) FILTER (WHERE {condition}) AS {version}_severity")

    line_severities = (
        flatten_status_envelopes(snapshots.join(reruns, run_key))
        .groupBy(*reruns.columns, "line_id")
        .agg(min_severity_agg("first"), min_severity_agg("final"))
    )
    first = F.col("first_severity")
    final = F.col("final_severity")
    has_flipped = (first != final) & (
        rules.is_disrupted(first) != rules.is_disrupted(final)
    )
    return line_severities.groupBy(*reruns.columns).agg(
        F.count_if(first.isNull() & final.isNotNull()).alias("lines_added"),
        F.count_if(first.isNotNull() & final.isNull()).alias("lines_removed"),
        F.count_if(first != final).alias("severity_changes"),
        F.count_if(has_flipped).alias("disruption_flips"),
    )


def find_line_id_variants(statuses: DataFrame) -> DataFrame:
    """Find line ids that differ only in case or padding from a more frequent id in the same city.

    All jobs match ids exactly, so each variant splits a line's history across multiple keys.
    """
    variants = statuses.groupBy(*LINE).agg(
        F.expr("count(*) AS status_rows"),
        F.expr("min(ingested_at) AS first_seen"),
        F.expr("max(ingested_at) AS last_seen"),
    )
    line_window = Window.partitionBy("city_id", F.lower(F.trim("line_id")))
    canonical_id = F.first("line_id").over(
        line_window.orderBy(F.desc("status_rows"), "line_id")
    )
    return variants.withColumn("usual_line_id", canonical_id).filter(
        "line_id != usual_line_id"
    )


def rerun_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each status fetch rerun changed, to assess the impact of restating a day."""
    return compare_reruns(Dataset(spark, data_dir).snapshots(SEVERITY_ONLY_FEED))


def line_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List line id variants with the canonical id that each should map to."""
    return find_line_id_variants(Dataset(spark, data_dir).status_rows([]))
