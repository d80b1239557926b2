"""Disruption notice lifecycles and reconciliation against line statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.functions.times import add_hours, to_epoch_hour, utc_hour
from railgauge.marts.episodes import find_episodes
from railgauge.operators.lookups import disable_broadcast, salted_join
from railgauge.operators.status import LINE, LINE_HOUR_KEY
from railgauge.sources.feeds import DISRUPTIONS
from railgauge.storage.scratch import materialize


def build_notice_lifecycles(notices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build one lifecycle row per city and notice.

    `is_open` is true if the notice appears in the city's latest valid snapshot.
    """
    lifecycles = notices.groupBy("city_id", "notice_id").agg(
        F.expr("min(ingested_at) AS first_seen"),
        F.expr("count(DISTINCT snapshot_id) AS snapshots"),
        F.expr("count(DISTINCT description) AS wordings"),
        F.expr(
            "max(struct(ingested_at, snapshot_id, position, category, description)) AS last"
        ),
    )
    polls_by_city = snapshots.filter("records IS NOT NULL").groupBy("city_id")
    last_polls = polls_by_city.agg(F.max("ingested_at").alias("last_poll"))
    joined = salted_join(
        materialize(lifecycles, "notice-lives"), last_polls, "city_id", "notice_id"
    )
    return joined.selectExpr(
        "city_id",
        "notice_id",
        "first_seen",
        "last.ingested_at AS last_seen",
        "snapshots",
        "wordings",
        "last.category",
        "last.description",
        "last.ingested_at = last_poll AS is_open",
    )


def extract_line_mentions(notices: DataFrame) -> DataFrame:
    """Return one row per notice, affected line and UTC hour in which the notice was ingested."""
    return notices.select(
        "city_id",
        F.explode("affected_lines").alias("line_id"),
        utc_hour("ingested_at").alias("hour_utc"),
        "notice_id",
    ).distinct()


def with_notices(line_hours: DataFrame, notices: DataFrame) -> DataFrame:
    """Full outer join line-hours to notices, adding `notice_ids` and an `agreement` category."""
    agreement_sql = """
        CASE WHEN notice_ids IS NULL THEN if(is_disrupted, 'status_only', 'neither')
             WHEN is_disrupted THEN 'both'
             ELSE 'notice_only' END
    """
    notice_ids = F.sort_array(F.collect_list("notice_id")).alias("notice_ids")
    notice_hours = (
        extract_line_mentions(notices).groupBy(*LINE_HOUR_KEY).agg(notice_ids)
    )
    return line_hours.join(notice_hours, LINE_HOUR_KEY, "full").withColumns(
        {
            "agreement": F.expr(agreement_sql),
            "notice_ids": F.coalesce("notice_ids", F.array()),
        }
    )


def reconcile_notices(line_hours: DataFrame, notices: DataFrame) -> DataFrame:
    """Return line-hours with a disruption, a notice or both, classified by `agreement`."""
    reconciled = with_notices(line_hours, notices).filter("agreement != 'neither'")
    notice_count_sql = "bigint(size(notice_ids)) AS notices"
    return reconciled.selectExpr(
        *LINE_HOUR_KEY, "agreement", "severity", notice_count_sql
    )


def compute_lead_times(episodes: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the earliest notice active for the line during each episode, with its lead time.

    `lead_hours` is negative if the notice first appeared after the episode started, and null if
    no notice matched.
    """
    announced_at = F.min("hour_utc").over(Window.partitionBy(*LINE, "notice_id"))
    active_notices = extract_line_mentions(notices).withColumn(
        "notice", F.struct(announced_at.alias("announced"), "notice_id")
    )
    hour_offsets = F.expr("explode(sequence(0, duration_hours - 1))")
    joined = (
        episodes.withColumn("offset", hour_offsets)
        .withColumn("hour_utc", add_hours("start_hour", F.col("offset")))
        .join(disable_broadcast(active_notices), LINE_HOUR_KEY, "left")
    )
    episode_keys = [*LINE, "start_hour", "duration_hours"]
    earliest_notices = joined.groupBy(*episode_keys).agg(
        F.min("notice").alias("notice")
    )
    lead_hours = to_epoch_hour("start_hour") - to_epoch_hour("notice.announced")
    return earliest_notices.select(
        *episode_keys, "notice.notice_id", lead_hours.alias("lead_hours")
    )


def notice_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per notice with its lifetime, distinct description count and latest text."""
    dataset = Dataset(spark, data_dir)
    return build_notice_lifecycles(dataset.notices(), dataset.snapshots(DISRUPTIONS))


def notice_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-hours classified as having a disruption only, a notice only or both."""
    dataset = Dataset(spark, data_dir)
    return reconcile_notices(dataset.line_hours(), dataset.notices())


def notice_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notice lead time for each disruption episode, or null if it had no notice."""
    dataset = Dataset(spark, data_dir)
    return compute_lead_times(find_episodes(dataset.line_hours()), dataset.notices())
