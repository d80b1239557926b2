"""CLI commands. Each function's parameters define the options of its command."""

from __future__ import annotations

import inspect
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from railgauge.audits.silver import check_silver
from railgauge.audits.snapshots import audit_rejects
from railgauge.catalog import all_queries
from railgauge.dataset import Dataset
from railgauge.days import ALL_DAYS, DateRange
from railgauge.marts.episodes import find_episodes
from railgauge.models.causes import train_cause_model
from railgauge.models.duration import train_duration_model
from railgauge.models.features import build_feature_table
from railgauge.models.next_hour import train_next_hour_model
from railgauge.models.risk import score_forecast, train_risk_model
from railgauge.operators.joins import with_weather
from railgauge.plans import archive, backfill, bronze_to_silver
from railgauge.plans.compaction import compact_weather
from railgauge.plans.current_status import merge_line_status
from railgauge.plans.decoding import DecodeReport, decode_bronze
from railgauge.plans.end_to_end import ingest_responses, ingest_to_gold
from railgauge.plans.feed_health import AUDITS, publish_audits
from railgauge.plans.gate import run_gated_transforms
from railgauge.plans.gold import update_gold
from railgauge.plans.landing import land_feeds
from railgauge.plans.marts import MARTS, publish_marts
from railgauge.plans.restate import restate_late_days
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.bronze import stream_bronze
from railgauge.sources.feeds import (
    DISRUPTIONS,
    FEEDS,
    FORECAST,
    LINE_STATUS,
    SEVERITY_ONLY_FEED,
    Feeds,
)
from railgauge.storage.gold import GoldZone
from railgauge.storage.silver import SilverZone
from railgauge.streaming.feed_gate import start_feed_gate
from railgauge.streaming.job import StreamJob
from railgauge.streaming.notices import start_notice_publishing
from railgauge.streaming.rain_alerts import start_rain_alerts
from railgauge.streaming.silver import start_status_append, start_weather_upsert
from railgauge.streaming.status_changes import start_status_alerts
from railgauge.streaming.windows import start_disruption_windows

# Streaming job name -> (input feeds, function that starts the job).
STREAMS = {
    "weather": ([FORECAST], start_weather_upsert),
    "windows": ([SEVERITY_ONLY_FEED], start_disruption_windows),
    "status-alerts": ([SEVERITY_ONLY_FEED], start_status_alerts),
    "rain-alerts": ([SEVERITY_ONLY_FEED, FORECAST], start_rain_alerts),
    "notices": (
        [DISRUPTIONS],
        lambda notices_df, job, rules: start_notice_publishing(notices_df, job),
    ),
    "feed-gate": (
        FEEDS,
        lambda *streams, **kwargs: start_feed_gate(
            dict(zip(FEEDS, streams, strict=True)), **kwargs
        ),
    ),
}


def land(
    spark: SparkSession,
    data: str,
    bronze: str,
    days: DateRange = ALL_DAYS,
    feeds: Feeds = FEEDS,
) -> DataFrame:
    """Write the valid responses in `api_responses` to bronze as envelopes."""
    landed_df = land_feeds(
        Dataset(spark, data, days=days).api_responses(), bronze, feeds
    )
    return landed_df.select("city_id", "object_key", "record_count")


def load_status(
    spark: SparkSession,
    bronze: str,
    silver: str,
    days: DateRange,
    feeds: Feeds = FEEDS,
    rules: Rules = DEFAULT_RULES,
) -> bronze_to_silver.LoadReport:
    """Overwrite the given days of the silver status table from bronze JSON."""
    return bronze_to_silver.load_status(
        spark, bronze, silver, days, rules, feeds.line_status
    )


def load_weather(
    spark: SparkSession,
    bronze: str,
    silver: str,
    days: DateRange,
    as_of: datetime | None = None,
    known_at_fetch: bool = False,
    feeds: Feeds = FEEDS,
    rules: Rules = DEFAULT_RULES,
) -> bronze_to_silver.LoadReport:
    """Overwrite the given days of the silver weather table from bronze JSON."""
    return bronze_to_silver.load_weather(
        spark, bronze, silver, days, as_of, rules, feeds.forecast, known_at_fetch
    )


def load_notices(
    spark: SparkSession, bronze: str, silver: str, days: DateRange, feeds: Feeds = FEEDS
) -> bronze_to_silver.LoadReport:
    """Overwrite the given days of the silver notice table from bronze JSON."""
    return bronze_to_silver.load_notices(spark, bronze, silver, days, feeds.disruptions)


def gate(
    spark: SparkSession,
    bronze: str,
    silver: str,
    days: DateRange,
    feeds: Feeds = FEEDS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the three silver loads for hours whose feeds arrived on time, and list skipped hours."""
    return run_gated_transforms(
        spark, bronze, silver, days, None, rules, feeds
    ).skipped_hours


def ingest(
    spark: SparkSession,
    data: str,
    bronze: str,
    silver: str,
    gold: str | None = None,
    days: DateRange = ALL_DAYS,
    as_of: datetime | None = None,
    feeds: Feeds = FEEDS,
    rules: Rules = DEFAULT_RULES,
) -> dict | DataFrame:
    """Ingest `api_responses` to silver; with `gold`, also update gold and list hours not ready."""
    responses_df = Dataset(spark, data, days=days).api_responses()
    if gold:
        return ingest_to_gold(responses_df, bronze, silver, gold, as_of, rules, feeds)
    return ingest_responses(responses_df, bronze, silver, as_of, rules, feeds)


def decode(
    spark: SparkSession, bronze: str, out: str, days: DateRange, feeds: Feeds = FEEDS
) -> DecodeReport:
    """Overwrite the given days of the three snapshot tables from bronze JSON."""
    return decode_bronze(spark, bronze, out, days, feeds)


def backfill_silver(
    spark: SparkSession,
    data: str,
    silver: str,
    days: DateRange,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> dict:
    """Backfill the given days of the status, weather and notice tables from stored snapshots."""
    read_snapshots = Dataset(spark, data).snapshots
    effective_as_of = as_of or datetime.now(UTC)
    return {
        "status": backfill.backfill_status(
            read_snapshots(LINE_STATUS), silver, days, rules
        ),
        "weather": backfill.backfill_weather(
            read_snapshots(FORECAST), silver, days, effective_as_of, rules
        ),
        "notices": backfill.backfill_notices(read_snapshots(DISRUPTIONS), silver, days),
    }


def load_archive(
    spark: SparkSession,
    data: str,
    silver: str,
    days: DateRange,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Upsert observed weather for the given local dates."""
    archive.load_archive(Dataset(spark, data).archive_answers(), silver, days, rules)


def restate(
    spark: SparkSession,
    data: str,
    silver: str,
    loaded_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list:
    """Load one version of each status run, for all days or those changed since the last load."""
    snapshots_df = Dataset(spark, data).snapshots(LINE_STATUS)
    return sorted(restate_late_days(snapshots_df, silver, loaded_at, rules))


def compact(spark: SparkSession, silver: str, days: DateRange) -> None:
    """Drop superseded rows from silver weather partitions and compact their files."""
    compact_weather(spark, silver, days)


def quarantine(
    spark: SparkSession, data: str, silver: str, days: DateRange
) -> DataFrame:
    """Quarantine the records rejected by the status transform and count all records by outcome."""
    return audit_rejects(Dataset(spark, data).snapshots(LINE_STATUS), silver, days)


def audit(
    spark: SparkSession,
    data: str,
    out: str,
    days: DateRange = ALL_DAYS,
    audits: Sequence[str] = tuple(AUDITS),
    rules: Rules = DEFAULT_RULES,
) -> list:
    """Write the feed delivery and data quality reports."""
    return publish_audits(Dataset(spark, data, rules, days=days), out, audits)


def check(spark: SparkSession, silver: str, days: DateRange = ALL_DAYS) -> DataFrame:
    """Run data quality checks on the silver status and weather tables."""
    zone = SilverZone.existing(spark, silver)
    return check_silver(zone.status.read_days(days), zone.weather.read_days(days))


def refresh_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    days: DateRange = ALL_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> list:
    """Incrementally refresh gold from changed silver partitions, and list the rebuilt days."""
    return sorted(update_gold(spark, silver, gold, days, rules))


def merge_current(spark: SparkSession, silver: str, gold: str, days: DateRange) -> None:
    """Merge the given days of silver status into the current line status table."""
    status_df = SilverZone.existing(spark, silver).status.read_days(days)
    merge_line_status(status_df, GoldZone(spark, gold).mart_path("current_line_status"))


def marts(
    spark: SparkSession,
    silver: str,
    gold: str,
    only: Sequence[str] = tuple(MARTS),
    rules: Rules = DEFAULT_RULES,
) -> list:
    """Overwrite the marts under the gold root."""
    return publish_marts(spark, silver, gold, only, rules)


def train_risk(
    spark: SparkSession,
    gold: str,
    model: str,
    cut: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Train and save the model that predicts disruption risk from weather, time and line."""
    zone = GoldZone.existing(spark, gold)
    line_hours_df = with_weather(
        zone.line_hours.read(), zone.weather_hours.read(), rules
    )
    train_risk_model(line_hours_df, cut, model)


def train_next_hour(
    spark: SparkSession,
    silver: str,
    gold: str,
    model: str,
    cut: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Build the feature table, then train and save the next-hour model."""
    line_hours_df = GoldZone.existing(spark, gold).line_hours.read()
    forecasts_df = SilverZone.existing(spark, silver).weather.read()
    train_next_hour_model(
        build_feature_table(line_hours_df, forecasts_df, gold, cut, rules), model, rules
    )


def train_duration(
    spark: SparkSession,
    gold: str,
    model: str,
    cut: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Train and save the disruption duration model."""
    zone = GoldZone.existing(spark, gold)
    episodes_df = find_episodes(zone.line_hours.read())
    train_duration_model(episodes_df, zone.weather_hours.read(), cut, model, rules)


def train_cause(
    spark: SparkSession, silver: str, model: str, out: str, cut: datetime
) -> None:
    """Train and save the cause classifier, and write each reason's cause to a new directory."""
    zone = SilverZone.existing(spark, silver)
    train_cause_model(
        zone.notices.read(), zone.status.read(), cut, model
    ).write.parquet(out)


def score_risk(
    spark: SparkSession,
    silver: str,
    model: str,
    out: str,
    clock: datetime,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write each line's risk scores for the upcoming forecast hours, using a saved risk model.

    A snapshot can be in any date partition, so no partitions are pruned. The timestamp filters are
    pushed down to the scans, which use file statistics to skip irrelevant files.
    """
    zone = SilverZone.existing(spark, silver)
    score_forecast(zone.status.read(), zone.weather.read(), model, out, clock, rules)


def stream_silver(
    spark: SparkSession,
    bronze: str,
    out: str,
    every: str | None = None,
    batch_files: int | None = None,
    feeds: Feeds = FEEDS,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Append line-status files to a silver table as they land."""
    job = StreamJob(spark, out, every)
    documents_df = stream_bronze(spark, bronze, feeds.line_status, batch_files)
    job.wait_for(*start_status_append(documents_df, job, rules))


def stream(
    spark: SparkSession,
    job: str,
    data: str,
    out: str,
    every: str | None = None,
    batch_files: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Start or resume a streaming job on the snapshot tables."""
    stream_job, (input_feeds, start_query) = StreamJob(spark, out, every), STREAMS[job]
    streams = (
        Dataset(spark, data).snapshot_stream(feed, batch_files) for feed in input_feeds
    )
    stream_job.wait_for(start_query(*streams, job=stream_job, rules=rules))


def query(
    spark: SparkSession,
    name: str,
    data: str,
    out: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame | None:
    """Run a query over a whole dataset; preview the result or write it to a new directory."""
    query_fn = all_queries()[name]
    accepts_as_of = "as_of" in inspect.signature(query_fn).parameters
    result_df = (
        query_fn(spark, data, as_of=as_of) if accepts_as_of else query_fn(spark, data)
    )
    return result_df.write.parquet(out) if out else result_df


COMMANDS = (
    land,
    load_status,
    load_weather,
    load_notices,
    gate,
    ingest,
    decode,
    backfill_silver,
    load_archive,
    restate,
    compact,
    quarantine,
    audit,
    check,
    refresh_gold,
    merge_current,
    marts,
    train_risk,
    train_next_hour,
    train_duration,
    train_cause,
    score_risk,
    stream_silver,
    stream,
    query,
)
