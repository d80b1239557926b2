"""Run the end-to-end pipeline in one call: API responses to bronze JSON, silver and gold."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.days import ALL_DAYS, DaySet
from railgauge.functions.times import utc_date, utc_hour
from railgauge.marts.notices import with_notices
from railgauge.operators import arrivals
from railgauge.operators.envelopes import response_record_count, drop_invalid_timestamps
from railgauge.operators.rows import union_all
from railgauge.operators.status import CITY_DAY_KEY, CITY_HOUR_KEY
from railgauge.plans.bronze_to_silver import (
    LoadReport,
    load_notices,
    load_status,
    load_weather,
)
from railgauge.plans.gold import update_gold
from railgauge.plans.landing import land_feeds
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.session import run_concurrently
from railgauge.sources.bronze import read_bronze
from railgauge.sources.feeds import FEEDS, FORECAST, Feeds
from railgauge.sources.schemas import WEATHER_MEASURES
from railgauge.storage.gold import GoldZone
from railgauge.storage.scratch import scratch_path
from railgauge.storage.silver import SilverZone

# Default `as_of` cutoff for queries that ingest a full dataset.
INGEST_AS_OF = datetime(2024, 4, 21, tzinfo=UTC)


def ingest_responses(
    responses: DataFrame,
    bronze_root: str,
    silver_root: str,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    feeds: Feeds = FEEDS,
    tables: tuple[str, ...] = ("status", "weather", "notices"),
) -> dict[str, LoadReport]:
    """Land `responses` in bronze, then rebuild the affected silver partitions from bronze files.

    Every stage overwrites its own output, so the call is safe to retry after any interruption.
    """
    spark = responses.sparkSession
    land_feeds(responses, bronze_root, feeds)
    days = _get_response_days(responses)
    if not days:
        return {}
    load_args = (spark, bronze_root, silver_root, days)
    loaders = {
        "status": lambda: load_status(*load_args, rules, feeds.line_status),
        "weather": lambda: load_weather(*load_args, as_of, rules, feeds.forecast),
        "notices": lambda: load_notices(*load_args, feeds.disruptions),
    }
    reports = run_concurrently(spark, *(loaders[table] for table in tables))
    return dict(zip(tables, reports, strict=True))


def ingest_to_gold(
    responses: DataFrame,
    bronze_root: str,
    silver_root: str,
    gold_root: str,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    feeds: Feeds = FEEDS,
) -> DataFrame:
    """Ingest `responses`, update gold and its line overview, and return hours that are not ready.

    Unlike the readiness gate, this publishes every hour; the overview flags those with late or
    missing feeds. The call is safe to retry after any interruption.
    """
    spark = responses.sparkSession
    silver = SilverZone(spark, silver_root)
    gold = GoldZone(spark, gold_root)
    run_concurrently(
        spark,
        lambda: ingest_responses(
            responses, bronze_root, silver_root, as_of, rules, feeds
        ),
        lambda: silver.arrivals.upsert(
            _aggregate_first_arrivals(responses), _merge_arrivals
        ),
    )
    if days := _get_response_days(responses):
        notices_df = drop_invalid_timestamps(silver.notices.read_days(days))
        stale_days = update_gold(spark, silver_root, gold_root, days, rules)
        stale_days = DaySet(
            days | stale_days | DaySet.found_in(notices_df, utc_date("ingested_at"))
        )
        table = gold.line_overview
        table.replace_days(
            stale_days,
            table.cluster(_build_line_overview(silver, gold, stale_days, rules)),
        )
    return arrivals.find_unready_hours(silver.arrivals.read_days(days.span), rules)


def responses_to_silver(
    spark: SparkSession, data_dir: str, as_of: datetime | None = INGEST_AS_OF
) -> DataFrame:
    """Ingest all of `api_responses` and return bronze and silver record counts per city and day."""
    bronze_root = scratch_path(spark, "bronze")
    silver = SilverZone.in_scratch(spark)
    responses = Dataset(spark, data_dir).api_responses()
    ingest_responses(
        responses, bronze_root, silver.root, as_of, tables=("status", "weather")
    )

    sources_with_flags = [
        (read_bronze(spark, bronze_root, FEEDS, ALL_DAYS), ["true AS envelopes"]),
        (
            silver.status.read(),
            ["true AS status_rows", "is_disrupted AS disrupted_rows"],
        ),
        (
            silver.weather.read(),
            ["true AS weather_rows", "is_heavy_rain AS heavy_rain_rows"],
        ),
    ]
    flags_df = union_all(
        df.selectExpr(*CITY_DAY_KEY, *flag_exprs)
        for df, flag_exprs in sources_with_flags
    )
    count_aggs = [
        F.count_if(name).alias(name)
        for name in flags_df.columns
        if name not in CITY_DAY_KEY
    ]
    return flags_df.groupBy(*CITY_DAY_KEY).agg(*count_aggs)


def responses_to_gold(
    spark: SparkSession, data_dir: str, as_of: datetime | None = INGEST_AS_OF
) -> DataFrame:
    """Load `api_responses` to gold; return status, notices, weather and feed state by line-hour."""
    bronze_root, silver_root, gold_root = (
        scratch_path(spark, zone) for zone in ("bronze", "silver", "gold")
    )
    ingest_to_gold(
        Dataset(spark, data_dir).api_responses(),
        bronze_root,
        silver_root,
        gold_root,
        as_of,
    )
    return GoldZone(spark, gold_root).line_overview.read().drop("partition_date")


def _get_response_days(responses: DataFrame) -> DaySet:
    return DaySet.found_in(responses, utc_date("scheduled_at"))


def _aggregate_first_arrivals(responses: DataFrame) -> DataFrame:
    """Find first arrivals among valid responses, including any a rerun overwrote in bronze."""
    is_valid = response_record_count(
        expects_list=F.col("feed") != FORECAST.name
    ).isNotNull()
    valid_df = responses.filter(
        F.col("feed").isin([feed.name for feed in FEEDS]) & is_valid
    )
    hour = utc_hour("scheduled_at")
    day = utc_date("scheduled_at")
    return (
        valid_df.withColumnRenamed("fetched_at", "landed_at")
        .groupBy("city_id", hour.alias("hour_utc"), day.alias("partition_date"))
        .agg(*arrivals.first_arrival_aggs())
    )


def _merge_arrivals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    earliest_aggs = (
        F.min(name).alias(name) for name in arrivals.ARRIVAL_COLUMNS.values()
    )
    return (
        stored.unionByName(incoming)
        .groupBy(*CITY_HOUR_KEY, "partition_date")
        .agg(*earliest_aggs)
    )


def _build_line_overview(
    silver: SilverZone, gold: GoldZone, days: DaySet, rules: Rules
) -> DataFrame:
    notice_filter = F.col("is_valid") & days.holds_instant(F.col("ingested_at"))
    line_hours_df = with_notices(
        gold.line_hours.read_days(days), silver.notices.read().filter(notice_filter)
    )
    weather_columns = [*CITY_HOUR_KEY, *WEATHER_MEASURES, "is_heavy_rain"]
    feed_state = arrivals.feed_state(arrivals.complete_at(), rules)
    return (
        line_hours_df.join(
            gold.weather_hours.read_days(days).select(weather_columns),
            CITY_HOUR_KEY,
            "left",
        )
        .join(
            silver.arrivals.read_days(days).drop("partition_date"),
            CITY_HOUR_KEY,
            "left",
        )
        .withColumns({"feed_state": feed_state, "partition_date": utc_date("hour_utc")})
    )
