"""Analysis of free-text disruption reasons: heavy hitters, cardinality estimates and term lift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import HISTORY_AS_OF, Dataset
from railgauge.days import ALL_DAYS, Days
from railgauge.functions.times import utc_hour, week_start
from railgauge.operators.envelopes import drop_invalid_timestamps
from railgauge.operators.rows import union_all
from railgauge.operators.status import CITY_HOUR_KEY, LINE, LINE_HOUR_KEY
from railgauge.storage.gold import GoldZone
from railgauge.storage.scratch import materialize

# A sketch has 2^14 buckets: at most 16 KB, with a standard error under one percent.
SKETCH_LOG_BUCKETS = 14

# Sentinel term for the total across all cases. Real terms are never empty, so it cannot collide.
_ALL_CASES_TERM = ""
_REASON_BUCKETS = 1 << 14


def filter_disruptions_with_reason(statuses: DataFrame) -> DataFrame:
    """Return the disrupted silver rows with a non-null reason."""
    return statuses.filter("is_disrupted AND reason IS NOT NULL")


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase sequences of Unicode letters."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.array_distinct(F.transform(tokens, lambda token: F.lower(token)))


def find_frequent_reasons(statuses: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return reasons that account for at least `min_percent` of disrupted rows with a reason.

    The first pass counts rows per hash bucket of the reason. A frequent reason must fall in a
    frequent bucket, and there are at most 100 / `min_percent` of those. The second pass shuffles
    only the reasons in those buckets and counts them exactly.
    """
    reasons = filter_disruptions_with_reason(statuses).select(
        "reason", F.pmod(F.xxhash64("reason"), F.lit(_REASON_BUCKETS)).alias("bucket")
    )
    bucket_counts = dict(reasons.groupBy("bucket").count().collect())
    total = sum(bucket_counts.values())
    frequent_buckets = [
        bucket
        for bucket, count in bucket_counts.items()
        if count * 100 >= total * min_percent
    ]
    return (
        reasons.filter(F.col("bucket").isin(frequent_buckets))
        .groupBy("reason")
        .agg(
            F.count("*").alias("estimated_rows"),
            F.lit(total).cast("long").alias("total_rows"),
        )
        .filter(F.col("estimated_rows") * 100 >= total * min_percent)
    )


def store_message_sketches(statuses: DataFrame, gold_root: str, days: Days) -> None:
    """Write one HyperLogLog sketch of messages per day. A message is a (line, reason) pair."""
    table = GoldZone(statuses.sparkSession, gold_root).message_sketches
    disruptions = filter_disruptions_with_reason(statuses).filter(
        days.holds_date(F.col("partition_date"))
    )
    sketches = disruptions.groupBy("partition_date").agg(
        F.count("*").alias("status_rows"),
        F.hll_sketch_agg(F.xxhash64(*LINE, "reason"), SKETCH_LOG_BUCKETS).alias(
            "sketch"
        ),
    )
    table.replace_days(days, sketches)


def estimate_distinct_messages(sketches: DataFrame) -> DataFrame:
    """Estimate distinct message counts per day, per week and overall by merging daily sketches."""
    aggs = [
        F.sum("status_rows").alias("status_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("messages"),
    ]
    by_level = {
        "day": sketches.groupBy(F.col("partition_date").alias("period_start")).agg(
            *aggs
        ),
        "week": sketches.groupBy(
            week_start("partition_date").alias("period_start")
        ).agg(*aggs),
        "all": sketches.agg(F.min("partition_date").alias("period_start"), *aggs),
    }
    estimates = (
        df.select(F.lit(level).alias("level"), "*") for level, df in by_level.items()
    )
    return union_all(estimates).filter("status_rows > 0")


def compute_term_rain_lift(
    statuses: DataFrame, weather_hours: DataFrame, min_cases: int = 5
) -> DataFrame:
    """Compute wet and dry case counts and heavy rain `lift` per term.

    A case is a disrupted line-hour with a reason and weather data; it is wet if there was heavy
    rain. `lift` is the term's share of wet cases divided by the overall share.
    """
    disruptions = drop_invalid_timestamps(filter_disruptions_with_reason(statuses))
    case_reasons = (
        disruptions.select(*LINE, utc_hour("ingested_at").alias("hour_utc"), "reason")
        .distinct()
        .join(weather_hours.select(*CITY_HOUR_KEY, "is_heavy_rain"), CITY_HOUR_KEY)
    )
    term_counts = materialize(
        _count_cases(materialize(case_reasons, "wordings")), "term-counts"
    )
    case_count = F.expr("wet_cases + dry_cases")
    is_total = F.col("term") == _ALL_CASES_TERM
    wet_share = F.col("wet_cases") / case_count
    baseline_share = term_counts.filter(is_total).select(wet_share).scalar()
    frequent_terms = term_counts.filter(~is_total & (case_count >= min_cases))
    return frequent_terms.withColumn("lift", F.try_divide(wet_share, baseline_share))


def frequent_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disruption reasons with a relative frequency of at least one percent."""
    return find_frequent_reasons(Dataset(spark, data_dir).status_rows(["reason"]))


def distinct_reasons_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sketches and estimate the number of distinct disruption messages per period."""
    gold = GoldZone.in_scratch(spark)
    store_message_sketches(
        Dataset(spark, data_dir).status_rows(["reason"]), gold.root, ALL_DAYS
    )
    return estimate_distinct_messages(gold.message_sketches.read())


def reason_terms_in_rain(
    spark: SparkSession, data_dir: str, as_of: datetime | None = HISTORY_AS_OF
) -> DataFrame:
    """Return the terms in disruption reasons, scored by their association with heavy rain."""
    dataset = Dataset(spark, data_dir, as_of=as_of)
    return compute_term_rain_lift(
        dataset.status_rows(["reason"]), dataset.weather_hours()
    )


def _count_cases(case_reasons: DataFrame) -> DataFrame:
    """Count the wet and dry cases that contain each term in any of their reasons.

    Most cases have a single reason that repeats across hours. These are pre-aggregated to avoid
    tokenizing the same text for every hour. Cases with multiple reasons keep their own key, so a
    term shared by those reasons is counted once per case.
    """
    multi_reason_cases = (
        case_reasons.groupBy(*LINE_HOUR_KEY).count().filter("count > 1")
    )
    case_keys = multi_reason_cases.select(
        *LINE_HOUR_KEY, F.struct(*LINE_HOUR_KEY).alias("reworded_case")
    )
    return (
        case_reasons.join(case_keys, LINE_HOUR_KEY, "left")
        .groupBy("reworded_case", "is_heavy_rain", "reason")
        .agg(F.expr("count(*) AS cases"))
        .withColumn(
            "term", F.explode(F.array_append(extract_terms("reason"), _ALL_CASES_TERM))
        )
        .groupBy("reworded_case", "is_heavy_rain", "term")
        .agg(F.expr("if(reworded_case IS NULL, sum(cases), 1) AS cases"))
        .groupBy("term")
        .agg(
            F.expr("sum(if(is_heavy_rain, cases, 0)) AS wet_cases"),
            F.expr("sum(if(is_heavy_rain, 0, cases)) AS dry_cases"),
        )
    )
