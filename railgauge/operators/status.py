"""Flatten line status envelopes into silver rows and aggregate to one status per line and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.times import utc_hour
from railgauge.operators.envelopes import drop_invalid_timestamps
from railgauge.operators.rows import explode_structs, with_column_evaluated_once
from railgauge.operators.spreading import spread
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources.schemas import LINE_FIELDS, STATUS_FIELDS

LINE = ["city_id", "line_id"]
LINE_HOUR_KEY = [*LINE, "hour_utc"]
CITY_HOUR_KEY = ["city_id", "hour_utc"]
CITY_DAY_KEY = ["city_id", "partition_date"]

OUTCOME_KEPT = "kept"
STATUS_DROP_OUTCOMES = (
    "no_records",
    "no_statuses",
    "null_line_id",
    "null_severity",
    "bad_severity",
)

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"


def parse_severity(text: Column) -> Column:
    """Parse a 32-bit integer with optional sign and surrounding spaces; return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def flatten_status_envelopes(envelopes: DataFrame) -> DataFrame:
    """Flatten parsed envelopes to one row per item, tagged with its validation `outcome`.

    An item is a status, a line without statuses or an envelope without lines.
    """
    flagged = envelopes.withColumn("has_lines", F.array_size("records") > 0)
    lines = explode_structs(
        flagged, "records", {field.name: field.column for field in LINE_FIELDS}
    )
    flagged = lines.withColumn("has_statuses", F.array_size("lineStatuses") > 0)
    items = explode_structs(
        flagged, "lineStatuses", {field.name: field.column for field in STATUS_FIELDS}
    )
    items = with_column_evaluated_once(
        items, "severity", parse_severity(F.col("severity_text"))
    )
    outcome = (
        F.when(~F.col("has_lines").eqNullSafe(True), "no_records")
        .when(~F.col("has_statuses").eqNullSafe(True), "no_statuses")
        .when(F.col("line_id").isNull(), "null_line_id")
        .when(F.col("severity_text").isNull(), "null_severity")
        .when(F.col("severity").isNull(), "bad_severity")
        .otherwise(OUTCOME_KEPT)
    )
    return items.withColumn("outcome", outcome).drop("has_lines", "has_statuses")


def filter_valid_statuses(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep items with a line id and an integer severity, and add `is_disrupted`."""
    return (
        items.filter(F.col("line_id").isNotNull() & F.col("severity").isNotNull())
        .withColumn("is_disrupted", rules.is_disrupted(F.col("severity")))
        .drop("severity_text", "outcome")
    )


def status_rows(envelopes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build silver status rows from parsed envelopes, without normalising text or deduplicating."""
    return filter_valid_statuses(flatten_status_envelopes(envelopes), rules)


def extract_valid_severities(records: Column) -> Column:
    """Return the severities of one envelope's `status_rows` as an array, without exploding it."""
    lines = F.filter(
        records, lambda line: F.isnotnull(line.id) & F.isnotnull(line.lineStatuses)
    )
    raw_severities = F.flatten(lines.lineStatuses).statusSeverity
    return F.array_compact(F.transform(raw_severities, parse_severity))


def line_hours(statuses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each line's worst status per UTC hour, from the latest snapshot containing the line.

    A single aggregation finds both the latest snapshot and its minimum value. Bitwise NOT reverses
    integer sort order, so the smallest (newest first, value) struct holds that minimum.
    """
    newest_first = [
        F.bitwise_not(F.unix_micros("ingested_at")).alias("time"),
        F.bitwise_not("snapshot_id").alias("snapshot"),
    ]
    with_hour = drop_invalid_timestamps(statuses).withColumn(
        "hour_utc", utc_hour("ingested_at")
    )
    hours = (
        spread(with_hour, *CITY_HOUR_KEY)
        .groupBy("hour_utc", *LINE)
        .agg(
            F.min(F.struct(*newest_first, "severity")).alias("worst"),
            F.min(F.struct(*newest_first, F.isnull("mode_name"), "mode_name")).alias(
                "mode"
            ),
        )
    )
    return hours.select(
        *LINE_HOUR_KEY,
        F.bitwise_not("worst.snapshot").alias("snapshot_id"),
        F.timestamp_micros(F.bitwise_not("worst.time")).alias("ingested_at"),
        "mode.mode_name",
        "worst.severity",
        rules.is_disrupted(F.col("worst.severity")).alias("is_disrupted"),
    )


def disruption_count_aggs() -> list[Column]:
    """Return aggregates that count total `line_hours` and `disrupted_hours`."""
    return [
        F.count("*").alias("line_hours"),
        F.count_if("is_disrupted").alias("disrupted_hours"),
    ]


def disruption_sum_aggs() -> list[Column]:
    """Return aggregates that roll up pre-aggregated `line_hours` and `disrupted_hours`."""
    return [F.sum(name).alias(name) for name in ("line_hours", "disrupted_hours")]


def disruption_rate() -> Column:
    return F.try_divide("disrupted_hours", "line_hours")


def aggregate_city_hours(hours: DataFrame) -> DataFrame:
    """Count total and disrupted line-hours per city and hour, which removes skew between cities."""
    return hours.groupBy(*CITY_HOUR_KEY).agg(*disruption_count_aggs())
