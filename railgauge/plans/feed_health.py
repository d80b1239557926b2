"""Publish feed delivery and data quality audits of selected days for on-call engineers."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from railgauge.audits.bronze import check_files, profile_json_fields
from railgauge.audits.delivery import (
    check_freshness,
    find_gaps,
    check_hourly_readiness,
    summarise_delays,
    summarise_retries,
)
from railgauge.audits.snapshots import check_record_counts, profile_arrays
from railgauge.audits.statuses import compare_reruns, find_line_id_variants
from railgauge.audits.weather import find_outliers
from railgauge.dataset import Dataset
from railgauge.sources.feeds import DISRUPTIONS, FORECAST, SEVERITY_ONLY_FEED
from railgauge.storage.reports import publish

AUDITS: dict[str, Callable[[Dataset], DataFrame]] = {
    # Delivery checks
    "feed_freshness": lambda dataset: check_freshness(dataset.deliveries()),
    "feed_gaps": lambda dataset: find_gaps(dataset.deliveries()),
    "feed_readiness": lambda dataset: check_hourly_readiness(
        dataset.deliveries(), dataset.rules
    ),
    "fetch_retry_summary": lambda dataset: summarise_retries(dataset.api_responses()),
    "landing_delay_quantiles": lambda dataset: summarise_delays(dataset.deliveries()),
    # Data quality checks
    "bronze_file_audit": lambda dataset: check_files(dataset.bronze_files()),
    "bronze_schema_drift": lambda dataset: profile_json_fields(dataset.bronze_files()),
    "line_id_variants": lambda dataset: find_line_id_variants(dataset.status_rows([])),
    "record_count_audit": lambda dataset: check_record_counts(
        {feed: dataset.snapshots(feed) for feed in (SEVERITY_ONLY_FEED, DISRUPTIONS)}
    ),
    "rerun_differences": lambda dataset: compare_reruns(
        dataset.snapshots(SEVERITY_ONLY_FEED), dataset.rules
    ),
    "weather_array_audit": lambda dataset: profile_arrays(dataset.snapshots(FORECAST)),
    "weather_suspect_values": lambda dataset: find_outliers(dataset.weather_hours()),
}


def publish_audits(
    dataset: Dataset, root: str, names: Iterable[str] = tuple(AUDITS)
) -> list[str]:
    """Audit the dataset's days, overwrite the named reports under `root` and return their paths."""
    return publish(dataset.spark, root, names, lambda name: AUDITS[name](dataset))
