"""A directory of input tables and the base views that queries build on."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.days import ALL_DAYS, Days
from railgauge.functions.times import instant_literal
from railgauge.operators import arrivals, joins, notices, status, weather
from railgauge.operators.envelopes import (
    filter_by_folder_date,
    parse_snapshots,
    drop_invalid_timestamps,
)
from railgauge.rules import DEFAULT_RULES, Rules
from railgauge.sources import schemas
from railgauge.sources.feeds import (
    DISRUPTIONS,
    FEEDS,
    FORECAST,
    Feed,
    build_line_status_feed,
)
from railgauge.sources.streams import stream_parquet

# Default as-of time for queries that rebuild silver weather, fixed so results are comparable.
HISTORY_AS_OF = datetime(2025, 1, 1, tzinfo=UTC)
# Default cutoff for splitting history into train and test sets, or initial and incremental loads.
HISTORY_CUTOFF = datetime(2024, 3, 31, tzinfo=UTC)


@dataclass(frozen=True)
class Dataset:
    """Lazy views over the tables at `<data_dir>/<name>.parquet`, each a file or a directory."""

    spark: SparkSession
    data_dir: str
    rules: Rules = DEFAULT_RULES
    # If set, forecast hours after this timestamp are excluded.
    as_of: datetime | None = None
    # If set, the views include only snapshots ingested before this timestamp.
    known_before: datetime | None = None
    # Filters requests by scheduled date, bronze files by landing date and snapshots by partition
    # date. The archive is always read in full.
    days: Days = ALL_DAYS

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def api_responses(self) -> DataFrame:
        responses_df = self._read("api_responses", schemas.API_RESPONSES_SCHEMA)
        return responses_df.filter(self.days.holds_instant(F.col("scheduled_at")))

    def bronze_files(self) -> DataFrame:
        files_df = self._read("bronze_files", schemas.BRONZE_FILES_SCHEMA)
        return files_df.filter(self.days.holds_instant(F.col("landed_at")))

    def archive_answers(self) -> DataFrame:
        return self._read("weather_archive", schemas.RAW_WEATHER_ARCHIVE_SCHEMA)

    def snapshots(self, feed: Feed) -> DataFrame:
        """Return a feed's parsed envelopes, including redeliveries."""
        raw_df = self._read(feed.snapshot_table, schemas.snapshots(feed.records_type))
        parsed_df = parse_snapshots(filter_by_folder_date(raw_df, self.days))
        if self.known_before is None:
            return parsed_df
        return parsed_df.filter(
            F.col("ingested_at") < instant_literal(self.known_before)
        )

    def snapshot_stream(self, feed: Feed, batch_files: int | None = None) -> DataFrame:
        """Stream a feed's parsed envelopes from the files of its snapshot table."""
        path = self.path(feed.snapshot_table)
        schema = schemas.snapshots(feed.records_type)
        return parse_snapshots(stream_parquet(self.spark, path, schema, batch_files))

    def deliveries(self) -> DataFrame:
        """Return every delivered snapshot of the three feeds, without its records."""
        return arrivals.deliveries({feed: self.snapshots(feed) for feed in FEEDS})

    def status_rows(
        self, detail_columns: Collection[str] = schemas.STATUS_DETAILS
    ) -> DataFrame:
        """Return silver status rows, reading only the requested detail columns."""
        return status.status_rows(
            self.snapshots(build_line_status_feed(detail_columns)), self.rules
        )

    def line_hours(self) -> DataFrame:
        """Return one status per city, line and UTC hour."""
        return status.line_hours(self.status_rows(["mode_name"]), self.rules)

    def notices(self) -> DataFrame:
        """Return valid notices from snapshots with a valid timestamp, including redeliveries."""
        return notices.notice_rows(
            drop_invalid_timestamps(self.snapshots(DISRUPTIONS))
        ).filter("is_valid")

    def weather_rows(self) -> DataFrame:
        """Return silver weather rows, including those from redelivered snapshots."""
        return self._weather_rows(self.snapshots(FORECAST))

    def distinct_weather_rows(self, known_at_fetch: bool = False) -> DataFrame:
        """Return silver weather rows, deduplicated by snapshot and position."""
        as_of = self.as_of and instant_literal(self.as_of)
        return weather.distinct_weather_rows(
            self.snapshots(FORECAST), as_of, self.rules, known_at_fetch
        )

    def unsuperseded_weather_rows(self) -> DataFrame:
        """Return silver weather rows from forecasts that may contain an hour's latest value."""
        return self._weather_rows(
            weather.drop_superseded_forecasts(self.snapshots(FORECAST))
        )

    def weather_hours(self) -> DataFrame:
        """Return the latest weather per city and UTC hour."""
        return weather.get_latest_weather(self.unsuperseded_weather_rows())

    def archive_hours(self) -> DataFrame:
        """Return the observed weather per city and UTC hour."""
        return weather.get_latest_archive_entries(
            weather.flatten_archive_responses(self.archive_answers(), self.rules)
        )

    def status_weather(self) -> DataFrame:
        """Return line-hours enriched with the latest weather and calendar features."""
        return joins.with_weather(self.line_hours(), self.weather_hours(), self.rules)

    def _weather_rows(self, envelopes_df: DataFrame) -> DataFrame:
        as_of = self.as_of and instant_literal(self.as_of)
        return weather.weather_rows(envelopes_df, as_of, self.rules)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
