"""Readers for the bronze zone.

A bronze root is either a directory with any mix of the first two layouts, or a file table:

* **hour files**: `<root>/<prefix>/year=/month=/day=/hour=/part-*`, one envelope per line and many
  cities per file. The landing job writes this layout because it minimises the file count.
* **loose files**: `<root>/city_id=<id>/<object key>`, one (possibly multiline) envelope per file,
  as written by a fetcher that uploads each response separately. Single-city deployments may omit
  the city directory.
* **file table**: a root named `*.parquet` with one row per stored file, used to archive loose
  files.

All yield the same *document* schema: `file_id`, `city_id`, `object_key`, `landed_at`, `body` and
`partition_date`. Only file tables store a `file_id`; the other layouts derive it from a hash.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.days import ALL_DAYS, Days
from railgauge.functions.object_keys import day_folder, key_date
from railgauge.operators.envelopes import with_envelope_header
from railgauge.sources import schemas
from railgauge.sources.feeds import FEEDS, Feed
from railgauge.sources.streams import file_stream_reader, stream_parquet
from railgauge.storage.folder import Folder

DOCUMENT_COLUMNS = ("file_id", "city_id", "object_key", "landed_at", "body")
# Default `city_id` for loose files outside a city directory.
ONLY_CITY = 0

_CITY_FOLDER_GLOB = "city_id=*"
_HOUR_FILE_GLOB = "part-*.txt*"
_LOOSE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}
_HOUR_FILE_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": _HOUR_FILE_GLOB}


def read_bronze(
    spark: SparkSession, bronze_root: str, feeds: Sequence[Feed], days: Days
) -> DataFrame:
    """Read the bronze documents for the given feeds and days.

    Only those days' partitions are listed and read. A day without files yields no rows, but the
    root itself must exist.
    """
    documents = _filter_feed_documents(
        scan_bronze_files(spark, bronze_root, feeds, days), feeds
    )
    return documents.filter(days.holds_date(F.col("partition_date")))


def scan_bronze_files(
    spark: SparkSession, bronze_root: str, feeds: Sequence[Feed], days: Days
) -> DataFrame:
    """Return every file `read_bronze` scans, which may include non-feed files and other days."""
    root = Folder(spark, bronze_root).require()
    return (_read_file_table if _is_file_table(root) else _read_folders)(
        root, feeds, days
    )


def stream_bronze(
    spark: SparkSession,
    bronze_root: str,
    feed: Feed,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a feed's documents from a file table or from loose files.

    Hour files are rejected because landing rewrites them and a stream would treat them as new.
    """
    root = Folder(spark, bronze_root)
    if _is_file_table(root):
        documents = stream_parquet(
            spark, root.path, schemas.BRONZE_FILES_SCHEMA, files_per_batch
        )
    elif root.holds(f"{feed.prefix}/year=*/month=*/day=*/hour=*/{_HOUR_FILE_GLOB}"):
        raise ValueError(
            f"{root.path} holds landed hour files, which cannot be followed as a stream; "
            "load them by day, or decode them into snapshot tables and follow those"
        )
    else:
        path_glob = f"{root.path}/{{{feed.prefix},{_CITY_FOLDER_GLOB}/{feed.prefix}}}/*"
        reader = file_stream_reader(spark, files_per_batch).option(
            "pathGlobFilter", "*.json"
        )
        documents = _with_file_id(
            _loose_files_to_documents(
                reader.text(path_glob, **_LOOSE_FILE_OPTIONS), [feed]
            )
        )
    return _filter_feed_documents(documents, [feed])


def _is_file_table(root: Folder) -> bool:
    return root.name.endswith(".parquet")


def _filter_feed_documents(documents: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Keep JSON files one directory below a feed's day partition and add `partition_date`."""
    partition_date = key_date(F.col("object_key"), [feed.prefix for feed in feeds])
    dated_df = documents.select(
        *DOCUMENT_COLUMNS, partition_date.alias("partition_date")
    )
    return dated_df.filter(F.col("partition_date").isNotNull())


def _read_file_table(root: Folder, feeds: Sequence[Feed], days: Days) -> DataFrame:
    def is_in_key_range(feed: Feed) -> Column:
        # Zero-padded keys sort by date, so this range prunes row groups. "0" sorts right after "/".
        lower_bound = day_folder(feed.prefix, days.span.start or date.min) + "/"
        upper_bound = day_folder(feed.prefix, days.span.end or date.max) + "0"
        return F.col("object_key").between(lower_bound, upper_bound)

    files = root.spark.read.schema(schemas.BRONZE_FILES_SCHEMA).parquet(root.path)
    if days == ALL_DAYS and len(feeds) == len(FEEDS):
        return files
    return files.filter(reduce(operator.or_, map(is_in_key_range, feeds)))


def _read_folders(root: Folder, feeds: Sequence[Feed], days: Days) -> DataFrame:
    if days.span.is_bounded:
        patterns = [day_folder(feed.prefix, day) for feed in feeds for day in days]
    else:
        patterns = [f"{feed.prefix}/year=*" for feed in feeds]
    shared_paths, city_paths = (
        [(base_dir / pattern).path for pattern in patterns if base_dir.holds(pattern)]
        for base_dir in (root, root / _CITY_FOLDER_GLOB)
    )
    files = root.spark.read.text(shared_paths + city_paths, **_LOOSE_FILE_OPTIONS)
    loose_files = files.filter(
        ~F.col("_metadata.file_name").like(_HOUR_FILE_GLOB.replace("*", "%"))
    )
    envelopes = with_envelope_header(
        root.spark.read.text(shared_paths, **_HOUR_FILE_OPTIONS).toDF("body")
    )
    hour_documents = envelopes.selectExpr(
        "city_id", "object_key", "fetched_at AS landed_at", "body"
    )
    return _with_file_id(
        hour_documents.unionByName(_loose_files_to_documents(loose_files, feeds))
    )


def _loose_files_to_documents(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    prefixes = "|".join(re.escape(feed.prefix) for feed in feeds)
    path = F.col("_metadata.file_path")
    pattern = rf"(?:/city_id=(-?\d+))?/((?:{prefixes})/year=.*)"
    city_id = F.regexp_extract(path, pattern, 1).try_cast("bigint")
    return files.select(
        F.coalesce(city_id, F.lit(ONLY_CITY)).alias("city_id"),
        F.regexp_extract(path, pattern, 2).alias("object_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def _with_file_id(documents: DataFrame) -> DataFrame:
    """Add a hash-based `file_id`. A file rewritten under the same key gets a new ID."""
    return documents.withColumn(
        "file_id", F.xxhash64("city_id", "object_key", "landed_at")
    )
