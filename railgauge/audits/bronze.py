"""Bronze zone audits: file validation and schema drift profiling."""

from __future__ import annotations

import json
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.dataset import Dataset
from railgauge.functions.json_text import parse_json_object
from railgauge.functions.object_keys import key_hour, key_prefix, object_key
from railgauge.functions.times import parse_instant
from railgauge.operators.rows import with_column_evaluated_once
from railgauge.sources.feeds import PREFIXES


def check_files(files: DataFrame) -> DataFrame:
    """Classify each file as `stray_key`, `corrupt`, `bad_time`, `misfiled` or `ok`.

    `expected_key` is the object key derived from the envelope's `ingested_at` timestamp.
    """
    key = F.col("object_key")
    flagged = files.withColumn("is_stray", key_hour(key, PREFIXES).isNull())
    envelope = F.when(
        ~F.col("is_stray"), parse_json_object(F.col("body"), "ingested_at string")
    )
    scheduled_at = parse_instant(F.col("envelope.ingested_at"))
    parsed = with_column_evaluated_once(flagged, "envelope", envelope).withColumn(
        "expected_key", object_key(key_prefix(key, PREFIXES), scheduled_at)
    )
    verdict_sql = """
        CASE WHEN is_stray THEN 'stray_key'
             WHEN envelope IS NULL THEN 'corrupt'
             WHEN expected_key IS NULL THEN 'bad_time'
             WHEN expected_key != object_key THEN 'misfiled'
             ELSE 'ok' END AS verdict
    """
    body_bytes_sql = "bigint(octet_length(body)) AS body_bytes"
    return parsed.selectExpr(
        "file_id", "city_id", "object_key", verdict_sql, "expected_key", body_bytes_sql
    )


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Return the file count and first and last landing times per feed, JSON path and type."""
    prefix = key_prefix(F.col("object_key"), PREFIXES)
    fields = files.filter(prefix.isNotNull()).select(
        prefix.alias("prefix"),
        "landed_at",
        F.inline(_extract_typed_paths(F.col("body"))),
    )
    return fields.groupBy("prefix", "path", "json_type").agg(
        F.count("*").alias("files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all bronze files for unrecognised keys, corrupt content and incorrect locations."""
    return check_files(Dataset(spark, data_dir).bronze_files())


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields observed in bronze for comparison with the declared schemas."""
    return profile_json_fields(Dataset(spark, data_dir).bronze_files())


def _extract_typed_paths(body: Column) -> Column:
    """Return the distinct (path, type) pairs in a JSON object, or an empty array for other text.

    Spark's schema inference merges types and loses nulls, and no built-in expression recurses to
    arbitrary depth, so a Python UDF traverses each document. The helpers are nested so they are
    serialised with the UDF and executors do not need this package installed.
    """
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_iteratively(text: str) -> object:
        """Parse containers innermost first, using NaN as a placeholder for nested containers."""
        stack = [([], deque())]

        def pop_container() -> object:
            tokens, children = stack.pop()
            flat = "".join(tokens)
            return json.loads(
                flat, parse_int=float, parse_constant=lambda _: children.popleft()
            )

        for token in re.split(r"""("(?:[^"\\]|\\.)*+"|[][{}])""", text):
            if token in ("[", "{"):
                stack[-1][0].append(" NaN ")
                stack.append(([], deque()))
            stack[-1][0].append(token)
            if token in ("]", "}"):
                stack[-2][1].append(pop_container())
        return pop_container()

    def parse(text: str) -> object:
        try:
            return json.loads(text, parse_int=float, parse_constant=reject_constant)
        except RecursionError:
            return parse_iteratively(text)

    def collect_paths(text: str) -> list[tuple[str, str]]:
        try:
            root = parse(text)
        except (ValueError, IndexError):
            return []
        if not isinstance(root, dict):
            return []
        path_types = set()
        pending = [(name, [value]) for name, value in root.items()]
        while pending:
            path, values = pending.pop()
            value_types = set(map(type, values))
            # JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode.
            safe_path = path.encode(errors="replace").decode()
            path_types.update(
                (safe_path, type_names[value_type]) for value_type in value_types
            )
            if list in value_types:
                pending.append(
                    (f"{path}[]", [x for v in values if type(v) is list for x in v])
                )
            if dict in value_types:
                objects = [value for value in values if type(value) is dict]
                for name in set().union(*objects):
                    pending.append(
                        (f"{path}.{name}", [o[name] for o in objects if name in o])
                    )
        return list(path_types)

    @F.arrow_udf("array<struct<path: string, json_type: string>>")
    def typed_paths(bodies: pa.Array) -> pa.Array:
        pair_type = pa.struct([("path", pa.string()), ("json_type", pa.string())])
        return pa.array(
            [collect_paths(text.as_py()) for text in bodies], pa.list_(pair_type)
        )

    return typed_paths(body)
