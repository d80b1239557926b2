"""Parse disruption notices from arrays of JSON strings into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.json_text import parse_json_object, variant_string
from railgauge.operators.rows import with_column_evaluated_once

# Read as variants because a `string` field would also accept the text of a number or an object.
_NOTICE_SCHEMA = (
    "id variant, category variant, description variant, affectedLines array<variant>"
)


def notice_rows(envelopes: DataFrame) -> DataFrame:
    """Explode `records` into one row per element, with its `position`.

    `is_valid` is true if the element is a single JSON object with a string id. Invalid elements
    keep their `raw_text` and have nulls in the typed columns.
    """
    elements = envelopes.select(
        "*", F.posexplode("records").alias("position", "raw_text")
    )
    notice = parse_json_object(F.col("raw_text"), _NOTICE_SCHEMA)
    parsed = with_column_evaluated_once(elements.drop("records"), "notice", notice)
    with_id = with_column_evaluated_once(
        parsed, "notice_id", variant_string(F.col("notice.id"))
    )
    is_valid = F.col("notice_id").isNotNull()
    return with_id.withColumns(
        {
            "is_valid": is_valid,
            "raw_text": F.when(~is_valid, F.col("raw_text")),
            "category": F.when(is_valid, variant_string(F.col("notice.category"))),
            "description": F.when(
                is_valid, variant_string(F.col("notice.description"))
            ),
            "affected_lines": F.when(
                is_valid, _distinct_strings(F.col("notice.affectedLines"))
            ),
        }
    ).drop("notice")


def _distinct_strings(values: Column) -> Column:
    strings = F.array_compact(F.transform(values, variant_string))
    return F.coalesce(F.sort_array(F.array_distinct(strings)), F.array())
