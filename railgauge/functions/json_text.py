"""Strict validation and parsing of JSON text.

Spark's JSON functions ignore anything after the first value and accept single quotes and NaN. A
feed response is valid only if the *entire* text is one standard JSON value, so these checks wrap
the text in an array, append a sentinel, and require the array to contain exactly those two
elements. The array's field name and the sentinel are random, so input cannot close the array early
and forge the remainder.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from railgauge.functions.lambdas import compute_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object. The result is never null."""
    return _parse_single_object(text, StructType()).isNotNull()


def json_array_size(text: Column) -> Column:
    """Count the elements, including nulls. Return null unless the text is exactly one JSON array."""
    elements = _parse_single_value(
        text,
        ArrayType(StringType()),
        f'["{_END_SENTINEL}"]',
        lambda element: F.get(element, 0) == _END_SENTINEL,
    )
    return F.array_size(elements)


def parse_json_object(text: Column, schema: str | StructType) -> Column:
    """Parse a single JSON object with `schema`, or return null for any other input.

    Unknown fields are ignored. A missing or mistyped value becomes null without affecting other
    values or its enclosing array. String fields accept the text of any value, and integer fields
    accept whole numbers such as 3.0. Input that matches the schema is parsed once; other input
    falls back to a second pass that converts each value individually.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    typed_struct = compute_once(
        _parse_single_object(text, struct_type),
        lambda parsed: parsed.dropFields(_END_SENTINEL),
    )
    variant_struct = F.from_json(
        text, _variant_struct_ddl(struct_type), _STRICT_JSON_OPTIONS
    )
    fallback_struct = F.when(
        is_json_object(text),
        map_fields(variant_struct, struct_type, _field_from_variant),
    )
    return F.coalesce(typed_struct, fallback_struct)


def extract_json_elements(object_text: Column, field: str) -> Column:
    """Return the elements of an object's array field as JSON text, preserving null elements.

    Parsing elements as strings preserves their text but unquotes JSON strings, so those are
    serialised again.
    """

    def parse_array(element_type: str) -> Column:
        return F.from_json(
            object_text, f"{field} array<{element_type}>", _STRICT_JSON_OPTIONS
        )[field]

    def restore_quotes(text: Column, value: Column) -> Column:
        return F.when(variant_string(value).isNotNull(), F.to_json(value)).otherwise(
            text
        )

    return F.zip_with(
        parse_array("string"),
        F.coalesce(parse_array("variant"), F.array()),
        restore_quotes,
    )


def variant_string(value: Column) -> Column:
    """Return the value of a string variant, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def variant_number_to_string(value: Column) -> Column:
    """Format a numeric variant as a string, with a decimal point unless written as an integer."""
    variant_type = F.schema_of_variant(value)
    return F.when(variant_type == "BIGINT", value.cast("string")).when(
        _is_number(variant_type), value.try_cast("double").cast("string")
    )


def map_fields(
    struct: Column, schema: StructType, convert: Callable[[Column, StructField], Column]
) -> Column:
    """Apply `convert` to each field, evaluating the struct once. A null struct stays null."""

    def convert_struct(value: Column) -> Column:
        columns = (
            convert(value[field.name], field).alias(field.name) for field in schema
        )
        return F.when(value.isNotNull(), F.struct(*columns))

    return compute_once(struct, convert_struct)


def to_single_line(valid_json: Column) -> Column:
    """Replace line breaks with spaces. Safe because valid JSON has them only between tokens."""
    return F.regexp_replace(valid_json, r"[\r\n]+", " ")


def _parse_single_object(text: Column, schema: StructType) -> Column:
    schema_with_sentinel = StructType([*schema]).add(_END_SENTINEL, "boolean")
    return _parse_single_value(
        text,
        schema_with_sentinel,
        f'{{"{_END_SENTINEL}":true}}',
        lambda element: element[_END_SENTINEL],
    )


def _parse_single_value(
    text: Column,
    data_type: DataType,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    parsed_wrapper = F.from_json(
        F.concat(F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f",{sentinel}]}}")),
        StructType().add(_END_SENTINEL, ArrayType(data_type)).add("unparsed", "string"),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        values = wrapper[_END_SENTINEL]
        is_valid = wrapper["unparsed"].isNull() & is_sentinel(F.get(values, 1))
        return F.when(is_valid, values[0])

    return compute_once(parsed_wrapper, unwrap_if_valid)


def _field_from_variant(value: Column, field: StructField) -> Column:
    return _from_variant(value, field.dataType)


def _from_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, StructType):
        return map_fields(
            value.try_cast(_variant_struct_ddl(data_type)),
            data_type,
            _field_from_variant,
        )
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return F.transform(
            elements, lambda element: _from_variant(element, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return F.coalesce(variant_number_to_string(value), value.cast("string"))
    is_castable = _is_number(F.schema_of_variant(value))
    if isinstance(data_type, IntegralType):
        is_castable &= value.try_cast("double") % 1 == 0
    return F.when(is_castable, value.try_cast(data_type))


def _variant_struct_ddl(schema: StructType) -> str:
    return f"struct<{', '.join(f'{name}: variant' for name in schema.names)}>"


def _is_number(variant_type: Column) -> Column:
    return variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith("DECIMAL")
