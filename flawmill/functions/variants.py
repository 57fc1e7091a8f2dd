"""Strictly typed access to JSON stored as VARIANT: type mismatches return null instead of being coerced.

Spark would cast the number 5 to the string "5", and the string "5" or ``true`` to a number. The cleaning
rules depend on the original type. A missing field is SQL null, whereas JSON null is a distinct VARIANT value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    exists,
    is_variant_null,
    lit,
    lower,
    ltrim,
    map_keys,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from flawmill.functions.columns import full_match, evaluate_once, map_lookup

DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
WHITE_SPACE = " \t\r\n"

# Schemas for ``read`` that match any object or any array without extracting its contents.
OBJECT, LIST = "struct<>", "array<struct<>>"

# Maps Spark's VARIANT type names to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_object(json_text: Column) -> Column:
    """Parse a JSON string for ``read``, returning null unless it contains exactly one object.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an
    array ending with the input's hash, which is the second element only if there is no trailing content.
    The object stays wrapped because extracting a nested VARIANT costs as much as parsing it.
    """
    sentinel = xxhash64(json_text)
    wrapped_json = concat(
        lit("["), json_text, lit(","), sentinel.cast("string"), lit("]")
    )

    def validate_sentinel(parsed: Column) -> Column:
        return when(try_variant_get(parsed, "$[1]", "bigint") == sentinel, parsed)

    return when(
        ltrim(json_text, lit(WHITE_SPACE)).startswith("{"),
        evaluate_once(try_parse_json(wrapped_json), validate_sentinel),
    )


def read(parsed: Column, path: str, schema: str) -> Column:
    """What a parsed object holds at a path such as 'containers.cna', or as a whole for ''.

    The shape is made of structs, arrays, strings and variants, and any part of another kind is null.
    Strings are read by way of ``binary``, because only JSON text can be cast to that.
    """
    strict_schema = re.sub(r"(?<!map<)\bstring\b", "binary", schema)
    return try_variant_get(
        parsed, f"$[0].{path}" if path else "$[0]", strict_schema
    ).cast(schema)


def get_field_names(parsed: Column) -> Column:
    """Return the field names of a parsed object."""
    return map_keys(read(parsed, "", f"map<string, {LIST}>"))


def is_type_mismatch(parsed: Column, path: str, schema: str) -> Column:
    """Check whether the field at the path exists but is JSON null or does not match the schema."""
    return (
        read(parsed, path, schema).isNull() & read(parsed, path, "variant").isNotNull()
    )


def is_absent(parsed: Column, path: str, expected_schema: str) -> Column:
    """Check whether the field at the path is missing. The expected schema is tried first because it is cheaper."""
    return (
        read(parsed, path, expected_schema).isNull()
        & read(parsed, path, "variant").isNull()
    )


def kind(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return map_lookup(
        regexp_extract(schema_of_variant(value), "[A-Z]+", 0), _JSON_TYPES
    )


def has_value(value: Column) -> Column:
    """Check that the value is neither SQL null nor JSON null. Never returns null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_non_empty(value: Column) -> Column:
    """Check that the value is not missing, JSON null, an empty string or an empty array."""
    return coalesce(
        text(value) != "", array_size(value.try_cast(LIST)) > 0, has_value(value)
    )


def text(value: Column) -> Column:
    """Read a JSON string, returning null for other types."""
    return value.try_cast("binary").cast("string")


def integer(value: Column) -> Column:
    """Read a JSON integer that fits in 64 bits."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def number(value: Column) -> Column:
    """Read a JSON number as a double."""
    return when(_is_number(value), value.try_cast("double"))


def decimal(value: Column) -> Column:
    """Read a JSON number or plain decimal string as a double. Values such as '7.5f' or '7,5' become null."""
    return when(
        _is_number(value) | full_match(text(value), DECIMAL_PATTERN),
        value.try_cast("double"),
    )


def flag(value: Column) -> Column:
    """Read a JSON boolean or a case-insensitive 'true'/'false' string. Values such as 'yes' or 1 become null."""
    return map_lookup(lower(value.try_cast("string")), {"false": False, "true": True})


def scalar_text(value: Column) -> Column:
    """Convert a JSON scalar to a string, preserving the decimal point in whole numbers such as version 2.0."""
    string_value = value.try_cast("string")
    decimal_string = regexp_replace(string_value, r"^-?\d{1,18}$", "$0.0")
    fallback = when(
        schema_of_variant(value).startswith("DECIMAL"), decimal_string
    ).when(~_is_nested(value), string_value)
    return coalesce(text(value), fallback)


def scalar_texts(value: Column) -> Column:
    """Convert an array of scalars to strings, preserving nulls. Other input, including nested arrays, becomes null."""

    def convert_to_strings(items: Column) -> Column:
        return when(~exists(items, _is_nested), transform(items, scalar_text))

    return evaluate_once(value.try_cast("array<variant>"), convert_to_strings)


def _is_number(value: Column) -> Column:
    return schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def _is_nested(value: Column) -> Column:
    return schema_of_variant(value).contains("<")
