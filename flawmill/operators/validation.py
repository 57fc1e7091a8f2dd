"""Validate documents against the public CVE record schema.

Each document is validated recursively in the task that reads it, and only violations are sent back to the JVM.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from datetime import date
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from flawmill import record_format
from flawmill.operators.json_walk import JSON_TYPES, parse, state, to_record_batch
from flawmill.record_format import (
    PUBLISHED_RECORD_SCHEMA,
    REJECTED_RECORD_SCHEMA,
    TIME_PATTERN,
    SchemaRule,
)

# Pickle the functions and rules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(record_format)

_VIOLATIONS_SCHEMA = pa.schema(
    dict.fromkeys(("file_path", "json_path", "rule", "detail"), pa.string())
)
_VIOLATIONS_PER_BATCH = 10_000


def find_schema_violations(files_df: DataFrame) -> DataFrame:
    """Return one row (file_path, json_path, rule, detail) per violation. Array indexes in paths are zero-based."""
    return files_df.select("file_path", "body").mapInArrow(
        _validate_batches, from_arrow_schema(_VIOLATIONS_SCHEMA)
    )


def _validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in batch.to_pylist())
    violations = (
        (file["file_path"], *violation)
        for file in files
        for violation in _validate_document(file["body"])
    )
    return (
        to_record_batch(list(rows), _VIOLATIONS_SCHEMA)
        for rows in batched(violations, _VIOLATIONS_PER_BATCH)
    )


def _validate_document(body: str | None) -> Iterator[tuple[str, str, str]]:
    if (document := parse(body)) is None:
        yield "", "unreadable", "not one JSON object"
    else:
        yield from _validate_value(
            document,
            (
                REJECTED_RECORD_SCHEMA
                if state(document) == "REJECTED"
                else PUBLISHED_RECORD_SCHEMA
            ),
            "",
        )


def _validate_value(
    value: Any, rule: SchemaRule, json_path: str
) -> Iterator[tuple[str, str, str]]:
    """Recursively validate a value, yielding (JSON path, violated rule, detail) for each violation."""
    json_type = JSON_TYPES[type(value)]
    if json_type != rule.kind:
        yield json_path, "wrong_kind", f"{json_type} instead of {rule.kind}"
        return
    value_or_length = value if json_type in ("number", "boolean") else len(value)
    if (rule.low is not None and value_or_length < rule.low) or (
        rule.high is not None and value_or_length > rule.high
    ):
        yield json_path, "out_of_bounds", f"{value_or_length:g}"
    if rule.whole and not value.is_integer():
        yield json_path, "not_whole", str(value)
    if json_type == "string":
        yield from _validate_string(value, rule, json_path)
    elif json_type == "array":
        yield from _validate_array(value, rule, json_path)
    elif json_type == "object":
        yield from _validate_object(value, rule, json_path)


def _validate_string(
    text: str, rule: SchemaRule, json_path: str
) -> Iterator[tuple[str, str, str]]:
    if rule.choices is not None and text not in rule.choices:
        yield json_path, "not_a_choice", text
    if rule.pattern and not _matches_pattern(text, rule.pattern):
        yield json_path, "wrong_form", text
    elif rule.pattern == TIME_PATTERN:
        try:
            date.fromisoformat(text[:10])
        except ValueError:
            yield json_path, "impossible_date", text


def _validate_array(
    elements: list, rule: SchemaRule, json_path: str
) -> Iterator[tuple[str, str, str]]:
    if rule.contains and elements:
        name, pattern = rule.contains
        if not any(
            isinstance(element, dict) and _matches_pattern(element.get(name), pattern)
            for element in elements
        ):
            yield json_path, "missing_element", f"{name} like {pattern}"
    first_index_by_value: dict[str, int] = {}
    for index, element in enumerate(elements):
        if rule.unique and len(elements) > 1:
            first_index = first_index_by_value.setdefault(
                json.dumps(element, sort_keys=True), index
            )
            if first_index != index:
                yield f"{json_path}[{index}]", "repeated_element", f"same as [{first_index}]"
        if rule.element:
            yield from _validate_value(element, rule.element, f"{json_path}[{index}]")


def _validate_object(
    members: dict[str, Any], rule: SchemaRule, json_path: str
) -> Iterator[tuple[str, str, str]]:
    for requirement in rule.required:
        if requirement not in members and not any(
            members.keys() >= set(option.split("+"))
            for option in requirement.split("|")
        ):
            yield json_path, "missing_member", requirement.replace("|", " or ").replace(
                "+", " and "
            )
    n_upper_bounds = ("lessThan" in members) + ("lessThanOrEqual" in members)
    if "lessThan" in rule.members and n_upper_bounds > ("versionType" in members):
        yield json_path, "ambiguous_range", "a range needs a versionType and exactly one end"
    for name, value in members.items():
        if name in rule.members:
            yield from _validate_value(
                value, rule.members[name], f"{json_path}.{name}" if json_path else name
            )
        elif rule.closed and not name.startswith("x_"):
            yield json_path, "unknown_member", name


def _matches_pattern(value: Any, pattern: str) -> bool:
    return isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII) is not None
