"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import lru_cache, reduce, wraps

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    create_map,
    lit,
    named_struct,
    regexp_extract,
    try_element_at,
    when,
)


def reused(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a large expression by session and arguments, since each operator requires a JVM call."""

    @lru_cache
    def build_cached(_: SparkSession, *args: Hashable) -> Column:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return build_cached(SparkSession.active(), *args)

    return wrapper


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``groupBy`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def struct_of(**fields: Column) -> Column:
    """Build a struct with the given field names and values."""
    return named_struct(
        *(part for name, value in fields.items() for part in (lit(name), value))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once via the finish step of an empty-array ``aggregate``.

    Spark skips subexpression elimination in lambdas and branches, so each reference there would recompute the value.
    """
    return aggregate(F.array(), value, lambda acc, _: acc, func)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def map_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a string key in a small literal map, returning null if it is missing."""
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))[key]


def last_element(array: Column) -> Column:
    """Return the last element, or null if the array is empty."""
    return try_element_at(array, lit(-1))


def last_non_null(array: Column) -> Column:
    """Return the last non-null element."""
    return last_element(array_compact(array))


def coalesce_array(array: Column) -> Column:
    """Replace null with an empty array."""
    return coalesce(array, F.array())


def or_blank(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(_anchor_pattern(pattern))


def extract_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from a full-string match, or return '' if there is no match."""
    return regexp_extract(text, _anchor_pattern(pattern), group)


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"
