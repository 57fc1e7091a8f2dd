"""Column expressions for parsing version numbers and free-text version ranges in advisories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    lpad,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from flawmill.functions.columns import (
    extract_group,
    first_matching_label,
    full_match,
    evaluate_once,
    struct_of,
    map_lookup,
)

# Sort order of the pre-release stages.
_PRE_RELEASE_RANKS = {
    "dev": "1",
    "alpha": "2",
    "a": "2",
    "beta": "3",
    "b": "3",
    "pre": "4",
    "rc": "5",
}
_FINAL_RELEASE_RANK = "9"
# Sentinels that sort before and after every sort key.
BEFORE_ALL, AFTER_ALL = "", "~"
_NUMBERS = r"\d{1,10}(?:\.\d{1,10}){0,5}"
_PRE_RELEASE = r"[-._ ]?(?:dev|alpha|beta|pre|rc|[ab](?=\d))[-.]?\d{0,10}"
_VERSION = rf"(?:versions? |v)?({_NUMBERS}(?:{_PRE_RELEASE})?)"
_VERSION_NON_CAPTURING = _VERSION.replace(f"({_NUMBERS}", f"(?:{_NUMBERS}", 1)

_FROM = r"(?:>=|from|since) ?"
_ABOVE = r"(?:>|after) ?"
_BELOW = r"(?:<|before|prior to|below|earlier than) ?"
_UP_TO = r"(?:<=|through|up to(?: and including)?|to|- ) ?"
_LOWER_BOUND_PREFIX = (
    rf"(?:(?:{_FROM}|{_ABOVE})?{_VERSION_NON_CAPTURING}[, ]+(?:and )?)?"
)
_UPPER_BOUND_SUFFIX = rf"[, ]+(?:and )?(?:{_BELOW}|{_UP_TO}){_VERSION_NON_CAPTURING}"

# Patterns for each bound type. Each has a single capture group for the bound's version.
_BOUND_PATTERNS = {
    "at_least": (
        rf"{_FROM}{_VERSION}(?:{_UPPER_BOUND_SUFFIX})?",
        rf"{_VERSION}(?:{_UPPER_BOUND_SUFFIX}| (?:and|or) (?:later|newer|above))",
    ),
    "above": (rf"{_ABOVE}{_VERSION}(?:{_UPPER_BOUND_SUFFIX})?",),
    "below": (rf"{_LOWER_BOUND_PREFIX}{_BELOW}{_VERSION}",),
    "at_most": (
        rf"{_LOWER_BOUND_PREFIX}{_UP_TO}{_VERSION}",
        rf"{_VERSION} (?:and|or) (?:older|earlier|prior|below|before)",
    ),
    "exactly": (rf"=? ?{_VERSION}",),
    "series": (rf"v?({_NUMBERS})\.[x*]",),
}


def parse_release(version: Column) -> Column:
    """Parse one to three dot-separated numbers into a sortable array of three integers, or null for other input."""
    return when(
        full_match(version, r"\d{1,9}(\.\d{1,9}){0,2}"),
        _pad_version_parts(version, 3).cast("array<int>"),
    )


def sort_key(version: Column) -> Column:
    """Return a string that sorts in version order (1.9 < 1.10-rc2 < 1.10 = v1.10.0), or null for an invalid version."""
    lowered = F.lower(version)
    numbers, stage, build = (
        extract_group(lowered, rf"[a-z ]*({_NUMBERS})[-._ ]?([a-z]*)[-.]?(\d*)", group)
        for group in (1, 2, 3)
    )
    padded = array_join(
        transform(_pad_version_parts(numbers, 6), lambda number: lpad(number, 10, "0")),
        ".",
    )
    key = concat(
        padded,
        lit("-"),
        coalesce(map_lookup(stage, _PRE_RELEASE_RANKS), lit(_FINAL_RELEASE_RANK)),
        lpad(build, 10, "0"),
    )
    return when(full_match(lowered, _VERSION), key)


def release_from_sort_key(key: Column) -> Column:
    """Convert a ``sort_key`` to a ``parse_release`` array, or null for a pre-release or too many parts or digits."""
    numbers = extract_group(
        key,
        rf"(0\d{{9}}(?:\.0\d{{9}}){{2}})(?:\.0{{10}}){{3}}-{_FINAL_RELEASE_RANK}0{{10}}",
    )
    return when(numbers != "", split(numbers, r"\.").cast("array<int>"))


def parse_version_range(
    version: Column, range_end: Column, end_included: Column, version_type: Column
) -> Column:
    """Parse a version entry into a struct of ``range_kind`` and its bounds. A null bound means unbounded.

    The kind is 'exact', 'range', 'all', 'commits' (bounds are hashes, which have no order) or 'unknown'
    (no bounds). A structured range end takes precedence over one parsed from free text.
    """
    has_end = range_end.isNotNull()

    def resolve_bounds(parsed: Column) -> Column:
        series = parsed["series"]
        next_series_number = (substring_index(series, ".", -1).cast("bigint") + 1).cast(
            "string"
        )
        upper_from_text = coalesce(
            parsed["below"],
            parsed["at_most"],
            parsed["exactly"],
            regexp_replace(series, r"\d+\z", next_series_number),
        )
        lower = coalesce(parsed["at_least"], parsed["above"], parsed["exactly"], series)
        upper = when(has_end, parsed["end"]).otherwise(upper_from_text)
        upper_included = when(has_end, end_included).otherwise(
            coalesce(parsed["at_most"], parsed["exactly"]).isNotNull()
        )
        kind_conditions = {
            "exact": parsed["exactly"].isNotNull() & ~has_end,
            "range": coalesce(lower, upper).isNotNull(),
            "all": parsed["all"],
        }
        parsed_range = _build_range(
            first_matching_label(kind_conditions, "unknown"),
            lower,
            parsed["above"].isNull(),
            upper,
            upper_included,
        )
        null = lit(None)
        unknown_range = _build_range(lit("unknown"), null, null, null, null)
        return when(
            parsed["end"].isNull() & (trim(range_end) != "*"), unknown_range
        ).otherwise(parsed_range)

    def parse_range_text(text: Column) -> Column:
        parsed = struct_of(
            **{
                name: _extract_first_match(text, *patterns)
                for name, patterns in _BOUND_PATTERNS.items()
            },
            end=_extract_first_match(F.lower(trim(range_end)), _VERSION),
            all=text.isin("*", "all", "any", "all versions"),
        )
        last_commit = coalesce(range_end, version)
        last_commit_included = coalesce(end_included, lit(True))
        commit_range = _build_range(
            lit("commits"), version, lit(True), last_commit, last_commit_included
        )
        is_commit = (F.lower(version_type) == "git") | full_match(
            text, "(?=.*[a-f])[0-9a-f]{7,40}"
        )
        return when(is_commit, commit_range).otherwise(
            evaluate_once(parsed, resolve_bounds)
        )

    normalized = trim(regexp_replace(F.lower(version), r"\s+", " "))
    return evaluate_once(
        regexp_replace(normalized, "^(all )?versions (?=[a-z<>])", ""), parse_range_text
    )


def _build_range(
    kind: Column,
    lower: Column,
    lower_included: Column,
    upper: Column,
    upper_included: Column,
) -> Column:
    return struct_of(
        range_kind=kind,
        lower_bound=lower,
        lower_included=when(lower.isNotNull(), lower_included),
        upper_bound=upper,
        upper_included=when(upper.isNotNull(), upper_included),
    )


def _pad_version_parts(numbers: Column, length: int) -> Column:
    return F.slice(split(concat(numbers, lit(".0" * length)), r"\."), 1, length)


def _extract_first_match(text: Column, *patterns: str) -> Column:
    return get(
        array_remove(
            array(*(extract_group(text, pattern) for pattern in patterns)), ""
        ),
        0,
    )
