"""Parsing and normalization of paths, advisory IDs, and vendor and product names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    floor,
    lit,
    lower,
    regexp_replace,
    split_part,
    substring,
    transform,
    trim,
    when,
)

from flawmill.functions.columns import extract_group, full_match

# Lowercase placeholders for unknown values.
PLACEHOLDERS = ("", "n/a")


def extract_segment(text: Column, separator: str, position: int) -> Column:
    """Extract the path or ID segment at a 1-based position, or '' if out of range."""
    return split_part(text, lit(separator), lit(position))


def is_advisory_name(name: Column) -> Column:
    """Check whether a file name matches CVE-*.json."""
    return name.startswith("CVE-") & name.endswith(".json")


def is_advisory_path(path: Column) -> Column:
    """Check whether a source tree path matches YEAR/FOLDER/CVE-*.json."""
    return full_match(path, r"\d{4}/[^/]+/CVE-[^/]*\.json")


def extract_path_year(path: Column) -> Column:
    """Extract the year from an advisory path."""
    return substring(path, 1, 4).try_cast("int")


def lake_year(path: Column) -> Column:
    """The year of a delivered lake file NDjson_files/YEAR/NAME.ndjson, null for any other path."""
    return extract_group(path, r"NDjson_files/(\d{4})/[^/]+\.ndjson").try_cast("int")


def id_year(cve_id: Column) -> Column:
    """Extract the year from the ID's second segment, or 'unknown' if it is not four digits."""
    year = extract_segment(cve_id, "-", 2)
    return when(full_match(year, r"\d{4}"), year).otherwise("unknown")


def expected_path(cve_id: Column) -> Column:
    """Build the source tree path for an ID, with 1,000 IDs per directory. Return null for a malformed ID."""
    bucket = floor(
        extract_segment(cve_id, "-", 3).try_cast("decimal(18, 0)") / 1000
    ).cast("string")
    path = concat(
        extract_segment(cve_id, "-", 2),
        lit("/"),
        bucket,
        lit("xxx/"),
        cve_id,
        lit(".json"),
    )
    return when(full_match(cve_id, r"CVE-\d{4}-\d{4,18}"), path)


def is_placeholder(name: Column) -> Column:
    """Check whether a string is a placeholder for an unknown value."""
    return lower(trim(name)).isin(*PLACEHOLDERS)


def name_key(name: Column) -> Column:
    """Trim and lowercase a vendor or product name for use as a grouping key. Placeholders become null."""
    return when(~is_placeholder(name), lower(trim(name)))


def name_keys(names: Column) -> Column:
    """Return the distinct grouping keys for an array of names, or an empty array for null input."""
    keys = transform(coalesce(names, array()), lambda name: lower(trim(name)))
    return array_except(keys, lit([*PLACEHOLDERS, None]))


def vendor_stem(vendor_key: Column) -> Column:
    """Strip the legal suffix, spaces and punctuation from a vendor key."""
    return regexp_replace(vendor_key, r" inc\.\z|[ ,.-]", "")
