"""Reference implementation of parsing and validation for data lake NDJSON lines and bronze records."""

import json
import re
from collections import defaultdict
from datetime import date

from flawmill.schemas import FINAL_SCHEMA
from tests.brute_force.documents import decimal, parse_json_object
from tests.support import utc


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


def scalar_text(value):
    if isinstance(value, bool | int | float):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def scalar_texts(value):
    if isinstance(value, list) and not any(
        isinstance(item, list | dict) for item in value
    ):
        return [scalar_text(item) for item in value]
    return None


def _try_parse(value, pattern, parser):
    try:
        return (
            parser(value)
            if isinstance(value, str) and re.fullmatch(pattern, value)
            else None
        )
    except ValueError:
        return None


PARSERS_BY_TYPE = {
    "string": scalar_text,
    "array<string>": scalar_texts,
    "double": decimal,
    "boolean": lambda value: {"true": True, "false": False}.get(
        (scalar_text(value) or "").lower()
    ),
    "timestamp": lambda value: _try_parse(
        value, r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?", utc
    ),
    "date": lambda value: _try_parse(value, r"\d{4}-\d\d-\d\d", date.fromisoformat),
}


def typed(cve_id, record, schema=FINAL_SCHEMA):
    record = record if isinstance(record, dict) else {}
    return {
        name: PARSERS_BY_TYPE[dtype](record.get(name)) for name, dtype in schema.items()
    } | {"cve_id": cve_id}


def final_row(bronze_row):
    return typed(
        bronze_row["cveid"], parse_json_object(bronze_row["extracted_cve_record"])
    )


def verdict(line):
    if line is None:
        return "not_object"
    year = line.get("year")
    checks = {
        "unknown_field": set(line)
        - {"cveId", "year", "filename_string", "extracted_cve_record"},
        "missing_id": line.get("cveId") is None,
        "missing_record": "extracted_cve_record" not in line,
        "bad_type": not isinstance(line.get("cveId"), str)
        or not isinstance(line.get("filename_string"), str | None)
        or not (year is None or (type(year) is int and -(2**63) <= year < 2**63)),
    }
    return next((name for name, failed in checks.items() if failed), "ok")


def validate_lines(data):
    """Yield each non-blank line of the lake files with its lake year, validation result and bronze columns."""
    for row in data["lake_lines"]:
        path_match = re.fullmatch(
            r"NDjson_files/(\d{4})/[^/]+\.ndjson", row["file_path"]
        )
        if path_match and row["line_text"].strip():
            line = parse_json_object(row["line_text"])
            fields = line or {}
            yield row | {
                "lake_year": int(path_match[1]),
                "verdict": verdict(line),
                "cveid": fields.get("cveId"),
                "year": fields.get("year"),
                "filename_string": fields.get("filename_string"),
                "extracted_cve_record": json.dumps(fields.get("extracted_cve_record")),
            }


def get_valid_lines(data):
    return [line for line in validate_lines(data) if line["verdict"] == "ok"]
