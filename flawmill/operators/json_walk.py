"""Traverse all values in JSON documents, at any nesting depth.

Traversing JSON with an unknown schema is the only operation in this package that built-in expressions
cannot do in a single pass, so it runs in Python on Arrow batches.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}

_PATH_COUNTS_SCHEMA = pa.schema(
    {
        "data_version": pa.string(),
        "json_path": pa.string(),
        "json_kind": pa.string(),
        "n_documents": pa.int64(),
        "n_values": pa.int64(),
    }
)


def count_json_paths(files_df: DataFrame) -> DataFrame:
    """Count published documents and value occurrences per data version, JSON path and JSON type.

    Array elements append ``[]`` to the path. Each batch is pre-aggregated in Python before returning to the JVM.
    """
    return (
        files_df.select("body")
        .mapInArrow(_count_paths_in_batches, from_arrow_schema(_PATH_COUNTS_SCHEMA))
        .groupBy("data_version", "json_path", "json_kind")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_values").alias("n_values"),
        )
    )


def _count_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        document_counts, value_counts = Counter(), Counter()
        for document in map(parse, batch.column("body").to_pylist()):
            if document and state(document) == "PUBLISHED":
                version = document.get("dataVersion")
                version = version if isinstance(version, str) else ""
                path_keys = [
                    (version, path, JSON_TYPES[type(value)])
                    for path, value in _walk_json(document)
                ]
                value_counts.update(path_keys)
                document_counts.update(set(path_keys))
        yield to_record_batch(
            [(*key, n, value_counts[key]) for key, n in document_counts.items()],
            _PATH_COUNTS_SCHEMA,
        )


def parse(body: str | None) -> dict[str, Any] | None:
    """Parse the body with all numbers as floats. Return None if it is not a valid JSON object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        document = json.loads(
            body or "", parse_int=float, parse_constant=reject_constant
        )
    except (ValueError, RecursionError):
        return None
    return document if isinstance(document, dict) else None


def state(document: dict[str, Any]) -> Any:
    """Return the document's ``cveMetadata.state``, or None if it is missing."""
    metadata = document.get("cveMetadata")
    return metadata.get("state") if isinstance(metadata, dict) else None


def _walk_json(document: dict[str, Any]) -> list[tuple[str, Any]]:
    entries = list(document.items())
    # Breadth-first traversal: the list is deliberately extended during iteration.
    for path, value in entries:
        if type(value) is dict:
            entries += [(f"{path}.{name}", child) for name, child in value.items()]
        elif type(value) is list:
            entries += [(f"{path}[]", child) for child in value]
    return entries


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    try:
        return pa.record_batch(columns, schema=schema)
    except UnicodeEncodeError:
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        return pa.record_batch(_sanitise_utf8(columns), schema=schema)


def _sanitise_utf8(value: Any) -> Any:
    if isinstance(value, list | tuple):
        return [_sanitise_utf8(item) for item in value]
    return value.encode(errors="replace").decode() if isinstance(value, str) else value
