"""Test helpers for reading and writing small datasets without Spark, and for comparing rows."""

import json
import math
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from flawmill.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path, table_name, rows):
    """Write dicts as a Parquet file with an input table's schema; missing columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in INPUT_SCHEMAS[table_name].items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tree(folder, files):
    """Write the successfully fetched files to a source directory tree and return its path."""
    for row in files:
        if row["http_status"] == 200 and row["body"] is not None:
            _append_text(folder / row["file_path"], row["body"])
    return str(folder)


def write_delivery(folder, lines):
    """Write lake_lines rows to their files in line number order and return the root path."""
    for row in sorted(lines, key=lambda row: row["line_no"]):
        _append_text(folder / row["file_path"], row["line_text"] + "\n")
    return str(folder)


def list_published_files(folder, partition=""):
    """List a partitioned dataset's current files from its latest manifest, as a non-Spark reader would."""
    manifest = json.loads(max(Path(folder).glob("_published/[0-9]*.json")).read_text())
    partition_dirs = [
        Path(folder, build, name)
        for name, build in manifest["partitions"].items()
        if name.endswith(partition)
    ]
    return {
        path
        for partition_dir in partition_dirs
        for path in partition_dir.glob("part-*")
    }


def _append_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(text.encode())


@cache
def _read_rows(path):
    return pq.read_table(path).to_pylist()


class DataSet:
    """A directory of Parquet tables that can also be read as lists of dicts."""

    def __init__(self, folder):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder, **tables):
        folder.mkdir(exist_ok=True)
        for name in INPUT_SCHEMAS:
            write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
        return cls(folder)

    def __getitem__(self, name):
        return _read_rows(f"{self.folder}/{name}.parquet")

    def query(self, sql):
        with duckdb.connect() as connection:
            for name in INPUT_SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            return connection.sql(sql).to_arrow_table().to_pylist()


def rows_of(df):
    return df.toArrow().to_pylist()


def count_shuffled_rows(df):
    """Execute a DataFrame and count its shuffled rows, excluding shuffles upstream of a cache or checkpoint."""

    def sum_shuffle_records(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        records_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def select_fields(row, *names):
    return {name: row[name] for name in names}


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, matching columns by name and comparing floats with a tolerance."""
    actual, expected = (
        sorted(rows_of(r) if hasattr(r, "toArrow") else r, key=_row_sort_key)
        for r in (actual, expected)
    )
    if len(actual) == len(expected) and all(map(_rows_match, actual, expected)):
        return
    expected_keys = set(map(_row_sort_key, expected))
    actual_keys = set(map(_row_sort_key, actual))
    unexpected_rows = [
        row for row in actual if _row_sort_key(row) not in expected_keys
    ][:2]
    missing_rows = [row for row in expected if _row_sort_key(row) not in actual_keys][
        :2
    ]
    mismatch = next(
        (
            (a, e)
            for a, e in zip(actual, expected, strict=False)
            if not _rows_match(a, e)
        ),
        ({}, {}),
    )
    column_diffs = {
        name: (value, mismatch[1].get(name))
        for name, value in mismatch[0].items()
        if value != mismatch[1].get(name)
    }
    raise AssertionError(
        f"{len(actual)} rows for {len(expected)}\ncells: {column_diffs}\nsurplus: {unexpected_rows}\nlacking: {missing_rows}"
    )


def _row_sort_key(row):
    fields = [
        (name, value.timestamp() if isinstance(value, datetime) else value)
        for name, value in sorted(row.items())
    ]
    fields.sort(
        key=lambda field: field[0]
        not in ("file_path", "revision_id", "cve_id", "cveid")
    )
    non_float_fields = [
        field for field in fields if not isinstance(row[field[0]], float)
    ]
    return repr(non_float_fields), tuple(
        f"{value:.6g}" for name, value in fields if isinstance(row[name], float)
    )


def _rows_match(actual, expected):
    return actual.keys() == expected.keys() and all(
        (
            math.isclose(value, expected[name], rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(value, float) and expected[name] is not None
            else value == expected[name]
        )
        for name, value in actual.items()
    )
