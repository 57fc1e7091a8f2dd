"""CSV datasets in the RFC 4180 dialect that spreadsheets expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

from flawmill.sources.builds import VersionedDataset

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
    "multiLine": True,
    # Multiline CSV files are not splittable on read, so cap their size.
    "maxRecordsPerFile": 500_000,
}


def csv_files(spark: SparkSession, folder: str) -> VersionedDataset:
    """Create a versioned CSV dataset with headers. Reads use the written schema and treat empty fields as null."""
    return VersionedDataset(spark, folder, "csv", **CSV_OPTIONS)
