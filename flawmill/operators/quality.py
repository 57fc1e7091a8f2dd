"""Reusable data quality checks: uniqueness, missing values and required columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from flawmill.functions.columns import struct_of
from flawmill.functions.names import is_placeholder

log = logging.getLogger(__name__)

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class DataQualityError(RuntimeError):
    """Raised when a data quality violation must fail the job."""


@dataclass(frozen=True)
class KeyReport:
    """Results of the not-null and uniqueness checks on one column."""

    n_null: int
    n_repeated: int

    @property
    def passed(self) -> bool:
        """Whether the column has no nulls or duplicates."""
        return self.n_null == self.n_repeated == 0


def check_key_column(df: DataFrame, key_col: str, table_name: str) -> KeyReport:
    """Count nulls and duplicated values in a key column and log the result without failing the job."""
    is_null = isnull(key_col)
    n_rows = col("count")
    counts_df = df.groupBy(key_col).count()
    totals_df = counts_df.agg(
        zeroifnull(F.sum(when(is_null, n_rows))), count_if(~is_null & (n_rows > 1))
    )
    report = KeyReport(*totals_df.first())
    level = logging.INFO if report.passed else logging.WARNING
    log.log(
        level,
        "%s.%s: %d null, %d repeated values",
        table_name,
        key_col,
        report.n_null,
        report.n_repeated,
    )
    return report


def find_duplicates(df: DataFrame, key_col: str) -> DataFrame:
    """Return the non-null keys that occur in more than one row. ``n_variants`` is 1 for exact duplicates.

    Rows are compared by a SHA-256 hash of their content, so digests are shuffled instead of full records.
    """
    digest = unhex(sha2(to_json(struct("*"), _LOSSLESS_JSON_OPTIONS), 256))
    return (
        df.dropna(subset=key_col)
        .select(key_col, digest.alias("digest"))
        .groupBy(key_col)
        .agg(count("*").alias("n_rows"), count_distinct("digest").alias("n_variants"))
        .filter(col("n_rows") > 1)
    )


def count_missing_values(df: DataFrame, required_cols: Sequence[str] = ()) -> DataFrame:
    """Count nulls and placeholders (empty arrays, blank or 'n/a' strings) in one pass, returning one row per column."""

    def count_placeholders(name: str, data_type: str) -> Column:
        if data_type == "string":
            return count_if(is_placeholder(col(name)))
        return count_if(size(name) == 0) if data_type.startswith("array") else lit(0)

    profiles = (
        struct_of(
            column_name=lit(name),
            n_null=count_if(isnull(name)),
            n_placeholder=count_placeholders(name, data_type),
        )
        for name, data_type in df.dtypes
    )
    return (
        df.agg(count("*").alias("n_rows"), array(*profiles).alias("profiles"))
        .select("n_rows", inline("profiles"))
        .select("column_name", "n_rows", "n_null", "n_placeholder")
        .withColumns(
            {
                "is_required": col("column_name").isin(*required_cols),
                "passed": col("n_null") == 0,
            }
        )
    )


def enforce_required_columns(report_df: DataFrame) -> None:
    """Raise ``DataQualityError`` if a ``count_missing_values`` report shows nulls in a required column."""
    violations = (
        report_df.filter(col("is_required") & ~col("passed"))
        .select("column_name", "n_null")
        .collect()
    )
    if violations:
        raise DataQualityError(f"Nulls in required columns: {dict(violations)}")
