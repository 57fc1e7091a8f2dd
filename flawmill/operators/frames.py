"""Helpers for combining, caching, checkpointing and materialising DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    inline,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StringType, StructType

from flawmill.functions.columns import alias_columns
from flawmill.session import overridden
from flawmill.sources.storage import get_shared_folder

# Make Spark delete shuffle files when the query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of an expensive struct expression as columns.

    Predicate pushdown moves a filter on a projected column below the projection, evaluating the
    expression twice. A generator prevents this, because filters on its output cannot be pushed below it.
    """
    return rows.select("*", inline(array(struct_col)))


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames by name, prepending a ``label_col`` column that identifies each row's source."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def get_max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the maximum row per key by ``order_cols``, breaking ties on the other columns. Nulls sort lowest.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_cols)]
    max_rows_df = rows.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("winner"),
        *alias_columns(aggregates),
    )
    return max_rows_df.select(
        *(name if name in keys else f"winner.{name}" for name in rows.columns),
        *aggregates,
    )


def attach_observation(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that collects the given aggregates during the DataFrame's first action."""
    observation = Observation()
    return rows.observe(observation, *alias_columns(aggregates)), observation


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across writes in a ``with`` block. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, truncating its lineage. The result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_free(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and immediately delete its shuffle files to free disk space for later phases."""
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint(rows.select("*"))


def write_and_reread(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading it back. Use instead of ``checkpoint`` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, and each self-join squares that estimate until planning
    time is dominated by multiplying numbers with millions of digits. A file scan uses the actual file size.
    """
    path = f"{get_shared_folder(rows.sparkSession)}/flawmill/pass_{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class MaterialisedFrame:
    """A materialised DataFrame and the statistics collected while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict[str, Any]

    def select(self, *columns: Column | str) -> MaterialisedFrame:
        """Select the given columns, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def distinct(self, *columns: str) -> MaterialisedFrame:
        """Select the distinct values of the given columns, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns).distinct())

    def renamed(self, *names: str) -> MaterialisedFrame:
        """Return a copy with the columns renamed by position."""
        return replace(self, rows=self.rows.toDF(*names))


def materialise_with_stats(
    rows: DataFrame,
    materialise: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **aggregates: Column,
) -> MaterialisedFrame:
    """Materialise a DataFrame of scalars and structs, collecting its size and the given aggregates in the same pass."""
    observed_df, observation = attach_observation(
        rows,
        all_rows=count("*"),
        all_bytes=F.sum(_estimate_row_bytes(rows.schema)),
        **aggregates,
    )
    materialised_df = materialise(observed_df)
    metrics = observation.get
    return MaterialisedFrame(
        materialised_df,
        metrics["all_rows"],
        metrics["all_bytes"] or 0,
        {name: metrics[name] for name in aggregates},
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_row_bytes(schema: StructType, prefix: str = "") -> Column:
    """Estimate a row's in-memory size: 8 bytes of overhead, 8 per field, plus string and binary lengths."""
    row_bytes = lit(8 * (len(schema) + 1))
    for field in schema:
        if isinstance(field.dataType, StructType):
            row_bytes += _estimate_row_bytes(field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(f"{prefix}{field.name}"))
    return row_bytes
