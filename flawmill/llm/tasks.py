"""Helpers for running vectorised code in Spark tasks, on text slices small enough to bound worker memory."""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, sha2, substring, unhex
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from flawmill.functions.columns import or_blank
from flawmill.llm.arrays import lengths_to_offsets, mark_run_starts
from flawmill.sources import storage

Batches = Iterator[pa.RecordBatch]

# The per-word arrays for a slice use about twenty times its size in memory.
SLICE_BYTES = 2 << 20
# Overhead added to each row's text size, which also bounds the number of rows per slice.
_ROW_OVERHEAD_BYTES = 512
# Maximum number of partial sums combined by one task or the driver.
_FAN_IN = 16
_PARTIAL_SUM_SCHEMA = pa.schema({"task": pa.int64(), "values": pa.binary()})


def text_column() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return or_blank(col("text").cast("string"))


def select_documents(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_column().alias("text")
    )


def text_digest() -> Column:
    """Return a 128-bit digest of ``text``. The probability of a collision among 10^12 texts is about 10^-15."""
    return unhex(substring(sha2(text_column(), 256), 1, 32))


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices of at most ``n_bytes`` of ``text`` plus one row."""
    for batch in batches:
        texts = batch["text"].cast(pa.string())
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        byte_offsets = lengths_to_offsets(
            pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
        )[:-1]
        starts = np.flatnonzero(mark_run_starts(byte_offsets // n_bytes))
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``mapInArrow`` after making this package available on the executors."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: pa.Schema,
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice to produce the columns of ``schema``. The input must have a ``text`` column."""

    def process_slices(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(batch_slice), schema=schema)
            for batch_slice in slice_batches(batches, n_bytes)
        )

    return map_batches(df, process_slices, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], list], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each group to produce the columns of ``schema``. The caller must bound the group size."""
    _distribute_package(df.sparkSession)
    grouped = df.groupBy(*keys)
    return grouped.applyInArrow(
        lambda group: pa.table(func(group), schema=schema), from_arrow_schema(schema)
    )


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType, *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` slice by slice as an Arrow UDF. All other columns stay in the JVM."""
    _distribute_package(SparkSession.active())
    names = ["text", *map(str, range(len(extra_cols)))]

    def process_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*batch_slice.columns).cast(return_type)
            for batch_slice in slice_batches([pa.record_batch(list(columns), names)])
        ]
        return pa.concat_arrays(results) if results else pa.array([], return_type)

    return arrow_udf(process_slices, from_arrow_type(return_type))(
        text_column(), *extra_cols
    )


def sum_over_partitions(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum one fixed-size vector per partition, using tree aggregation so that each task receives only a few."""

    def serialise_vector(vector: np.ndarray) -> Batches:
        if vector.any():
            columns = [
                [TaskContext.get().partitionId()],
                [vector.astype(np.float64).tobytes()],
            ]
            yield pa.record_batch(columns, schema=_PARTIAL_SUM_SCHEMA)

    def sum_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (
                np.frombuffer(partial_sum.as_buffer())
                for batch in batches
                for partial_sum in batch["values"]
            ),
            np.zeros(size),
        )

    n_partitions = df.rdd.getNumPartitions()
    sums_df = map_batches(
        df,
        lambda batches: serialise_vector(compute_vector(batches)),
        _PARTIAL_SUM_SCHEMA,
    )
    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        repartitioned_df = sums_df.repartitionById(
            n_partitions, col("task").cast("int")
        )
        sums_df = map_batches(
            repartitioned_df,
            lambda batches: serialise_vector(sum_vectors(batches)),
            _PARTIAL_SUM_SCHEMA,
        )
    return sum_vectors(sums_df.toArrow().to_batches())


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was imported from a submitted archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = f"{storage.get_shared_folder(spark)}/flawmill"
    filename = f"code_{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, folder, filename, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, f"{folder}/{filename}"))
