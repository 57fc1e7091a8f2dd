"""Readers for the input tables, each stored as a ``NAME.parquet`` file or folder in the data directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from flawmill.schemas import INPUT_SCHEMAS, to_ddl
from flawmill.session import configure
from flawmill.sources import storage

# JSON compresses so well that even this much input justifies a separate parsing task.
PARSE_BYTES_PER_TASK = 128 * 1024
# At or above this size per core, a table has enough row groups for the scan to use every core.
SPLITTABLE_BYTES_PER_CORE = 32 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    reader = configure(spark).read.schema(to_ddl(INPUT_SCHEMAS[name]))
    return reader.parquet(storage.escape_glob(table_path(data_dir, name)))


def read_listing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the source tree's top-level entries and nested entries."""
    return read_table(spark, data_dir, "root_entries"), read_table(
        spark, data_dir, "tree_entries"
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with enough partitions to parse its JSON in parallel.

    A small table with few files would be parsed by only one or two cores, so it is repartitioned first.
    Large tables keep their scan partitioning to avoid a shuffle.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    n_files, n_bytes = storage.get_storage_usage(spark, table_path(data_dir, name))
    n_tasks = min(n_cores, math.ceil(n_bytes / PARSE_BYTES_PER_TASK))
    if n_files >= n_tasks or n_bytes >= n_cores * SPLITTABLE_BYTES_PER_CORE:
        return df
    return df.repartition(n_tasks)


def register_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register an input table as a temporary view for SQL and ``spark.table``, and return the view name."""
    view_name = f"input_{name}"
    read_table(spark, data_dir, name).createOrReplaceTempView(view_name)
    return view_name
