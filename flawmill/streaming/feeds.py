"""Streaming sources: a landing folder, or a stored table replayed in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flawmill.schemas import INPUT_SCHEMAS, to_ddl
from flawmill.session import configure, overridden
from flawmill.sources import storage
from flawmill.sources.tables import PARSE_BYTES_PER_TASK, read_table, table_path
from flawmill.sources.warehouse import Workspace

# Without a watermark, state grows with the feed, so it is kept in RocksDB on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame and the Spark settings for queries that read it."""

    rows: DataFrame
    settings: Mapping[str, str]

    def drain(self, writer: DataStreamWriter, checkpoint_folder: str) -> None:
        """Run a query on this feed from its checkpoint, blocking until all available data is processed."""
        with overridden(self.rows.sparkSession, self.settings):
            query = (
                writer.option("checkpointLocation", checkpoint_folder)
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    settings: Mapping[str, str] = ROCKSDB_STATE_SETTINGS,
) -> Feed:
    """Stream Parquet files from a landing folder, using the schema of an input table."""
    reader = configure(spark).readStream.schema(to_ddl(INPUT_SCHEMAS[table]))
    return Feed(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder), settings
    )


def replay_table(
    workspace: Workspace,
    data_dir: str,
    table: str,
    columns: Sequence[str] = (),
    n_batches: int = 3,
) -> Feed:
    """Replay an input table, or selected columns, in about ``n_batches`` micro-batches (more if it is very large).

    New input files are first copied to a landing folder in the workspace and split, without a shuffle, into enough
    files for the batches. Spark's checkpoint and file sink log make this copy exactly-once, so the stream's source
    folder stays the same as the table grows. To stream files in place, use ``read_parquet_stream``.
    """
    spark = workspace.spark
    selected_columns = columns or INPUT_SCHEMAS[table]
    landing_dir = workspace.path(f"replay/{'-'.join([table, *columns])}")
    _, n_bytes = storage.get_storage_usage(spark, table_path(data_dir, table))
    n_tasks = max(
        min(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_bytes / n_batches / PARSE_BYTES_PER_TASK),
        ),
        1,
    )
    rows_per_file = math.ceil(
        read_table(spark, data_dir, table).count() / (n_batches * n_tasks)
    )
    # Use a glob pattern so that the path can be either a single file or a folder.
    source = read_parquet_stream(
        spark, table_path(storage.escape_glob(data_dir), f"{{{table}}}"), table
    )
    writer = source.rows.select(*selected_columns).writeStream.format("parquet")
    source.drain(
        writer.options(path=f"{landing_dir}/files", maxRecordsPerFile=rows_per_file),
        f"{landing_dir}/checkpoint",
    )
    n_files = len(storage.glob_paths(spark, f"{landing_dir}/files", "*.parquet"))
    return read_parquet_stream(
        spark,
        f"{landing_dir}/files",
        table,
        min(max(math.ceil(n_files / n_batches), 1), MAX_FILES_PER_BATCH),
    )
