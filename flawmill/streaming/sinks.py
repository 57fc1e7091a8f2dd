"""Exactly-once append and upsert streaming sinks on plain Parquet."""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flawmill.operators.frames import get_max_row_per_key
from flawmill.schemas import to_ddl
from flawmill.sources import storage
from flawmill.streaming.feeds import Feed


def append_stream(
    feed: Feed, stream: DataFrame, folder: str, partition_by: str
) -> DataFrame:
    """Append a stream to a table and return the table. The file sink log excludes files from failed attempts."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{folder}/rows")
        .partitionBy(partition_by)
    )
    feed.drain(writer, f"{folder}/checkpoint")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/rows")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that supports streaming upserts and deletes.

    Each batch writes only its changes to a new folder named after it, so write cost scales with batch size.
    Readers pick one successful attempt per batch, then the latest change per key. Periodically a batch
    writes a full snapshot instead, which limits how much of the changelog readers have to merge.
    """

    folder: str
    columns: Mapping[str, str]
    key: Sequence[str]
    batches_per_snapshot: int = 32

    def maintain(
        self,
        feed: Feed,
        stream: DataFrame,
        compute_changes: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> DataFrame:
        """Apply each micro-batch of ``stream``, optionally transformed by ``compute_changes``, and return the table."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.apply(
                compute_changes(batch, batch_id) if compute_changes else batch, batch_id
            )

        feed.drain(
            stream.writeStream.outputMode("update").foreachBatch(write_batch),
            f"{self.folder}/checkpoint",
        )
        return self.read(stream.sparkSession)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert rows, one per key. If the optional ``removed`` column is true, delete the key instead."""
        removed_flag = (
            "removed" if "removed" in changes.columns else lit(False).alias("removed")
        )
        changes = changes.select(
            *self.columns, removed_flag, lit(batch_id).cast("bigint").alias("batch_id")
        )
        output_type = "changes"
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            changes = self._latest(
                self._log(changes.sparkSession, batch_id).unionByName(changes)
            )
            output_type = "snapshot"
        changes.write.parquet(
            f"{self.folder}/rows/{uuid.uuid4().hex[:8]}-{batch_id:012d}-{output_type}"
        )

    def read(
        self,
        spark: SparkSession,
        before: float = math.inf,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of the last completed batch, or ``before`` a given batch, which may be a retry.

        ``narrow`` filters the changelog before it is merged. If it keeps a change, it must
        also keep all later changes for that key.
        """
        changelog = self._log(spark, before)
        return self._latest(narrow(changelog) if narrow else changelog).select(
            *self.columns
        )

    def _latest(self, changelog: DataFrame) -> DataFrame:
        return get_max_row_per_key(changelog, self.key, ["batch_id"]).filter(
            ~col("removed")
        )

    def _log(self, spark: SparkSession, before: float) -> DataFrame:
        completed_folders = (
            marker.split("/")[0]
            for marker in storage.glob_paths(spark, f"{self.folder}/rows", "*/_SUCCESS")
        )
        folder_by_batch = {int(name.split("-")[1]): name for name in completed_folders}
        batch_folders = [
            name
            for batch_id, name in sorted(folder_by_batch.items())
            if batch_id < before
        ]
        start_index = max(
            (
                index
                for index, name in enumerate(batch_folders)
                if name.endswith("snapshot")
            ),
            default=0,
        )
        reader = spark.read.schema(
            f"{to_ddl(self.columns)}, removed boolean, batch_id bigint"
        )
        return reader.parquet(
            *(f"{self.folder}/rows/{name}" for name in batch_folders[start_index:])
        )


@dataclass(frozen=True)
class InsertOnlyTable(UpsertTable):
    """A keyed table whose writer must insert each key only once, so no merging or snapshots are needed."""

    batches_per_snapshot: int = sys.maxsize

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per key not written by an earlier batch. Duplicates are combined before the shuffle.

        The batch's key range is pushed down to the scan, so most stored files are skipped if keys increase over time.
        """
        min_key, max_key = batch.agg(F.min(self.key[0]), F.max(self.key[0])).first()
        stored_rows = self.read(batch.sparkSession, before=batch_id).filter(
            col(self.key[0]).between(min_key, max_key)
        )
        return batch.dropDuplicates(list(self.key)).join(
            stored_rows.hint("merge"), list(self.key), "left_anti"
        )

    def _latest(self, changelog: DataFrame) -> DataFrame:
        return changelog
