"""Warehouse catalog tables, and the workspace that contains them and the lake."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flawmill.glossary import DESCRIPTIONS
from flawmill.schemas import to_ddl
from flawmill.session import configure
from flawmill.sources import storage
from flawmill.sources.builds import Build, VersionedDataset
from flawmill.sources.csv_files import csv_files
from flawmill.sources.lake import Lake

# Soft-delete flag: marks a row that only records the deletion of its key.
TOMBSTONE_COLUMN = "tombstone"
# Spark's placeholder for a null value in partition folder names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table(VersionedDataset):
    """A Parquet table, optionally partitioned by year. ``database.name`` is a view of the current build.

    The view excludes ``hidden`` columns and rows flagged by ``TOMBSTONE_COLUMN``, which only merges need.
    ``descriptions`` maps column names to their catalog comments.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        database_folder: str,
        name: str,
        hidden: Sequence[str] = (),
        descriptions: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, f"{database_folder}/{name}")
        self.name = f"{database}.{name}"
        self._database = database
        self._database_folder = database_folder
        self._hidden = (*hidden, TOMBSTONE_COLUMN)
        self._descriptions = descriptions or {}

    def read(self) -> DataFrame:
        """Read the published rows. Without a persistent metastore, the table is re-registered from its folder."""
        build = self.current()
        if not self.spark.catalog.tableExists(self._stored_name(build)):
            self._expose(build)
        return self.spark.table(self.name)

    def read_stored(self) -> DataFrame:
        """Read the published rows, including hidden columns and tombstones."""
        return self.rows_of(self.current())

    def publish(self, build: Build) -> None:
        """Mark a build as current and point the table's view at it."""
        super().publish(build)
        self._expose(build)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite and return the table, creating it and its database if needed."""
        self.publish(self.stage(rows, partition_by))
        return self.spark.table(self.name)

    def replace_years(
        self, rows: DataFrame, years: Sequence[int] | None, year_column: str = "year"
    ) -> DataFrame:
        """Overwrite some or all year partitions with ``rows``, leaving the rest untouched, and return the table."""
        self.publish(self.stage_years(rows, years, [year_column]))
        return self.spark.table(self.name)

    def ensure_database(self) -> None:
        """Create the table's database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION ?",
            [self._database_folder],
        )

    def _stored_name(self, build: Build) -> str:
        return f"{self.name}__{build.build_id}"

    def _expose(self, build: Build) -> None:
        self.ensure_database()
        backing_table = self._stored_name(build)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(build.partition_by)})"
            if build.partition_by
            else ""
        )
        definition = f"{backing_table} ({to_ddl(build.columns)}) USING parquet {partition_clause}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {definition} LOCATION ?",
            [self.location(build.build_id)],
        )
        if build.partitions:
            self._add_partitions(build)
        visible_columns = [name for name in build.columns if name not in self._hidden]
        comments = {
            name: f" COMMENT {json.dumps(text)}"
            for name, text in self._descriptions.items()
        }
        columns_ddl = ", ".join(
            name + comments.get(name, "") for name in visible_columns
        )
        source_sql = (
            f"{backing_table} WHERE NOT {TOMBSTONE_COLUMN}"
            if TOMBSTONE_COLUMN in build.columns
            else backing_table
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} ({columns_ddl}) AS SELECT {', '.join(visible_columns)} FROM {source_sql}"
        )

    def _add_partitions(self, build: Build) -> None:
        # Use named parameters because Spark 4.1 binds more than four positional ones incorrectly here.
        clauses, locations = [], {}
        for index, (partition, build_id) in enumerate(build.partitions.items()):
            clauses.append(
                f"PARTITION ({partition.replace(_HIVE_DEFAULT_PARTITION, 'NULL')}) LOCATION :folder{index}"
            )
            locations[f"folder{index}"] = self.location(build_id, partition)
        self.spark.sql(
            f"ALTER TABLE {self._stored_name(build)} ADD IF NOT EXISTS {' '.join(clauses)}",
            locations,
        )


@dataclass(frozen=True)
class Workspace:
    """The outputs of one deployment: lake, exports and tables. Databases are named ``<prefix>_<layer>``."""

    spark: SparkSession
    folder: str
    prefix: str = "advisories"

    def __post_init__(self) -> None:
        if not self.prefix.isidentifier():
            raise ValueError(f"{self.prefix!r} cannot start the name of a database")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the cluster's shared folder."""
        run_id = f"run_{uuid.uuid4().hex[:12]}"
        return cls(
            configure(spark),
            f"{storage.get_shared_folder(spark)}/flawmill/{run_id}",
            run_id,
        )

    def path(self, name: str) -> str:
        """Return the path of a folder in the workspace."""
        return f"{self.folder}/{name}"

    def table(self, layer: str, name: str, hidden: Sequence[str] = ()) -> Table:
        """Return a workspace table, which may not exist yet. Bronze and final tables get column comments."""
        descriptions = DESCRIPTIONS if layer in ("bronze", "final") else None
        return Table(
            self.spark,
            f"{self.prefix}_{layer}",
            self.path(layer),
            name,
            hidden,
            descriptions,
        )

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table for a job's rejected rows."""
        return self.table("quarantine", name)

    def csv(self, name: str) -> VersionedDataset:
        """Return a CSV dataset in the workspace, which may not exist yet."""
        return csv_files(self.spark, self.path(name))

    @property
    def lake(self) -> Lake:
        """The output of the extract stage."""
        return Lake(self.spark, self.path("lake"))

    @property
    def bronze(self) -> Table:
        """The output of the load stage, partitioned by lake year because a line's own ``year`` is not validated."""
        return self.table("bronze", "records", hidden=["lake_year"])

    @property
    def final(self) -> Table:
        """The output of the transform stage."""
        return self.table("final", "advisories")

    @property
    def typed(self) -> Table:
        """The wider typed table, partitioned by year, that reports use as their ``records`` input."""
        return self.table("final", "advisories_by_year")
