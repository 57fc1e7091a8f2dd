"""Versioned datasets with atomic, non-destructive overwrites, either in full or by year.

Every write goes to a new directory, and a small manifest in ``_published`` then lists the current directories.
Readers see either the old or the new snapshot, a failed write changes nothing, and a dataset can be rebuilt
from itself. Superseded directories are retained for rollback; only those in the latest manifest are needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flawmill.schemas import to_ddl
from flawmill.sources import storage


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance partitions so that the number of output files scales with the data size.

    Spark coalesces small partitions and splits large ones based on runtime statistics, so a skewed year
    with a third of all rows is written by many tasks.
    """
    return df.hint("rebalance", *columns)


def is_partition_in_years(partition: str, years: Iterable[int]) -> bool:
    """Return whether a partition path such as 'zone=records/year=2024' or 'lake_year=2024' is in one of ``years``."""
    return any(partition.endswith(f"year={year}") for year in years)


@dataclass(frozen=True)
class Build:
    """A dataset snapshot. ``partitions`` maps each partition path to the id of the build that wrote it."""

    build_id: str
    columns: dict[str, str]
    partition_by: list[str]
    partitions: dict[str, str]

    def only(self, column_names: Iterable[str]) -> Build:
        """Project the build to the given columns, hiding the writing job's helper columns without rewriting files."""
        return replace(
            self, columns={name: self.columns[name] for name in column_names}
        )

    def within(self, predicate: Callable[[str], bool]) -> Build:
        """Return a copy of the build with only the partitions that match ``predicate``."""
        return replace(
            self,
            partitions={
                partition: build_id
                for partition, build_id in self.partitions.items()
                if predicate(partition)
            },
        )


class VersionedDataset:
    """A dataset stored as builds under ``folder``, in a Spark file format with shared read and write options."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        **options: object,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._format = file_format
        self._options = options
        self._history = f"{folder}/_published"

    def exists(self) -> bool:
        """Return whether any build has been published."""
        return bool(self._publications())

    def current(self) -> Build:
        """Return the most recently published build."""
        manifests = self._publications()
        if not manifests:
            raise LookupError(f"{self.folder} has not been built yet")
        return Build(**storage.read_metadata(self.spark, self._history, manifests[-1]))

    def read(self) -> DataFrame:
        """Read the current published build."""
        return self.rows_of(self.current())

    def rows_of(self, build: Build) -> DataFrame:
        """Read the given build, whether staged or published."""

        def load_paths(build_id: str, paths: list[str]) -> DataFrame:
            reader = self.spark.read.format(self._format).options(
                **self._options, basePath=self.location(build_id)
            )
            return (
                reader.schema(to_ddl(build.columns)).load(paths).select(*build.columns)
            )

        paths_by_build = (
            {}
            if build.partition_by
            else {build.build_id: [self.location(build.build_id)]}
        )
        for partition, build_id in build.partitions.items():
            paths_by_build.setdefault(build_id, []).append(
                self.location(build_id, partition)
            )
        dfs = [
            load_paths(build_id, paths) for build_id, paths in paths_by_build.items()
        ]
        return reduce(
            DataFrame.union,
            dfs or [self.spark.createDataFrame([], to_ddl(build.columns))],
        )

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Build:
        """Write a new build that is not visible to readers until published."""
        build_id = f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        writer = df.write.format(self._format).options(**self._options)
        writer.partitionBy(*partition_by).save(self.location(build_id))
        partition_glob = "/".join(f"{column}=*" for column in partition_by)
        partitions = (
            storage.glob_paths(self.spark, self.location(build_id), partition_glob)
            if partition_by
            else []
        )
        return Build(
            build_id,
            dict(df.dtypes),
            list(partition_by),
            dict.fromkeys(partitions, build_id),
        )

    def stage_years(
        self, df: DataFrame, years: Sequence[int] | None, partition_by: Sequence[str]
    ) -> Build:
        """Stage a build that overwrites the given years (all if none are given). Other years reuse their existing files."""
        build = self.stage(df, partition_by)
        if not years or not self.exists():
            return build
        retained_build = self.current().within(
            lambda partition: not is_partition_in_years(partition, years)
        )
        if (retained_build.columns, retained_build.partition_by) != (
            build.columns,
            build.partition_by,
        ):
            raise ValueError(
                f"{self.folder} is not divided by year or has other columns than the new rows"
            )
        return replace(build, partitions=retained_build.partitions | build.partitions)

    def publish(self, build: Build) -> None:
        """Commit a build as the current version. Publish an earlier build to roll back."""
        storage.write_metadata(
            self.spark,
            self._history,
            f"{len(self._publications()):08d}.json",
            asdict(build),
        )

    def location(self, *segments: str) -> str:
        """Return the path of a build or of one of its partitions."""
        return "/".join([self.folder, *segments])

    def _publications(self) -> list[str]:
        return storage.glob_paths(self.spark, self._history, "*.json")
