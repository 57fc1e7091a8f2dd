"""Public exports: plain files at a fixed path per year, for consumers that use no manifest or catalog.

Each export path is a directory whose files are staged and then published with a single rename. On a file system with
atomic renames, a listing shows all the old files, all the new ones or, briefly, none; never a mixture.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, regexp_extract

from flawmill.schemas import RECORD_SCHEMA, to_ddl
from flawmill.sources import storage
from flawmill.sources.builds import VersionedDataset, rebalance_by
from flawmill.sources.csv_files import CSV_OPTIONS


@dataclass(frozen=True)
class ExportLayout:
    """File layout of an export format. ``folder`` has a year placeholder; ``address`` is the path given to consumers."""

    folder: str
    address: str
    suffix: str
    columns: tuple[str, ...]
    file_format: str
    options: Mapping[str, object]


NDJSON_LAYOUT = ExportLayout(
    "NDjson_files/{}",
    "NDjson_files/{}/*.ndjson",
    ".ndjson",
    ("line_text",),
    "text",
    {"lineSep": "\n"},
)
CSV_LAYOUT = ExportLayout(
    "cve_csvs/cve_data_{}.csv",
    "cve_csvs/cve_data_{}.csv",
    ".csv",
    tuple(RECORD_SCHEMA),
    "csv",
    CSV_OPTIONS,
)
_YEAR_GLOB = "[0-9]" * 4


class PublicFolder:
    """Stages, publishes and reads the exports under ``folder`` for a single run.

    A run may overwrite its own exports, and the superseded files are retained in its staging directory ``_run_*``.
    It never removes files from other writers: publishing fails while such files occupy an export path.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._work = f"{folder}/_run_{uuid.uuid4().hex}"
        # Maps each export path published by this run to the staging directory its files came from.
        self._origins: dict[str, str] = {}

    def check_free(self, layout: ExportLayout) -> None:
        """Raise ``FileExistsError`` if any of the layout's export paths was created by another writer."""
        if conflicting_paths := [
            export_path
            for export_path in self._addresses(layout)
            if export_path not in self._origins
        ]:
            raise FileExistsError(
                f"{self.folder} holds files that this run did not write: {', '.join(conflicting_paths)}"
            )

    def stage(self, layout: ExportLayout, df: DataFrame) -> dict[str, str]:
        """Stage ``df`` by its ``year`` column and return the staging directory for each export path.

        Each partition writes its own files, so apply ``rebalance_by`` on year first to scale file count with data size.
        """
        return self._stage(layout, df.select("year", *layout.columns), ["year"])

    def stage_named(self, layout: ExportLayout, df: DataFrame) -> dict[str, str]:
        """Like ``stage``, but write each row to the file given by ``file_name``, ordered by ``line_no``.

        A file too large for one task is split, and its extra parts get generated names in the same directory.
        """
        partition_by = ["year", "file_name"]
        sorted_df = rebalance_by(df, *partition_by).sortWithinPartitions(
            *partition_by, "line_no"
        )
        return self._stage(
            layout, sorted_df.select(*partition_by, *layout.columns), partition_by
        )

    def publish(self, layout: ExportLayout, staging_dirs: Mapping[str, str]) -> None:
        """Replace all of the layout's exports with the staged files. Years with no staged files are unpublished."""
        self.check_free(layout)
        for export_path in sorted({*self._addresses(layout), *staging_dirs}):
            target_dir = f"{self.folder}/{export_path}"
            if export_path in self._origins:
                storage.move(self.spark, target_dir, self._origins[export_path])
                del self._origins[export_path]
            if export_path in staging_dirs:
                storage.move(self.spark, staging_dirs[export_path], target_dir)
                self._origins[export_path] = staging_dirs[export_path]

    def read(self, layout: ExportLayout) -> DataFrame:
        """Read the layout's published files with all columns as strings, plus each row's source ``address``."""
        schema = to_ddl(dict.fromkeys(layout.columns, "string"))
        if not self._addresses(layout):
            return self.spark.createDataFrame([], f"address string, {schema}")
        reader = (
            self.spark.read.format(layout.file_format)
            .options(**layout.options)
            .schema(schema)
        )
        path_glob = (
            f"{storage.escape_glob(self.folder)}/{layout.folder.format(_YEAR_GLOB)}"
        )
        year = regexp_extract(
            storage.source_file_path(),
            layout.folder.format(f"({_YEAR_GLOB})") + "/[^/]*$",
            1,
        )
        address = format_string(layout.address.format("%s"), year).alias("address")
        return reader.load(path_glob, pathGlobFilter=f"*{layout.suffix}").select(
            address, *layout.columns
        )

    def _addresses(self, layout: ExportLayout) -> list[str]:
        return storage.glob_paths(
            self.spark, self.folder, layout.folder.format(_YEAR_GLOB)
        )

    def _stage(
        self, layout: ExportLayout, df: DataFrame, partition_by: list[str]
    ) -> dict[str, str]:
        """Write ``df`` and move its part files into a flat directory per year, using ``file_name`` or the layout's suffix."""
        dataset = VersionedDataset(
            self.spark, self._work, layout.file_format, **layout.options
        )
        build = dataset.stage(df, partition_by)
        staging_dirs = {}
        for partition_index, partition in enumerate(build.partitions):
            year, *file_names = (
                unquote(segment.partition("=")[2]) for segment in partition.split("/")
            )
            partition_dir = dataset.location(build.build_id, partition)
            staging_dir = dataset.location(build.build_id, year)
            for part_file in storage.glob_paths(self.spark, partition_dir, "part-*"):
                # A task reuses the same part file name in every partition, so append the index to avoid collisions.
                file_name = (
                    file_names.pop()
                    if file_names
                    else f"{part_file.rpartition('.')[0]}-{partition_index}{layout.suffix}"
                )
                storage.move(
                    self.spark,
                    f"{partition_dir}/{part_file}",
                    f"{staging_dir}/{file_name}",
                )
            staging_dirs[layout.folder.format(year.zfill(4))] = staging_dir
        return staging_dirs
