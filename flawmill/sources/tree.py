"""Readers for source tree documents, from a file system folder or from the tables that mirror one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_replace, substr

from flawmill.functions.columns import or_blank
from flawmill.operators.frames import materialise_with_stats
from flawmill.operators.joins import broadcast_if_small
from flawmill.operators.manifest import build_manifest
from flawmill.schemas import INPUT_SCHEMAS, to_ddl
from flawmill.session import configure
from flawmill.sources import storage
from flawmill.sources.tables import read_for_parsing, read_listing, read_table

_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(//[^/]*)?"


def read_tree(
    spark: SparkSession, folder: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Read the advisory files under a tree's year folders, one row per file, with the ``advisory_files`` schema.

    Only the year folders are listed here; Spark lists their contents in parallel. Paths are
    relative to ``folder``. Zero-byte files have an empty body and a null ``fetched_at``. For trees with
    many millions of files, compact them once with ``plans.archive``.
    """
    year_glob = (
        "{{{}}}".format(",".join(f"{year:04d}" for year in years))
        if years
        else "[0-9]" * 4
    )
    year_folders = [
        f"{folder}/{name}"
        for name in storage.glob_paths(configure(spark), folder, year_glob)
    ]
    if not year_folders:
        return spark.createDataFrame([], to_ddl(INPUT_SCHEMAS["advisory_files"]))
    files = spark.read.load(
        year_folders,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="CVE-*.json",
    )
    prefix = regexp_replace(
        lit(f"{storage.qualify_path(spark, folder)}/"), _SCHEME_AND_HOST_PATTERN, ""
    )

    def to_relative_path(path: Column) -> Column:
        return substr(
            regexp_replace(path, _SCHEME_AND_HOST_PATTERN, ""), length(prefix) + 1
        ).alias("file_path")

    non_empty_files = files.select(
        to_relative_path(storage.source_file_path()),
        col("modificationTime").alias("fetched_at"),
        "content",
    )
    empty_files = (
        storage.list_input_files(files)
        .select(to_relative_path(col("path")))
        .join(non_empty_files, "file_path", "left_anti")
    )
    body = or_blank(col("content").cast("string")).alias("body")
    all_files = non_empty_files.unionByName(empty_files, allowMissingColumns=True)
    return all_files.select(
        "file_path", lit(200).alias("http_status"), "fetched_at", body
    )


def read_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``advisory_files`` rows whose paths appear in the tree listing.

    The few unlisted paths are found without reading document bodies. As long as they are small enough
    to broadcast, the anti join excludes them without shuffling the documents.
    """
    paths = read_table(spark, data_dir, "advisory_files").select("file_path")
    unlisted_paths = materialise_with_stats(
        paths.join(
            build_manifest(*read_listing(spark, data_dir)), "file_path", "left_anti"
        )
    )
    files = read_for_parsing(spark, data_dir, "advisory_files")
    return files.join(broadcast_if_small(unlisted_paths), "file_path", "left_anti")
