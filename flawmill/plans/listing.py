"""Build manifests and fetch plans from the source tree listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    equal_null,
    isnotnull,
    isnull,
    lit,
    sha1,
    sort_array,
    when,
)

from flawmill.functions.columns import first_matching_label, coalesce_array
from flawmill.functions.names import is_advisory_path
from flawmill.operators.manifest import (
    list_advisory_entries,
    build_manifest,
    list_subfolders,
    year_folders,
)
from flawmill.sources.tables import read_listing, read_table


def build_fetch_plan(listed: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``action`` needed to sync each file with the manifest. Bodies are hashed before the join."""
    body_sha = when(col("http_status") == 200, sha1("body"))
    fetched = files.select(
        "file_path", body_sha.alias("body_sha"), lit(True).alias("fetched")
    )
    is_listed = isnotnull("subdir_path")
    actions = {
        "fetch_new": isnull("fetched"),
        "retry": is_listed & isnull("body_sha"),
        "fetch_changed": is_listed & ~equal_null("content_sha", "body_sha"),
        "drop": ~is_listed & is_advisory_path(col("file_path")),
    }
    return (
        listed.join(fetched, "file_path", "full")
        .select(
            "file_path", first_matching_label(actions).alias("action"), "size_bytes"
        )
        .dropna(subset="action")
    )


def list_year_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subfolders and advisory files in each year folder, reporting zero for empty folders."""
    root, tree = read_listing(spark, data_dir)
    counts_by_year = (
        list_subfolders(root, tree)
        .join(
            list_advisory_entries(tree).groupBy("subdir_path").count(),
            "subdir_path",
            "left",
        )
        .groupBy("year_folder")
        .agg(count("*").alias("n_subdirs"), F.sum("count").alias("n_files"))
    )
    return year_folders(root).join(counts_by_year, "year_folder", "left").fillna(0)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every advisory file to fetch, with its folders and download URL."""
    manifest = build_manifest(*read_listing(spark, data_dir))
    return manifest.select(
        "file_path", "year_folder", "subdir", "file_name", "download_url"
    )


def manifest_by_subdir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted names, count and total size of the advisory files in each subfolder.

    The output requires one array of names per folder; the source tree stores at most a thousand
    ids in a folder, which bounds its size. ``file_manifest`` has the same content without arrays.
    """
    root, tree = read_listing(spark, data_dir)
    subdir_stats = (
        list_advisory_entries(tree)
        .groupBy("subdir_path")
        .agg(
            sort_array(collect_list("file_name")).alias("file_names"),
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    return (
        list_subfolders(root, tree)
        .drop("subdir")
        .join(subdir_stats, "subdir_path", "left")
        .withColumn("file_names", coalesce_array(col("file_names")))
        .fillna(0)
    )


def incremental_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paths to fetch, retry, refetch or drop, so that a run transfers only what changed."""
    return build_fetch_plan(
        build_manifest(*read_listing(spark, data_dir)),
        read_table(spark, data_dir, "advisory_files"),
    )
