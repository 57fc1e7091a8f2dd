"""Build the manifest of advisory files from the source tree listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flawmill.functions.names import is_advisory_name

# Top-level folders that contain no advisories.
IGNORED_FOLDERS = (".github", "assets")


def year_folders(root_entries_df: DataFrame) -> DataFrame:
    """List the top-level folders that may contain advisories. Folder names need not be numeric."""
    name = col("entry_name")
    folders_df = root_entries_df.filter(
        (col("entry_type") == "dir") & ~name.isin(*IGNORED_FOLDERS)
    )
    return folders_df.select(name.alias("year_folder"))


def list_subfolders(
    root_entries_df: DataFrame, tree_entries_df: DataFrame
) -> DataFrame:
    """List the immediate subfolders of the year folders."""
    return (
        tree_entries_df.filter(col("entry_type") == "dir")
        .select("parent_path", "entry_path", "entry_name")
        .toDF("year_folder", "subdir_path", "subdir")
        .join(year_folders(root_entries_df), "year_folder", "left_semi")
    )


def list_advisory_entries(tree_entries_df: DataFrame) -> DataFrame:
    """List regular files with advisory file names, at any depth, with their parent folder as ``subdir_path``."""
    return (
        tree_entries_df.filter(
            (col("entry_type") == "file") & is_advisory_name(col("entry_name"))
        )
        .withColumnsRenamed(
            {
                "parent_path": "subdir_path",
                "entry_path": "file_path",
                "entry_name": "file_name",
            }
        )
        .drop("entry_type")
    )


def build_manifest(root_entries_df: DataFrame, tree_entries_df: DataFrame) -> DataFrame:
    """Return the advisory files located directly in an immediate subfolder of a year folder."""
    return list_advisory_entries(tree_entries_df).join(
        list_subfolders(root_entries_df, tree_entries_df), "subdir_path"
    )
