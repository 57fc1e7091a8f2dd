"""Incrementally update the stored tree and the final table from the change feed.

Each table tracks the current commit of every path, with a tombstone for paths that have no row, so the feed
can be merged in any batches and in any order. A merge rewrites only the affected year partitions, and
replaying a batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, sha2

from flawmill.operators.documents import filter_advisory_files
from flawmill.operators.frames import MaterialisedFrame, cached
from flawmill.operators.normalise import STANDARD, NormalisationRules, is_ok, normalise
from flawmill.operators.revisions import (
    find_pending_revisions,
    upsert_by_path,
    revisions_to_files,
    partition_year,
    with_revision_defaults,
)
from flawmill.operators.typed import final_columns_from_normalised
from flawmill.sources.builds import rebalance_by
from flawmill.sources.tables import read_for_parsing, read_table
from flawmill.sources.warehouse import TOMBSTONE_COLUMN, Table, Workspace

# Columns that determine whether a revision is pending for a path.
_FILE_STATE_COLUMNS = ("http_status", "fetched_at", "revision_id")
_QUARANTINE_COLUMNS = ("file_path", "revision_id", "reason", "body", "year")


def overwrite_tree(tree: Table, files: DataFrame) -> DataFrame:
    """Overwrite a stored tree with the fetched files."""
    return tree.replace(
        rebalance_by(_to_tree_rows(with_revision_defaults(files)), "year"), ["year"]
    )


def merge_revisions_into_tree(tree: Table, revisions: DataFrame) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into a stored tree and return it."""
    pending = find_pending_revisions(tree.read_stored(), revisions)
    if pending.n_rows:
        _merge(tree, pending, _to_tree_rows(revisions_to_files(revisions, pending)))
    return tree.read()


def get_final_by_path_table(workspace: Workspace) -> Table:
    """Return the final table that includes the merge key ``file_path`` and the ``refreshed`` flag."""
    return workspace.table(
        "final", "advisories_by_path", hidden=[*_FILE_STATE_COLUMNS, "year"]
    )


def build_final(
    files: DataFrame, workspace: Workspace, rules: NormalisationRules = STANDARD
) -> DataFrame:
    """Build ``advisories_by_path`` from all fetched files and clear the ``revised_files`` quarantine."""
    records = normalise(filter_advisory_files(with_revision_defaults(files)), rules)
    workspace.quarantine("revised_files").replace(
        records.select(*_QUARANTINE_COLUMNS).limit(0), ["year"]
    )
    return get_final_by_path_table(workspace).replace(
        rebalance_by(_to_final_rows(records), "year"), ["year"]
    )


def refresh_final(
    revisions: DataFrame, workspace: Workspace, rules: NormalisationRules = STANDARD
) -> DataFrame:
    """Merge pending revisions into ``advisories_by_path``, normalising only the revised documents.

    A row is removed if its file was deleted or no longer yields a valid record. Invalid files stay in quarantine
    until a later revision arrives. The table is published last, so an interrupted run leaves its revisions pending.
    """
    table = get_final_by_path_table(workspace)
    pending = find_pending_revisions(
        table.read_stored(), filter_advisory_files(revisions)
    )
    if pending.n_rows:
        with cached(
            normalise(
                filter_advisory_files(revisions_to_files(revisions, pending)), rules
            )
        ) as revised:
            rejected = revised.filter(~is_ok() & ~col("deleted"))
            _merge(
                workspace.quarantine("revised_files"),
                pending,
                rejected.select(*_QUARANTINE_COLUMNS),
            )
            _merge(table, pending, _to_final_rows(revised))
    return table.read()


def tree_apply_revisions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply the change feed to the fetched tree; return each path with its applied revision, if any, and body hash."""
    tree = (workspace or Workspace.scratch(spark)).table("raw", "tree")
    overwrite_tree(tree, read_table(spark, data_dir, "advisory_files"))
    merged = merge_revisions_into_tree(
        tree, read_table(spark, data_dir, "advisory_revisions")
    )
    return merged.select(
        "file_path", "revision_id", sha2("body", 256).alias("body_sha256")
    )


def incremental_final_refresh(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build the final table from the fetched files, refresh it from the feed, and return its risk columns."""
    workspace = workspace or Workspace.scratch(spark)
    build_final(read_for_parsing(spark, data_dir, "advisory_files"), workspace)
    refreshed = refresh_final(
        read_table(spark, data_dir, "advisory_revisions"), workspace
    )
    risk_columns = (
        "updated_date",
        "cisa_kev",
        "base_score",
        "attack_vector",
        "ssvc_decision",
        "cwe_number",
    )
    return refreshed.select(
        "file_path", "cve_id", "refreshed", *risk_columns, "impacted_products"
    )


def _merge(table: Table, pending: MaterialisedFrame, replacements: DataFrame) -> None:
    rows = upsert_by_path(table.read_stored(), pending, replacements)
    table.replace_years(rebalance_by(rows, "year"), pending.totals["years"])


def _to_tree_rows(files: DataFrame) -> DataFrame:
    return files.withColumnRenamed("deleted", TOMBSTONE_COLUMN).withColumn(
        "year", partition_year()
    )


def _to_final_rows(records: DataFrame) -> DataFrame:
    flags = isnotnull("revision_id").alias("refreshed"), (
        col("deleted") | ~is_ok()
    ).alias(TOMBSTONE_COLUMN)
    return records.select(
        "file_path",
        *final_columns_from_normalised(),
        *flags,
        *_FILE_STATE_COLUMNS,
        "year",
    )
