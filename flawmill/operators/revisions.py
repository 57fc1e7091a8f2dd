"""Parse revisions from the source tree's change feed and apply them to the stored files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull, lit, when, zeroifnull

from flawmill.functions.columns import first_matching_label, evaluate_once, struct_of
from flawmill.functions.names import extract_path_year
from flawmill.operators import assessments, triage
from flawmill.operators.documents import is_published, parse_documents
from flawmill.operators.frames import (
    MaterialisedFrame,
    get_max_row_per_key,
    materialise_with_stats,
    with_struct_fields,
)
from flawmill.operators.joins import broadcast_if_small

COMMIT_ORDER = ("committed_at", "revision_id")

# Extractors for the fields that can be tracked through the change feed.
_FIELD_EXTRACTORS = {
    "base_score": assessments.base_score,
    "ssvc_exploitation": lambda: triage.standard_answers()["ssvc_exploitation"],
    "ssvc_decision": lambda: triage.standard_answers()["ssvc_decision"],
    "cisa_kev": lambda: triage.kev()["cisa_kev"],
}


def is_deletion() -> Column:
    """Return whether a revision deletes its file."""
    return col("change_type") == "deleted"


def extract_revision_states(revisions_df: DataFrame, *field_names: str) -> DataFrame:
    """Extract each feed row's ``status`` (deleted, published or withdrawn) and the requested score, SSVC and KEV fields.

    The fields are null unless the status is 'published'. A revision without a parseable body has no
    information about the advisory and is skipped, unless it is a deletion.
    """

    def build_state(status: Column) -> Column:
        has_published_status = status == "published"
        return struct_of(
            status=status,
            **{
                name: when(has_published_status, _FIELD_EXTRACTORS[name]())
                for name in field_names
            },
        )

    status = first_matching_label(
        {"deleted": is_deletion(), "published": is_published()}, otherwise="withdrawn"
    )
    valid_df = parse_documents(revisions_df).filter(
        is_deletion() | isnotnull("document")
    )
    return with_struct_fields(valid_df, evaluate_once(status, build_state)).select(
        "cve_id", *COMMIT_ORDER, "status", *field_names
    )


def find_pending_revisions(
    files_df: DataFrame, revisions_df: DataFrame
) -> MaterialisedFrame:
    """Return (file_path, revision_id) for revisions not yet applied, with the affected ``years`` in ``totals``.

    The latest usable revision of each path is pending if the file has no successful fetch or was fetched
    before the commit. On equal timestamps, it is pending only if the file has a lower, non-null ``revision_id``.
    Only metadata columns are compared, so no document bodies are shuffled.
    """
    usable_df = revisions_df.filter(is_deletion() | isnotnull("body")).select(
        "file_path", *COMMIT_ORDER
    )
    stored_cols = "file_path", "fetched_at", col("revision_id").alias("held")
    stored_df = files_df.filter(col("http_status") == 200).select(*stored_cols)
    committed_at = col("committed_at")
    fetched_at = col("fetched_at")
    is_newer = (committed_at > fetched_at) | (
        (committed_at == fetched_at) & (col("revision_id") > col("held"))
    )
    latest_df = get_max_row_per_key(usable_df, ["file_path"], COMMIT_ORDER).join(
        stored_df, "file_path", "left"
    )
    pending_df = latest_df.filter(fetched_at.isNull() | is_newer).select(
        "file_path", "revision_id"
    )
    return materialise_with_stats(pending_df, years=collect_set(partition_year()))


def partition_year() -> Column:
    """Return the partition year from the first four characters of the path, or 0 if they are not a year."""
    return zeroifnull(extract_path_year(col("file_path")))


def with_revision_defaults(files_df: DataFrame) -> DataFrame:
    """Add default ``revision_id`` and ``deleted`` columns to fetched files to match the ``revisions_to_files`` schema."""
    return files_df.withColumns(
        {"revision_id": lit(None).cast("bigint"), "deleted": lit(False)}
    )


def revisions_to_files(
    revisions_df: DataFrame, pending: MaterialisedFrame
) -> DataFrame:
    """Convert pending revisions to the fetched files schema, plus ``revision_id`` and a ``deleted`` flag.

    ``fetched_at`` is set to the commit time, so replaying the feed finds no pending revisions.
    """
    return (
        revisions_df.join(broadcast_if_small(pending), "revision_id", "left_semi")
        .dropDuplicates(["revision_id"])
        .withColumns(
            {
                "http_status": lit(200),
                "fetched_at": col("committed_at"),
                "deleted": is_deletion(),
            }
        )
        .select(
            "file_path", "http_status", "fetched_at", "body", "revision_id", "deleted"
        )
    )


def upsert_by_path(
    stored_df: DataFrame, pending: MaterialisedFrame, updates_df: DataFrame
) -> DataFrame:
    """Return the new contents of the affected year partitions: stored rows with no pending revision, plus the updates."""
    unchanged_df = stored_df.filter(col("year").isin(pending.totals["years"])).join(
        broadcast_if_small(pending), "file_path", "left_anti"
    )
    return unchanged_df.unionByName(updates_df)
