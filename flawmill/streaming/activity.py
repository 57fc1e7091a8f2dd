"""Streaming activity metrics for the change feed: daily counts, edit sessions and enrichment delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    current_timestamp,
    equal_null,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from flawmill.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from flawmill.operators.documents import is_published, parse_documents
from flawmill.operators.frames import materialise_with_stats
from flawmill.operators.joins import broadcast_if_small
from flawmill.operators.ordered import (
    RunningAggregate,
    with_range_chunks,
    with_running_aggregates,
)
from flawmill.operators.revisions import is_deletion
from flawmill.operators.spans import merge_spans, aggregate_spans_by_slot
from flawmill.sources.warehouse import Workspace
from flawmill.streaming.feeds import Feed, replay_table
from flawmill.streaming.sinks import UpsertTable

SESSION_GAP_MICROS = MICROS_PER_HOUR
ENRICHMENT_WAIT_MICROS = 7 * MICROS_PER_DAY

_REVISION_METADATA_COLUMNS = ("revision_id", "cve_id", "change_type", "committed_at")
_DAILY_COUNTS_SCHEMA = {
    "commit_day": "date",
    "change_type": "string",
    "n_revisions": "bigint",
    "n_advisories": "bigint",
}
_SESSION_SCHEMA = {
    "cve_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "n_revisions": "bigint",
}
_EVENT_SCHEMA = {
    "revision_id": "bigint",
    "cve_id": "string",
    "committed_at": "timestamp",
    "added": "boolean",
    "enriched": "boolean",
}


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. The current timestamp is constant within a micro-batch, so it identifies the batch.
    """
    return (
        stream.withColumn("seen_at", current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter(col("is_new"))
        .drop("is_new")
    )


def track_daily_changes(feed: Feed, workspace: Workspace) -> DataFrame:
    """Maintain exact distinct counts of revisions and advisories per commit day and change type.

    Structured Streaming does not support exact distinct counts, so each row is unpivoted into its revision
    ID and advisory ID, and the results are deduplicated before being added to the stored totals.
    """
    key_cols = ["commit_day", "change_type"]
    count_cols = ["n_revisions", "n_advisories"]
    table = UpsertTable(
        workspace.path("streams/daily_changes"), _DAILY_COUNTS_SCHEMA, key_cols
    )

    def compute_changes(batch: DataFrame, batch_id: int) -> DataFrame:
        batch_counts = batch.groupBy(key_cols).agg(
            *(count_if(col("total") == name).alias(name) for name in count_cols)
        )
        combined_counts = batch_counts.unionByName(
            table.read(batch.sparkSession, before=batch_id)
        )
        return combined_counts.groupBy(key_cols).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    id_exprs = {
        "n_revisions": col("revision_id").cast("string"),
        "n_advisories": col("cve_id"),
    }
    revisions = feed.rows.withColumns(
        {"commit_day": to_date("committed_at")} | id_exprs
    )
    return table.maintain(
        feed,
        deduplicate_stream(revisions.unpivot(key_cols, count_cols, "total", "id")),
        compute_changes,
    )


def track_edit_sessions(feed: Feed, workspace: Workspace) -> DataFrame:
    """Maintain each advisory's edit sessions, in which consecutive revisions are at most an hour apart.

    Each micro-batch is merged with the stored sessions within the session gap of its time range. A late
    revision may extend a session or merge several, in which case the superseded sessions are deleted.
    """
    table = UpsertTable(
        workspace.path("streams/edit_sessions"),
        _SESSION_SCHEMA,
        ["cve_id", "session_start"],
    )
    start = col("span_start")
    is_stored = col("stored")

    def compute_changes(batch: DataFrame, batch_id: int) -> DataFrame:
        new_revisions, stored_sessions = _load_batch_with_nearby_rows(
            batch, batch_id, table, "session_start", "session_end", SESSION_GAP_MICROS
        )
        spans = aggregate_spans_by_slot(
            new_revisions,
            "cve_id",
            "committed_at",
            SESSION_GAP_MICROS,
            n=count("*"),
            stored=lit(False),
        )
        sessions = merge_spans(
            spans.union(stored_sessions),
            "cve_id",
            SESSION_GAP_MICROS,
            n_revisions=F.sum("n"),
            untouched=bool_and(is_stored),
            stored_starts=collect_list(when(is_stored, start)),
        )
        return (
            sessions.filter(~col("untouched"))
            .withColumn(
                "session_start", explode(array_union(array(start), "stored_starts"))
            )
            .withColumns(
                {
                    "session_end": col("span_end"),
                    "removed": col("session_start") != start,
                }
            )
        )

    return table.maintain(
        feed,
        deduplicate_stream(feed.rows.select("revision_id", "cve_id", "committed_at")),
        compute_changes,
    )


def track_enrichment_delay(feed: Feed, workspace: Workspace) -> DataFrame:
    """Maintain the first enrichment time within a week, if any, for each revision that adds an advisory.

    Additions and enrichments may arrive out of order, so both are stored. Each micro-batch is matched with
    stored events within a week of it using a forward-looking aggregate in commit order, rather than a join.
    """
    table = UpsertTable(
        workspace.path("streams/enrichment"),
        _EVENT_SCHEMA | {"enriched_at": "timestamp"},
        ["revision_id"],
    )
    is_added = col("added")
    is_enriched = col("enriched")
    # Sort enriched revisions last on timestamp ties so that the forward-looking aggregate includes them.
    order_cols = ["committed_at", "enriched", "revision_id"]
    enrichment_time = when(is_enriched, col("committed_at"))
    next_enrichment_time = coalesce(enrichment_time, "later_at")
    enriched_at = when(
        is_added
        & (
            micros_between("committed_at", next_enrichment_time)
            <= ENRICHMENT_WAIT_MICROS
        ),
        next_enrichment_time,
    )

    def compute_changes(batch: DataFrame, batch_id: int) -> DataFrame:
        new_events, nearby_events = _load_batch_with_nearby_rows(
            batch,
            batch_id,
            table,
            "committed_at",
            "committed_at",
            ENRICHMENT_WAIT_MICROS,
        )
        events = (
            new_events.unionByName(nearby_events, allowMissingColumns=True)
            .groupBy(*_EVENT_SCHEMA)
            .agg(
                bool_or("stored").alias("stored"),
                F.min("enriched_at").alias("stored_answer"),
            )
        )
        next_enrichment_agg = RunningAggregate(F.min, enrichment_time, ahead=True)
        return (
            with_running_aggregates(
                with_range_chunks(events, ["cve_id", *order_cols]),
                ["cve_id"],
                order_cols,
                later_at=next_enrichment_agg,
            )
            .withColumn("enriched_at", least(enriched_at, "stored_answer"))
            .filter(isnull("stored") | ~equal_null("enriched_at", "stored_answer"))
        )

    event_flags = {
        "added": col("change_type") == "added",
        "enriched": is_published() & isnotnull("enrichment_at"),
    }
    events = (
        parse_documents(feed.rows.filter(~is_deletion()))
        .withColumns(event_flags)
        .filter(is_added | is_enriched)
    )
    stored_events = table.maintain(feed, events.select(*_EVENT_SCHEMA), compute_changes)
    return stored_events.filter(is_added).select(
        "revision_id", "cve_id", col("committed_at").alias("added_at"), "enriched_at"
    )


def stream_daily_changes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count added, modified and deleted advisories per commit day, including arbitrarily late revisions."""
    workspace = workspace or Workspace.scratch(spark)
    return track_daily_changes(
        replay_table(
            workspace, data_dir, "advisory_revisions", _REVISION_METADATA_COLUMNS
        ),
        workspace,
    )


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Sessionise each advisory's edits, to notify once per session and to detect automated churn."""
    workspace = workspace or Workspace.scratch(spark)
    return track_edit_sessions(
        replay_table(
            workspace, data_dir, "advisory_revisions", _REVISION_METADATA_COLUMNS
        ),
        workspace,
    )


def stream_enrichment_delay(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return each newly added advisory with its first enrichment time, or null if not enriched within a week."""
    workspace = workspace or Workspace.scratch(spark)
    return track_enrichment_delay(
        replay_table(workspace, data_dir, "advisory_revisions"), workspace
    )


def _load_batch_with_nearby_rows(
    batch: DataFrame,
    batch_id: int,
    table: UpsertTable,
    start: str,
    end: str,
    margin_micros: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised batch and its advisories' stored rows within ``margin_micros`` of its commit time range.

    Rows read from the table are flagged as ``stored``. The time filter is pushed down to the scan to skip older files.
    """
    committed_micros = unix_micros("committed_at")
    materialised = materialise_with_stats(
        batch,
        first=F.min(committed_micros) - margin_micros,
        last=F.max(committed_micros) + margin_micros,
    )
    lower_bound, upper_bound = (
        timestamp_micros(lit(materialised.totals[name] or 0))
        for name in ("first", "last")
    )

    def filter_nearby_rows(changelog: DataFrame) -> DataFrame:
        rows_in_range = changelog.filter(
            (col(end) >= lower_bound) & (col(start) <= upper_bound)
        )
        return rows_in_range.join(
            broadcast_if_small(materialised.distinct("cve_id")), "cve_id", "left_semi"
        )

    stored_rows = table.read(
        batch.sparkSession, before=batch_id, narrow=filter_nearby_rows
    )
    return materialised.rows, stored_rows.withColumn("stored", lit(True))
