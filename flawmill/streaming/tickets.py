"""Tickets for installed releases affected by incoming advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from flawmill.analytics.inventory import (
    AFFECTED,
    RELEASE_KEYS,
    get_installed_releases,
    match_installed_releases,
)
from flawmill.operators.documents import is_published, parse_documents
from flawmill.operators.frames import materialise_with_stats
from flawmill.operators.joins import broadcast_if_small
from flawmill.operators.ordered import (
    RunningAggregate,
    with_range_chunks,
    with_running_aggregates,
)
from flawmill.operators.revisions import COMMIT_ORDER, is_deletion
from flawmill.sources.tables import read_table
from flawmill.sources.warehouse import Workspace
from flawmill.streaming.feeds import Feed, replay_table
from flawmill.streaming.sinks import InsertOnlyTable, UpsertTable

_TICKET_KEY_COLUMNS = ["cve_id", *RELEASE_KEYS]
_COMMIT_SCHEMA = {
    "cve_id": "string",
    "committed_at": "timestamp",
    "revision_id": "bigint",
}
_TICKET_SCHEMA = dict.fromkeys(_TICKET_KEY_COLUMNS, "string") | {
    "opened_at": "timestamp",
    "closed_at": "timestamp",
    "n_hosts": "bigint",
}


def track_tickets(feed: Feed, inventory: DataFrame, workspace: Workspace) -> DataFrame:
    """Maintain one ticket per advisory and installed release affected by any of its revisions.

    A ticket opens at the first matching revision and closes at the advisory's next revision after the last match.
    Revisions can arrive far out of order, so the full commit history is stored, and each batch
    recomputes the tickets for its advisories using a look-ahead aggregate in commit order.
    """
    installed_releases = get_installed_releases(inventory)
    commit_key = struct(*COMMIT_ORDER)
    commits = InsertOnlyTable(
        workspace.path("streams/ticket_commits"), _COMMIT_SCHEMA, ["revision_id"]
    )
    tickets = UpsertTable(
        workspace.path("streams/tickets"),
        _TICKET_SCHEMA | _COMMIT_SCHEMA,
        _TICKET_KEY_COLUMNS,
    )

    def compute_changes(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        documents = parse_documents(batch)
        valid_commits = materialise_with_stats(
            documents.filter(is_deletion() | isnotnull("document")).select(
                *_COMMIT_SCHEMA
            )
        )
        commits.apply(commits.unseen(valid_commits.rows, batch_id), batch_id)

        def filter_to_batch_advisories(changelog: DataFrame) -> DataFrame:
            return changelog.join(
                broadcast_if_small(valid_commits.distinct("cve_id")),
                "cve_id",
                "left_semi",
            )

        published_documents = documents.filter(
            ~is_deletion() & is_published()
        ).withColumn("revision", struct(*_COMMIT_SCHEMA))
        matches = match_installed_releases(
            published_documents, installed_releases, "revision"
        ).filter(col("verdict") == AFFECTED)
        latest_matches = (
            matches.select(
                "revision.*",
                *RELEASE_KEYS,
                "n_hosts",
                col("revision.committed_at").alias("opened_at"),
            )
            .unionByName(
                tickets.read(
                    spark, before=batch_id, narrow=filter_to_batch_advisories
                ).drop("closed_at")
            )
            .groupBy(*_TICKET_KEY_COLUMNS)
            .agg(
                F.min("opened_at").alias("opened_at"),
                F.max("n_hosts").alias("n_hosts"),
                F.max(commit_key).alias("last"),
            )
            .select(*_TICKET_KEY_COLUMNS, "opened_at", "n_hosts", "last.*")
        )
        # A commit row has a null opened_at, so it sorts before the tickets for which it is the latest match.
        order_by = [*COMMIT_ORDER, "opened_at", *RELEASE_KEYS]
        events = latest_matches.unionByName(
            commits.read(spark, narrow=filter_to_batch_advisories),
            allowMissingColumns=True,
        )
        next_commit_time = RunningAggregate(
            F.min, when(isnull("opened_at"), col("committed_at")), ahead=True
        )
        events_with_closed_at = with_running_aggregates(
            with_range_chunks(events, ["cve_id", *order_by]),
            ["cve_id"],
            order_by,
            closed_at=next_commit_time,
        )
        return events_with_closed_at.dropna(subset="opened_at")

    return tickets.maintain(feed, feed.rows, compute_changes).select(*_TICKET_SCHEMA)


def stream_exposure_tickets(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Open a ticket when a revision affects installed software, and close it when a later one no longer does."""
    workspace = workspace or Workspace.scratch(spark)
    inventory = read_table(spark, data_dir, "installed_software")
    return track_tickets(
        replay_table(workspace, data_dir, "advisory_revisions"), inventory, workspace
    )
