"""Streaming jobs for each advisory's latest state and for exploitation and rescoring alerts.

The per-advisory streams use map-side partial aggregation, so a frequently edited advisory sends one row
per task to the state store instead of all its revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lower, struct, when

from flawmill.functions.columns import first_matching_label
from flawmill.functions.cvss import band, valid_score
from flawmill.operators.current import current_advisories
from flawmill.operators.frames import (
    checkpoint,
    get_max_row_per_key,
    materialise_with_stats,
)
from flawmill.operators.joins import fits_broadcast, join_dimension
from flawmill.operators.revisions import COMMIT_ORDER, extract_revision_states
from flawmill.sources.tables import read_table
from flawmill.sources.warehouse import Workspace
from flawmill.streaming.feeds import Feed, replay_table
from flawmill.streaming.sinks import UpsertTable

_RESCORING_SCHEMA = {
    "revision_id": "bigint",
    "cve_id": "string",
    "old_score": "double",
    "new_score": "double",
    "direction": "string",
}


def track_latest_state(feed: Feed, workspace: Workspace) -> DataFrame:
    """Maintain one row per published advisory with its latest score, decision and KEV flag.

    Deletions and withdrawals stay in the state store, so an older revision arriving late cannot undo them.
    """
    fields = ("base_score", "ssvc_decision", "cisa_kev")
    latest_states = get_max_row_per_key(
        extract_revision_states(feed.rows, *fields), ["cve_id"], COMMIT_ORDER
    )
    schema = dict(
        latest_states.select("cve_id", "revision_id", "committed_at", *fields).dtypes
    )
    table = UpsertTable(workspace.path("streams/latest_state"), schema, ["cve_id"])
    return table.maintain(
        feed, latest_states.withColumn("removed", col("status") != "published")
    )


def track_exploitation(feed: Feed, workspace: Workspace) -> DataFrame:
    """Maintain one alert per advisory: the earliest committed revision marking it KEV-listed or actively exploited."""
    causes = {"kev": col("cisa_kev"), "active": lower("ssvc_exploitation") == "active"}
    alerts = (
        extract_revision_states(
            feed.rows, "cisa_kev", "ssvc_exploitation", "base_score"
        )
        .withColumn("cause", first_matching_label(causes))
        .dropna(subset="cause")
        .groupBy("cve_id")
        .agg(F.min(struct(*COMMIT_ORDER, "cause", "base_score")).alias("alert"))
        .select(
            "cve_id",
            "alert.revision_id",
            "alert.committed_at",
            "alert.cause",
            "alert.base_score",
        )
    )
    return UpsertTable(
        workspace.path("streams/kev_alerts"), dict(alerts.dtypes), ["cve_id"]
    ).maintain(feed, alerts)


def track_rescoring(feed: Feed, records: DataFrame, workspace: Workspace) -> DataFrame:
    """Add an alert for each revision that is newer than the typed table's record and in a different severity band.

    The records are deduplicated once, not per batch. Alerts are keyed by revision, so redelivery is idempotent.
    """
    old_score = col("old_score")
    new_score = col("new_score")
    latest_scores = current_advisories(
        records, "updated_date", "score"
    ).withColumnRenamed("score", "old_score")
    baseline = materialise_with_stats(latest_scores.filter(old_score.isNotNull()))
    is_newer = isnull("updated_date") | (col("committed_at") > col("updated_date"))
    should_alert = is_newer & (band(old_score) != band(new_score))

    def build_alerts(batch: DataFrame, _: int) -> DataFrame:
        # The salted join reads the fact side twice, so checkpoint the batch to avoid parsing it twice.
        return (
            join_dimension(
                batch if fits_broadcast(baseline) else checkpoint(batch),
                baseline,
                ["cve_id"],
            )
            .filter(should_alert)
            .dropDuplicates(["revision_id"])
            .withColumn(
                "direction", when(new_score > old_score, "up").otherwise("down")
            )
        )

    revisions = extract_revision_states(feed.rows, "base_score").withColumn(
        "new_score", valid_score(col("base_score"))
    )
    table = UpsertTable(
        workspace.path("streams/rescoring_alerts"), _RESCORING_SCHEMA, ["revision_id"]
    )
    return table.maintain(feed, revisions.filter(new_score.isNotNull()), build_alerts)


def stream_latest_state(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain each advisory's latest published state from the change feed, regardless of arrival order."""
    workspace = workspace or Workspace.scratch(spark)
    return track_latest_state(
        replay_table(workspace, data_dir, "advisory_revisions"), workspace
    )


def stream_kev_alerts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Raise one alert for each advisory when the change feed first reports it as exploited."""
    workspace = workspace or Workspace.scratch(spark)
    return track_exploitation(
        replay_table(workspace, data_dir, "advisory_revisions"), workspace
    )


def stream_rescoring_alerts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Flag revisions whose severity band differs from the advisory's band in the warehouse."""
    workspace = workspace or Workspace.scratch(spark)
    records = read_table(spark, data_dir, "year_records")
    return track_rescoring(
        replay_table(workspace, data_dir, "advisory_revisions"), records, workspace
    )
