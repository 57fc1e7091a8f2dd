"""Batch reference implementations of the change feed jobs, reading the full feed in commit order."""

from datetime import timedelta

from flawmill.plain_sql import render_sql
from tests.brute_force.documents import Document, severity_band, wrap_impacts_in_lists
from tests.brute_force.warehouse import group_rows
from tests.support import select_fields

TRACKED_FIELDS = ("base_score", "ssvc_decision", "ssvc_exploitation", "cisa_kev")


def get_unique_revisions(data):
    revisions_by_id = {
        row["revision_id"]: row | {"document": Document(row["body"])}
        for row in data["advisory_revisions"]
    }
    for row in revisions_by_id.values():
        is_published = row["document"].state == "PUBLISHED"
        row["status"] = (
            "deleted"
            if row["change_type"] == "deleted"
            else "published" if is_published else "withdrawn"
        )
        row |= (
            select_fields(row["document"].record(), *TRACKED_FIELDS)
            if row["status"] == "published"
            else dict.fromkeys(TRACKED_FIELDS)
        )
    return sorted(
        revisions_by_id.values(),
        key=lambda row: (row["committed_at"], row["revision_id"]),
    )


def get_revision_histories(data):
    """Group revisions by advisory, keeping only deletions and revisions with a parseable body."""
    valid_revisions = [
        row
        for row in get_unique_revisions(data)
        if row["status"] == "deleted" or row["document"].root is not None
    ]
    return group_rows(valid_revisions, "cve_id").values()


def bronze_records(data):
    return [
        {"revision_id": row["revision_id"], "cveid": row["document"].cveid}
        | wrap_impacts_in_lists(row["document"].record())
        for row in get_unique_revisions(data)
        if row["status"] != "deleted" and row["document"].reason() == "ok"
    ]


def latest_states(data):
    columns = (
        "cve_id",
        "revision_id",
        "committed_at",
        "base_score",
        "ssvc_decision",
        "cisa_kev",
    )
    return [
        select_fields(history[-1], *columns)
        for history in get_revision_histories(data)
        if history[-1]["status"] == "published"
    ]


def kev_alerts(data):
    exploited = [
        row
        for row in get_unique_revisions(data)
        if row["cisa_kev"] or (row["ssvc_exploitation"] or "").lower() == "active"
    ]
    return [
        select_fields(first, "cve_id", "revision_id", "committed_at", "base_score")
        | {"cause": "kev" if first["cisa_kev"] else "active"}
        for first, *_ in group_rows(exploited, "cve_id").values()
    ]


def rescoring_alerts(data):
    records_by_cve = {
        row["cve_id"]: row
        for row in data.query(render_sql("current_records"))
        if row["score"] is not None
    }
    alerts = []
    for row in get_unique_revisions(data):
        record = records_by_cve.get(row["cve_id"])
        new_score = row["base_score"]
        if (
            record
            and new_score is not None
            and 0 <= new_score <= 10
            and severity_band(new_score) != severity_band(record["score"])
        ):
            if (
                record["updated_date"] is None
                or row["committed_at"] > record["updated_date"]
            ):
                scores = {"old_score": record["score"], "new_score": new_score}
                direction = "up" if new_score > record["score"] else "down"
                alerts.append(
                    select_fields(row, "revision_id", "cve_id")
                    | scores
                    | {"direction": direction}
                )
    return alerts


def enrichment_delays(data):
    delays = []
    for history in group_rows(get_unique_revisions(data), "cve_id").values():
        enrichment_times = [
            r["committed_at"]
            for r in history
            if r["status"] == "published" and r["document"].enrichment is not None
        ]
        for row in history:
            if row["change_type"] == "added":
                times_in_window = [
                    ts
                    for ts in enrichment_times
                    if timedelta(0) <= ts - row["committed_at"] <= timedelta(days=7)
                ]
                timestamps = {
                    "added_at": row["committed_at"],
                    "enriched_at": min(times_in_window, default=None),
                }
                delays.append(select_fields(row, "revision_id", "cve_id") | timestamps)
    return delays
