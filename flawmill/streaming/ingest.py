"""Streaming versions of the daily batch extract, load and transform stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from flawmill.functions import variants
from flawmill.operators import typed
from flawmill.operators.lake_lines import (
    RECORD_FIELD,
    validate_lines,
    filter_lake_lines,
    is_valid_line,
)
from flawmill.operators.normalise import STANDARD, NormalisationRules, is_ok, normalise
from flawmill.operators.revisions import is_deletion
from flawmill.schemas import FINAL_SCHEMA, RECORD_SCHEMA
from flawmill.sources.warehouse import Workspace
from flawmill.streaming.feeds import Feed, replay_table
from flawmill.streaming.sinks import InsertOnlyTable, append_stream


@dataclass(frozen=True)
class IngestResult:
    """The accepted and quarantined rows of an ingestion stream. One sink commits both, so they stay consistent."""

    accepted: DataFrame
    quarantined: DataFrame


def ingest_revisions(
    feed: Feed, workspace: Workspace, rules: NormalisationRules = STANDARD
) -> IngestResult:
    """Append each revision's flattened record to bronze, or quarantine its body with a reason, exactly once.

    Revisions are deduplicated against the target table, so the stream is stateless and never normalises duplicates.
    """
    accepted_columns = ("revision_id", "cveid", *RECORD_SCHEMA)
    quarantine_columns = ("revision_id", "reason", "body")
    files = feed.rows.filter(~is_deletion()).select(
        "revision_id", lit(200).alias("http_status"), "body"
    )
    schema = dict(
        normalise(files, rules).select(*accepted_columns, *quarantine_columns).dtypes
    )
    table = InsertOnlyTable(workspace.path("streams/bronze"), schema, ["revision_id"])
    stored_rows = table.maintain(
        feed,
        files,
        lambda batch, batch_id: normalise(table.unseen(batch, batch_id), rules),
    )
    return IngestResult(
        stored_rows.filter(is_ok()).select(*accepted_columns),
        stored_rows.filter(~is_ok()).select(*quarantine_columns),
    )


def ingest_lines(feed: Feed, workspace: Workspace) -> IngestResult:
    """Append each lake line's typed row to the final table, or quarantine the line with its validation result."""
    record = variants.read(col("line"), RECORD_FIELD, typed.build_record_schema())
    typed_rows = typed.with_final_columns(
        validate_lines(filter_lake_lines(feed.rows)).withColumn("record", record)
    )
    accepted_columns = ("file_path", "line_no", *FINAL_SCHEMA)
    quarantine_columns = ("file_path", "line_no", "verdict", "line_text")
    zone = when(is_valid_line(), "accepted").otherwise("quarantine").alias("zone")
    output_rows = typed_rows.select(
        *dict.fromkeys([*accepted_columns, *quarantine_columns]), zone
    )
    stored_rows = append_stream(
        feed, output_rows, workspace.path("streams/final"), "zone"
    )
    return IngestResult(
        stored_rows.filter(col("zone") == "accepted").select(*accepted_columns),
        stored_rows.filter(col("zone") == "quarantine").select(*quarantine_columns),
    )


def stream_extract_to_bronze(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Normalise changed documents as they arrive, and return the flattened record of each accepted revision."""
    workspace = workspace or Workspace.scratch(spark)
    return ingest_revisions(
        replay_table(workspace, data_dir, "advisory_revisions"), workspace
    ).accepted


def stream_lake_to_final(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load and cast lake lines as they arrive, and return the final table's row for each valid line."""
    workspace = workspace or Workspace.scratch(spark)
    return ingest_lines(
        replay_table(workspace, data_dir, "lake_lines"), workspace
    ).accepted
