"""Maintenance jobs for the typed table: deduplication, backfills and snapshot diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    isnotnull,
    struct,
    when,
)

from flawmill.functions.columns import first_matching_label, alias_columns
from flawmill.functions.ssvc import compute_decision
from flawmill.operators.current import current_records
from flawmill.operators.frames import get_max_row_per_key
from flawmill.operators.typed import cast_final_fields, parse_records
from flawmill.schemas import MISSING_ID, TYPED_SCHEMA
from flawmill.sources.tables import read_for_parsing, read_table
from flawmill.sources.warehouse import Workspace

# Fields that determine an advisory's risk, in alphabetical order.
RISK_FIELDS = ("base_score", "cisa_kev", "cwe_number", "ssvc_decision")


def recompute_ssvc_decisions(records_df: DataFrame) -> DataFrame:
    """Recompute ``ssvc_decision`` where the exploitation status is known, keeping the stored value as ``old_decision``."""
    exploitation = col("ssvc_exploitation")
    old_decision = col("ssvc_decision")
    computed_decision = compute_decision(
        exploitation, col("ssvc_automatable"), col("ssvc_technical_impact")
    )
    new_decision = when(exploitation != "", computed_decision).otherwise(old_decision)
    return records_df.withColumns(
        {"old_decision": old_decision, "ssvc_decision": new_decision}
    )


def get_latest_risk_fields(bronze: DataFrame) -> DataFrame:
    """Return ``cve_id`` and ``RISK_FIELDS`` of the latest bronze record per id, breaking ties by greatest raw JSON."""
    fields = ("updated_date", *RISK_FIELDS)
    candidates_df = (
        parse_records(bronze.filter(col("cveid") != MISSING_ID), fields)
        .filter(isnotnull("record"))
        .select(
            col("cveid").alias("cve_id"),
            "extracted_cve_record",
            *alias_columns(cast_final_fields(fields)),
        )
    )
    return get_max_row_per_key(
        candidates_df, ["cve_id"], ["updated_date", "extracted_cve_record"]
    ).select("cve_id", *RISK_FIELDS)


def diff_risk_fields(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed in ``RISK_FIELDS`` between two DataFrames keyed by ``cve_id``."""
    risk_struct = struct(*RISK_FIELDS)
    old = col("old")
    new = col("new")
    changed_fields = (
        when((old != new) & ~old[name].eqNullSafe(new[name]), name)
        for name in RISK_FIELDS
    )
    return (
        before.select("cve_id", risk_struct.alias("old"))
        .join(after.select("cve_id", risk_struct.alias("new")), "cve_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "cve_id",
            first_matching_label(
                {"added": old.isNull(), "removed": new.isNull()}, otherwise="changed"
            ).alias("change_kind"),
            array_compact(array(*changed_fields)).alias("changed_fields"),
            old["base_score"].alias("old_score"),
            new["base_score"].alias("new_score"),
        )
    )


def keep_current_records(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store the latest record per advisory with its original row count. Rows without an id are quarantined."""
    workspace = workspace or Workspace.scratch(spark)
    records_df = read_table(spark, data_dir, "year_records")
    workspace.quarantine("typed_without_id").replace(
        records_df.filter(col("cve_id") == MISSING_ID)
    )
    return workspace.table("final", "current_advisories").replace(
        current_records(records_df)
    )


def stale_decision_backfill(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store the latest records with recomputed SSVC decisions, and return the decisions that changed."""
    table = (workspace or Workspace.scratch(spark)).table(
        "final", "repaired_advisories"
    )
    build = table.stage(
        recompute_ssvc_decisions(
            current_records(read_table(spark, data_dir, "year_records"))
        )
    )
    table.publish(build.only(TYPED_SCHEMA))
    return (
        table.rows_of(build)
        .select("cve_id", "old_decision", col("ssvc_decision").alias("new_decision"))
        .filter(~equal_null("old_decision", "new_decision"))
    )


def warehouse_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rebuilding from the newer bronze table would change the typed table's risk fields."""
    stored_df = current_records(
        read_table(spark, data_dir, "year_records"), *RISK_FIELDS
    )
    return diff_risk_fields(
        stored_df,
        get_latest_risk_fields(read_for_parsing(spark, data_dir, "bronze_records")),
    )
