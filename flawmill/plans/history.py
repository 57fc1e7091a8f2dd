"""Reconstruct advisory history from the change feed.

The feed can be heavily skewed towards a single advisory, so no job here processes an advisory's full
history in one task: it is either pre-aggregated to one row per month or scanned in chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    lower,
    sequence,
    struct,
    to_date,
    trunc,
)

from flawmill.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, micros_between
from flawmill.operators.frames import checkpoint, get_max_row_per_key
from flawmill.operators.ordered import (
    RunningAggregate,
    with_range_chunks,
    with_running_aggregates,
)
from flawmill.operators.revisions import COMMIT_ORDER, extract_revision_states
from flawmill.sources.tables import read_for_parsing, read_table
from flawmill.sources.warehouse import Workspace

TRACKED_FIELDS = ("base_score", "ssvc_decision", "cisa_kev")


def find_state_changes(states_df: DataFrame, state: Sequence[str]) -> DataFrame:
    """Deduplicate revisions and return those that start a new state for their advisory, split into range chunks."""
    current_state = struct(*state)
    chunked_df = with_range_chunks(
        states_df.select("cve_id", *COMMIT_ORDER, *state).distinct(),
        ["cve_id", *COMMIT_ORDER],
    )
    previous = RunningAggregate(
        F.max, struct(*COMMIT_ORDER, current_state.alias("state"))
    )
    with_previous_df = with_running_aggregates(
        chunked_df, ["cve_id"], COMMIT_ORDER, previous=previous
    )
    # Checkpoint the state changes because the downstream running aggregates read them twice.
    return checkpoint(
        with_previous_df.filter(~current_state.eqNullSafe(col("previous.state"))).drop(
            "previous"
        )
    )


def build_validity_periods(revisions_df: DataFrame) -> DataFrame:
    """Build versioned, contiguous validity periods (SCD Type 2) for each advisory's status and ``TRACKED_FIELDS``."""
    state_columns = ("status", *TRACKED_FIELDS)
    changes_df = with_running_aggregates(
        find_state_changes(
            extract_revision_states(revisions_df, *TRACKED_FIELDS), state_columns
        ),
        ["cve_id"],
        COMMIT_ORDER,
        n_earlier=RunningAggregate(F.sum, lit(1)),
        valid_to=RunningAggregate(F.min, "committed_at", ahead=True),
    )
    version_no = (col("n_earlier") + 1).alias("version_no")
    return changes_df.select(
        "cve_id",
        version_no,
        col("committed_at").alias("valid_from"),
        "valid_to",
        *state_columns,
    )


def compute_monthly_backlog(revisions_df: DataFrame) -> DataFrame:
    """Count published advisories by SSVC decision at the end of each month in the feed.

    An advisory's month-end state carries forward until the next month in which it changes. These intervals
    are aggregated before being exploded into one row per month.
    """
    month = trunc("committed_at", "month")
    states_df = extract_revision_states(
        revisions_df, "ssvc_decision", "cisa_kev"
    ).withColumn("since", month)
    next_change = lead("since").over(Window.partitionBy("cve_id").orderBy("since"))
    intervals_df = (
        get_max_row_per_key(states_df, ["cve_id", "since"], COMMIT_ORDER)
        .withColumn("until", add_months(next_change, -1))
        .filter(col("status") == "published")
        .groupBy("since", "until", "ssvc_decision")
        .agg(count("*").alias("n_advisories"), count_if("cisa_kev").alias("n_kev"))
    )
    return (
        intervals_df.withColumn(
            "until", coalesce("until", revisions_df.agg(F.max(month)).scalar())
        )
        .withColumn(
            "month_start", explode(sequence("since", "until", expr("INTERVAL 1 MONTH")))
        )
        .groupBy("month_start", "ssvc_decision")
        .agg(F.sum("n_advisories").alias("n_advisories"), F.sum("n_kev").alias("n_kev"))
    )


def summarise_transitions(revisions_df: DataFrame) -> DataFrame:
    """Return the count, distinct advisory count and mean elapsed days for each exploitation state transition."""
    states_df = (
        extract_revision_states(revisions_df, "ssvc_exploitation")
        .withColumn("state", lower("ssvc_exploitation"))
        .filter(col("state") != "")
    )
    previous = RunningAggregate(F.max, struct(*COMMIT_ORDER, "state"))
    return (
        with_running_aggregates(
            find_state_changes(states_df, ["state"]),
            ["cve_id"],
            COMMIT_ORDER,
            previous=previous,
        )
        .filter(isnotnull("previous"))
        .groupBy(
            col("previous.state").alias("from_state"), col("state").alias("to_state")
        )
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("cve_id").alias("n_advisories"),
            avg(
                micros_between("previous.committed_at", "committed_at") / MICROS_PER_DAY
            ).alias("mean_days"),
        )
    )


def summarise_late_arrivals(deliveries_df: DataFrame) -> DataFrame:
    """Summarise duplicate, late (by more than a day) and out-of-order revisions per arrival date.

    A revision is out of order (``n_overtaken``) if a later commit to the same advisory arrived before it.
    """
    revisions_df = deliveries_df.groupBy("cve_id", *COMMIT_ORDER, "received_at").count()
    chunked_df = with_range_chunks(revisions_df, ["cve_id", *COMMIT_ORDER])
    delay_micros = micros_between("committed_at", "received_at")
    return (
        with_running_aggregates(
            chunked_df,
            ["cve_id"],
            COMMIT_ORDER,
            rival_at=RunningAggregate(F.min, "received_at", ahead=True),
        )
        .groupBy(to_date("received_at").alias("received_day"))
        .agg(
            F.sum("count").alias("n_deliveries"),
            count("*").alias("n_revisions"),
            count_if(delay_micros > MICROS_PER_DAY).alias("n_late"),
            count_if(col("rival_at") < col("received_at")).alias("n_overtaken"),
            (F.max(delay_micros) / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
    )


def advisory_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write and return the history that a daily full refresh discards, with one row per validity period."""
    table = (workspace or Workspace.scratch(spark)).table("final", "advisory_history")
    return table.replace(
        build_validity_periods(read_for_parsing(spark, data_dir, "advisory_revisions"))
    )


def backlog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct month-end snapshots of the triage backlog."""
    return compute_monthly_backlog(
        read_for_parsing(spark, data_dir, "advisory_revisions")
    )


def exploitation_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly advisories change exploitation state (none, proof of concept, active)."""
    return summarise_transitions(
        read_for_parsing(spark, data_dir, "advisory_revisions")
    )


def late_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late and out-of-order revisions, to help choose a watermark delay for incremental jobs."""
    return summarise_late_arrivals(read_table(spark, data_dir, "advisory_revisions"))
