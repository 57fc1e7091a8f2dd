"""Detect files dropped during extraction and reprocess quarantined files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    isnotnull,
    lit,
    lpad,
    when,
)

from flawmill.functions.columns import first_matching_label
from flawmill.functions.names import is_advisory_path
from flawmill.operators import formats
from flawmill.operators.frames import (
    MaterialisedFrame,
    checkpoint,
    materialise_with_stats,
    attach_observation,
)
from flawmill.operators.joins import broadcast_if_small, join_dimension
from flawmill.operators.manifest import build_manifest
from flawmill.operators.normalise import NormalisationRules, is_ok, normalise
from flawmill.operators.revisions import (
    find_pending_revisions,
    revisions_to_files,
    with_revision_defaults,
)
from flawmill.plans.extract import extract
from flawmill.plans.listing import list_year_folders
from flawmill.sources.builds import rebalance_by
from flawmill.sources.lake import QUARANTINE, RECORDS, Lake
from flawmill.sources.tables import read_for_parsing, read_listing, read_table
from flawmill.sources.tree import read_listed_files
from flawmill.sources.warehouse import Workspace

log = logging.getLogger(__name__)

PROVIDERS_OPTIONAL_RULES = NormalisationRules(require_providers=False)
_REPORTED_FIELDS = (
    "cveid",
    "updated_date",
    "base_score",
    "ssvc_decision",
    "impacted_products",
)


def replay_quarantine(
    lake: Lake,
    files: DataFrame,
    revisions: DataFrame,
    rules: NormalisationRules,
    with_sizes: bool = False,
) -> DataFrame:
    """Renormalise a lake's quarantined files, using each file's latest revision if it is newer than the fetch.

    Files that now pass are added to the lake, and deleted files are removed from quarantine. Both zones are published
    atomically for the changed years, so an interrupted replay loses or duplicates nothing and a rerun writes nothing.
    Returns each file with its ``outcome``: released, held or deleted. ``with_sizes`` adds ``n_year_lines``, the lake's
    line count for the file's year after the replay.
    """
    quarantined = materialise_with_stats(
        lake.quarantined().withColumnsRenamed(
            {"reason": "old_reason", "body": "old_body"}
        )
    )
    feed = revisions.select(
        "file_path", "revision_id", "committed_at", "change_type", "body"
    )
    # Checkpoint this subset: it is read twice (for pending revisions and their bodies) and the full feed is far larger.
    matched_revisions = checkpoint(
        feed.join(
            broadcast_if_small(quarantined.select("file_path")),
            "file_path",
            "left_semi",
        )
    )
    revised_files = revisions_to_files(
        matched_revisions,
        find_pending_revisions(with_revision_defaults(files), matched_revisions),
    )
    is_revised = isnotnull("revision_id")
    is_deleted = col("deleted").eqNullSafe(True)
    current_columns = {
        "http_status": when(is_revised | (col("old_reason") != "fetch_failed"), 200),
        "body": when(~is_revised, col("old_body")).when(~is_deleted, col("body")),
    }
    outcome_columns = {
        "new_reason": when(~is_deleted, col("reason")),
        "outcome": first_matching_label(
            {"deleted": is_deleted, "released": is_ok()}, otherwise="held"
        ),
        "zone": when(is_ok(), RECORDS).when(~is_deleted, QUARANTINE),
        "line_text": when(is_ok(), formats.lake_line()).otherwise(
            formats.format_quarantine_line()
        ),
        "changed": is_deleted
        | (col("reason") != col("old_reason"))
        | ~equal_null("body", "old_body"),
    }
    report_columns = (
        "file_path",
        "revision_id",
        "old_reason",
        "new_reason",
        "outcome",
        *_REPORTED_FIELDS,
        "year",
    )
    validated = normalise(
        quarantined.rows.join(revised_files, "file_path", "left").withColumns(
            current_columns
        ),
        rules,
    ).withColumns(outcome_columns)
    validated = validated.select(*report_columns, "zone", "line_text", "changed")
    replayed = materialise_with_stats(
        validated, years=collect_set(when(col("changed"), col("year")))
    )
    outcomes = replayed.rows.select(*report_columns)
    years = replayed.totals["years"]
    written_counts = _rewrite_years(lake, replayed.rows, years) if years else {}
    if with_sizes:
        return join_dimension(
            outcomes, _count_lines_by_year(lake, written_counts), ["year"], "left"
        ).fillna(0, "n_year_lines")
    return outcomes


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rules: NormalisationRules = PROVIDERS_OPTIONAL_RULES,
) -> DataFrame:
    """Extract, replay the quarantined files with their revisions and corrected rules, and return each file's outcome."""
    workspace = workspace or Workspace.scratch(spark)
    extract(read_for_parsing(spark, data_dir, "advisory_files"), workspace)
    files, revisions = (
        read_table(spark, data_dir, name)
        for name in ("advisory_files", "advisory_revisions")
    )
    return replay_quarantine(
        workspace.lake, files, revisions, rules, with_sizes=True
    ).drop("year")


def extract_run_report(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Extract the listed files and count them per year folder as skipped, unfetched, quarantined or written.

    The last two counts come from the stored lake, so a missing file shows up as a shortfall.
    """
    workspace = workspace or Workspace.scratch(spark)
    extract(read_listed_files(spark, data_dir), workspace)
    manifest = build_manifest(*read_listing(spark, data_dir))
    is_advisory = is_advisory_path(col("file_path"))
    fetched = read_table(spark, data_dir, "advisory_files")
    files_by_metric = {
        "n_skipped": manifest.filter(~is_advisory),
        "n_unfetched": manifest.filter(is_advisory).join(
            fetched, "file_path", "left_anti"
        ),
        "n_quarantined": workspace.lake.quarantined().withColumn(
            "year_folder", lpad("year", 4, "0")
        ),
        "n_written": workspace.lake.lines().withColumn(
            "year_folder", lpad("lake_year", 4, "0")
        ),
    }
    counts = list_year_folders(spark, data_dir).withColumnRenamed("n_files", "n_listed")
    for name, files in files_by_metric.items():
        counts = counts.join(
            files.groupBy("year_folder").agg(count("*").alias(name)),
            "year_folder",
            "left",
        )
    n_listed = col("n_listed")
    n_written = col("n_written")
    statuses = {
        "empty": n_listed == 0,
        "nothing_written": n_written == 0,
        "partial": n_written < n_listed,
    }
    unwritten_folders = collect_set(
        when(col("status") == "nothing_written", col("year_folder"))
    )
    report = materialise_with_stats(
        counts.fillna(0).withColumn(
            "status", first_matching_label(statuses, "complete")
        ),
        barren=unwritten_folders,
    )
    for folder in sorted(report.totals["barren"]):
        log.warning("Folder %s lists files, but nothing was written for it", folder)
    return report.rows


def _rewrite_years(
    lake: Lake, replayed: DataFrame, years: Sequence[int]
) -> dict[int, int]:
    """Rewrite the years with their existing records and the replayed files; return observed record counts per year."""
    existing_lines = lake.lines(years).select(lit(RECORDS), "lake_year", "line_text")
    lines = (
        replayed.select("zone", "year", "line_text")
        .dropna(subset="zone")
        .union(existing_lines)
    )
    counts = {
        str(year): count_if((col("zone") == RECORDS) & (col("year") == year))
        for year in years
    }
    lines, observation = attach_observation(
        rebalance_by(lines, "zone", "year"), **counts
    )
    lake.write(lines, years)
    return {int(year): n_lines for year, n_lines in observation.get.items()}


def _count_lines_by_year(
    lake: Lake, written_counts: Mapping[int, int]
) -> MaterialisedFrame:
    """Return ``n_year_lines`` for each ``year``, scanning only the years missing from ``written_counts``."""
    known_counts = pa.table(
        {"year": list(written_counts), "n_year_lines": list(written_counts.values())}
    )
    line_counts = lake.spark.createDataFrame(
        known_counts, "year int, n_year_lines bigint"
    )
    if uncounted_years := [year for year in lake.years() if year not in written_counts]:
        line_counts = line_counts.union(
            lake.lines(uncounted_years).groupBy("lake_year").count()
        )
    return materialise_with_stats(line_counts)
