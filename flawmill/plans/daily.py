"""Daily pipeline: run extract, load and transform in order, with support for resuming after a failure.

Every stage overwrites its output, so it is idempotent. A stage starts only after the previous
stage has written its completion marker.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from flawmill.operators.normalise import STANDARD, NormalisationRules
from flawmill.operators.quality import check_key_column
from flawmill.plans.extract import extract
from flawmill.plans.load import load
from flawmill.plans.transform import transform
from flawmill.sources import storage
from flawmill.sources.tree import read_listed_files
from flawmill.sources.warehouse import Workspace

log = logging.getLogger(__name__)

STAGES = ("extract", "load", "transform")


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a pipeline run. CSV output bypasses the lake, so only the extract stage applies."""

    years: Sequence[int] | None = None
    output: str = "lake"
    rules: NormalisationRules = STANDARD
    strict: bool = False


DEFAULT_RUN_OPTIONS = RunOptions()


def build_stages(
    read_files: Callable[[], DataFrame],
    workspace: Workspace,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
) -> dict[str, Callable[[], object]]:
    """Return the stages keyed by name, in execution order. Only the extract stage calls ``read_files``."""

    def build_final_table() -> None:
        final_df = transform(workspace.bronze.read(), workspace, options.strict)
        check_key_column(final_df, "cve_id", workspace.final.name)

    stages = {
        "extract": lambda: extract(
            read_files(), workspace, options.years, options.output, options.rules
        )
    }
    if options.output == "lake":
        stages |= {
            "load": lambda: load(workspace, options.years),
            "transform": build_final_table,
        }
    return stages


def run_stages(
    stages: Mapping[str, Callable[[], object]],
    workspace: Workspace,
    run_id: str | None = None,
    max_retries: int = 1,
) -> None:
    """Run stages in order, retrying on failure. Rerunning with the same ``run_id`` skips completed stages."""
    spark = workspace.spark
    marker_dir = workspace.path(f"runs/{run_id or uuid.uuid4().hex}")
    completion_markers = storage.glob_paths(spark, marker_dir, "*.json")
    for name, stage in stages.items():
        if f"{name}.json" in completion_markers:
            log.info("Stage %s has already finished", name)
            continue
        for retries_left in range(max_retries, -1, -1):
            try:
                stage()
                break
            except Exception as error:
                if not retries_left:
                    raise
                log.warning("Stage %s failed and is tried again: %s", name, error)
        storage.write_metadata(
            spark,
            marker_dir,
            f"{name}.json",
            {"finished_at": datetime.now(UTC).isoformat()},
        )


def run(
    task: str,
    read_files: Callable[[], DataFrame],
    workspace: Workspace,
    options: RunOptions = DEFAULT_RUN_OPTIONS,
    run_id: str | None = None,
) -> None:
    """Run one of ``STAGES``, or every stage if ``task`` is 'all'."""
    stages = build_stages(read_files, workspace, options)
    if task != "all" and task not in stages:
        raise ValueError(
            f"With {options.output} output the task must be 'all' or one of {list(stages)}, got {task!r}"
        )
    run_stages(stages if task == "all" else {task: stages[task]}, workspace, run_id)


def count_stored_rows(workspace: Workspace) -> DataFrame:
    """Count lake lines, bronze rows and distinct bronze IDs per year, alongside the final table's total row count."""
    lake_counts_df = (
        workspace.lake.lines()
        .groupBy(col("lake_year").alias("year"))
        .agg(count("*").alias("n_lake"))
    )
    bronze_counts_df = (
        workspace.bronze.read()
        .groupBy(col("year").cast("int").alias("year"))
        .agg(count("*").alias("n_bronze"), count_distinct("cveid").alias("n_ids"))
    )
    return (
        lake_counts_df.join(bronze_counts_df, "year", "full")
        .fillna(0, ["n_lake", "n_bronze", "n_ids"])
        .withColumn("n_final_total", workspace.final.read().agg(count("*")).scalar())
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the full pipeline (lake, bronze, final) on the listed files and return the final table."""
    workspace = workspace or Workspace.scratch(spark)
    run("all", lambda: read_listed_files(spark, data_dir), workspace)
    return workspace.final.read()
