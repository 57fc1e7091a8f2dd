"""Load stage: write lake lines to the bronze table by full refresh, year partition overwrite or upsert."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from flawmill.functions.columns import first_matching_label
from flawmill.operators.frames import (
    cached,
    checkpoint,
    get_max_row_per_key,
    materialise_with_stats,
    attach_observation,
)
from flawmill.operators.joins import broadcast_if_small
from flawmill.operators.lake_lines import (
    validate_lines,
    filter_lake_lines,
    is_valid_line,
)
from flawmill.operators.typed import cast_final_fields, parse_records
from flawmill.plans.extract import seed_lake
from flawmill.schemas import BRONZE_SCHEMA, MISSING_ID
from flawmill.sources.builds import is_partition_in_years, rebalance_by
from flawmill.sources.tables import read_for_parsing, read_table
from flawmill.sources.warehouse import Workspace

log = logging.getLogger(__name__)

_STORED_COLUMNS = (*BRONZE_SCHEMA, "lake_year")
_QUARANTINE_COLUMNS = ("file_path", "line_no", "verdict", "line_text")
_REPORTED_FIELDS = ("updated_date", "base_score", "ssvc_decision")


def load(workspace: Workspace, years: Sequence[int] | None = None) -> list[int]:
    """Overwrite the entire bronze table with some or all lake years, and return the rejected years.

    One invalid line rejects its entire year. Lines are validated during the write, so the lake is read
    once and bronze is written once; a rejected year's partition is not published.
    """
    bronze = workspace.bronze
    year = col("lake_year")
    validated = validate_lines(workspace.lake.lines(years))
    validated, observation = attach_observation(
        validated, refused=collect_set(when(~is_valid_line(), year))
    )
    build = bronze.stage(
        validated.filter(is_valid_line()).select(*_STORED_COLUMNS), ["lake_year"]
    )
    if rejected_years := sorted(observation.get["refused"]):
        log.warning("Refused lake years with bad lines: %s", rejected_years)
    bronze.publish(
        build.within(
            lambda partition: not is_partition_in_years(partition, rejected_years)
        )
    )
    workspace.final.ensure_database()
    return rejected_years


def reload_years(
    incoming_lines: DataFrame, workspace: Workspace, years: Sequence[int]
) -> DataFrame:
    """Overwrite the given bronze years with their incoming lines, quarantine invalid lines, and return the table."""
    with _validate_and_quarantine_lines(
        filter_lake_lines(incoming_lines, years), workspace
    ) as valid_lines:
        rows = valid_lines.withColumn("year", col("lake_year").cast("bigint")).select(
            *_STORED_COLUMNS
        )
        return workspace.bronze.replace_years(
            rebalance_by(rows, "lake_year"), years, "lake_year"
        )


def upsert(incoming_lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert incoming lines into bronze, keeping the most recently updated record for each id.

    Ties prefer incoming lines over stored rows and later lines over earlier ones, which makes the merge
    deterministic. Only incoming ids and ids duplicated in bronze are parsed and compared, and only year
    partitions with changes are rewritten. Returns all rows with ``action``: inserted, updated or kept.
    """
    bronze = workspace.bronze
    has_id = col("cveid") != MISSING_ID
    is_stored = isnull("file_path")
    with _validate_and_quarantine_lines(
        filter_lake_lines(incoming_lines), workspace
    ) as valid_lines:
        lines = valid_lines.select(*_STORED_COLUMNS, "file_path", "line_no")
        if not bronze.exists():
            seed_bronze(lines.select(*BRONZE_SCHEMA).limit(0), workspace)
        stored = bronze.read_stored()
        by_id = lines.unionByName(stored, allowMissingColumns=True).groupBy("cveid")
        needs_merge = ((count("*") > 1) | bool_or(~is_stored | ~has_id)).alias(
            "contested"
        )
        merge_ids = broadcast_if_small(
            materialise_with_stats(
                by_id.agg(needs_merge).filter("contested").select("cveid")
            )
        )
        candidates = lines.unionByName(
            stored.join(merge_ids, "cveid", "left_semi"), allowMissingColumns=True
        )
        without_id = workspace.quarantine("records_without_id").replace(
            rebalance_by(candidates.filter(~has_id))
        )
        latest = _resolve_upsert_rows(candidates.filter(has_id))

    unaffected = stored.join(merge_ids, "cveid", "left_anti")
    changed_years = latest.select(explode("changed_years")).union(
        without_id.filter(is_stored).select("lake_year")
    )
    if years := [year for (year,) in changed_years.distinct().collect()]:
        rows = unaffected.unionByName(latest.select(*_STORED_COLUMNS)).filter(
            col("lake_year").isin(years)
        )
        bronze.replace_years(rebalance_by(rows, "lake_year"), years, "lake_year")
    unchanged = _with_reported_fields(unaffected).withColumn("action", lit("kept"))
    return latest.select(unchanged.columns).union(unchanged).drop("lake_year")


def seed_bronze(records: DataFrame, workspace: Workspace) -> None:
    """Overwrite bronze with ``records``, using ``year`` as ``lake_year``, or 0 if it is null or out of range."""
    lake_year = when(col("year").between(0, 9999), col("year")).otherwise(0).cast("int")
    workspace.bronze.replace(
        rebalance_by(records.withColumn("lake_year", lake_year), "lake_year"),
        ["lake_year"],
    )


def lake_line_validation(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate incoming lake lines against the bronze schema, quarantine invalid ones, and return each verdict."""
    workspace = workspace or Workspace.scratch(spark)
    validated = validate_lines(
        filter_lake_lines(read_for_parsing(spark, data_dir, "lake_lines"))
    )
    verdicts = workspace.table("audit", "line_verdicts").replace(
        validated.select(*_QUARANTINE_COLUMNS, "lake_year")
    )
    _quarantine_lines(verdicts, workspace)
    return verdicts.select("file_path", "line_no", "lake_year", "verdict")


def load_bronze_full_refresh(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fully refresh the given bronze table from the incoming lake lines, and return it."""
    workspace = workspace or Workspace.scratch(spark)
    seed_bronze(read_table(spark, data_dir, "bronze_records"), workspace)
    seed_lake(read_table(spark, data_dir, "lake_lines"), workspace)
    load(workspace)
    return workspace.bronze.read()


def load_bronze_replace_years(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    years: Sequence[int] = (2021, 2024),
) -> DataFrame:
    """Reload selected years of the given bronze table from the incoming lake lines, and return the whole table."""
    workspace = workspace or Workspace.scratch(spark)
    seed_bronze(read_table(spark, data_dir, "bronze_records"), workspace)
    return reload_years(
        read_for_parsing(spark, data_dir, "lake_lines"), workspace, years
    )


def bronze_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the incoming lake lines into the given bronze table; return each id's action and resulting values."""
    workspace = workspace or Workspace.scratch(spark)
    seed_bronze(read_table(spark, data_dir, "bronze_records"), workspace)
    merged = upsert(read_for_parsing(spark, data_dir, "lake_lines"), workspace)
    return merged.select("cveid", "action", *_REPORTED_FIELDS)


def _resolve_upsert_rows(candidates: DataFrame) -> DataFrame:
    """Return the latest row per id with its ``action`` and ``changed_years`` (null if no rewrite is needed)."""
    is_stored = isnull("file_path")
    row = struct(*_STORED_COLUMNS)
    n_stored = col("n_stored")
    latest = get_max_row_per_key(
        _with_reported_fields(candidates),
        ["cveid"],
        ("updated_date", "file_path", "line_no", "extracted_cve_record"),
        n_stored=count_if(is_stored),
        stored_digest=F.max(when(is_stored, sha2(to_json(row), 256))),
        stored_years=collect_set(when(is_stored, col("lake_year"))),
    )
    action = first_matching_label(
        {"inserted": n_stored == 0, "kept": is_stored}, otherwise="updated"
    )
    is_changed = (n_stored != 1) | (col("stored_digest") != sha2(to_json(row), 256))
    changed_years = when(
        is_changed, array_append("stored_years", col("lake_year"))
    ).alias("changed_years")
    return checkpoint(
        latest.select(
            *_STORED_COLUMNS, *_REPORTED_FIELDS, action.alias("action"), changed_years
        )
    )


def _with_reported_fields(rows: DataFrame) -> DataFrame:
    return (
        parse_records(rows, _REPORTED_FIELDS)
        .withColumns(cast_final_fields(_REPORTED_FIELDS))
        .drop("record")
    )


@contextmanager
def _validate_and_quarantine_lines(
    lines: DataFrame, workspace: Workspace
) -> Iterator[DataFrame]:
    """Validate the lines once and cache the result, quarantine invalid lines, and yield the valid ones."""
    with cached(validate_lines(lines).drop("line")) as validated:
        _quarantine_lines(validated, workspace)
        yield validated.filter(is_valid_line())


def _quarantine_lines(validated: DataFrame, workspace: Workspace) -> None:
    workspace.quarantine("lake_lines").replace(
        rebalance_by(validated.filter(~is_valid_line()).select(*_QUARANTINE_COLUMNS))
    )
