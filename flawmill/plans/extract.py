"""Extract stage: flatten raw documents into records and write them to the lake or CSV, partitioned by year."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from flawmill.functions import variants
from flawmill.functions.columns import alias_columns
from flawmill.operators import formats
from flawmill.operators.documents import filter_advisory_files
from flawmill.operators.frames import cached, attach_observation
from flawmill.operators.lake_lines import filter_lake_lines, is_non_blank_line
from flawmill.operators.normalise import (
    STANDARD,
    NormalisationRules,
    is_ok,
    normalise,
    parse_and_validate,
)
from flawmill.schemas import RECORD_SCHEMA
from flawmill.sources import lake
from flawmill.sources.builds import rebalance_by
from flawmill.sources.tables import read_for_parsing, read_table
from flawmill.sources.warehouse import Workspace

log = logging.getLogger(__name__)

OUTPUT_FORMATS = ("lake", "csv")
CSV_FOLDER = "records_csv"


def parse_years(year_list: str | None) -> list[int] | None:
    """Parse a comma-separated list of years. Return None, meaning all years, if the list is empty."""
    tokens = [token.strip() for token in (year_list or "").split(",") if token.strip()]
    if not all(re.fullmatch("[0-9]{4}", token) for token in tokens):
        raise ValueError(f"Expected years of four digits, got {year_list!r}")
    return sorted(set(map(int, tokens))) or None


def extract(
    files_df: DataFrame,
    workspace: Workspace,
    years: Sequence[int] | None = None,
    output: str = "lake",
    rules: NormalisationRules = STANDARD,
) -> None:
    """Normalise the fetched files for the given years (default: all) and overwrite those years in the output.

    A file that produces no record is quarantined with its rejection reason and does not affect other files.
    Record and quarantine counts are logged, with a warning for each year that produces no records.
    """
    if output not in OUTPUT_FORMATS:
        raise ValueError(f"output must be one of {OUTPUT_FORMATS}, got {output!r}")
    records = normalise(filter_advisory_files(files_df, years), rules)
    metrics = (_write_lake if output == "lake" else _write_csv)(
        records, workspace, years
    )
    log.info(
        "Extracted %d records and quarantined %d files",
        metrics["n_written"],
        metrics["n_quarantined"],
    )
    for year in sorted(metrics["barren_years"]):
        log.warning("Year %d has files, but none of them yields a record", year)


def find_record(
    files_df: DataFrame, cve_id: str, rules: NormalisationRules = STANDARD
) -> DataFrame:
    """Return the record from the file named after a CVE ID, or no rows if that file is missing or rejected.

    If several files in the ID's year match, only the one whose path sorts last is parsed.
    """
    file_stem = cve_id.removesuffix(".json")
    candidates_df = filter_advisory_files(files_df, [parse_cve_year(file_stem)]).filter(
        col("file_path").endswith(f"/{file_stem}.json")
    )
    selected_df = candidates_df.orderBy(desc("file_path")).limit(1)
    return (
        normalise(selected_df, rules)
        .filter(is_ok())
        .select("file_path", *RECORD_SCHEMA)
    )


def parse_cve_year(cve_id: str) -> int:
    """Return the year segment of a CVE ID, which determines its source directory."""
    year_match = re.match("[^-]*-([0-9]{4})(-|$)", cve_id)
    if not year_match:
        raise ValueError(f"{cve_id!r} has no year as its second segment")
    return int(year_match[1])


def seed_lake(source_df: DataFrame, workspace: Workspace) -> None:
    """Overwrite the workspace's lake with the unmodified lines of the input lake files."""
    lines_df = filter_lake_lines(source_df).withColumnRenamed("lake_year", "year")
    workspace.lake.write(lines_df.withColumn("zone", lit(lake.RECORDS)))


def extract_year_files(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    rules: NormalisationRules = STANDARD,
) -> DataFrame:
    """Extract all years to the lake and return its lines with the record fields parsed into columns."""
    workspace = workspace or Workspace.scratch(spark)
    extract(read_for_parsing(spark, data_dir, "advisory_files"), workspace, rules=rules)
    return formats.parse_lake_lines(workspace.lake.lines())


def extract_selected_years(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    year_list: str | None = " 2023, 2025",
) -> DataFrame:
    """Seed the lake from the input, re-extract the selected years, and count lines and distinct IDs per year."""
    workspace = workspace or Workspace.scratch(spark)
    years = parse_years(year_list)
    seed_lake(read_table(spark, data_dir, "lake_lines"), workspace)
    extract(read_for_parsing(spark, data_dir, "advisory_files"), workspace, years)

    is_replaced = col("lake_year").isin(years) if years else lit(True)
    cve_id = variants.read(variants.parse_object(col("line_text")), "cveId", "string")
    return (
        workspace.lake.lines()
        .filter(is_non_blank_line())
        .withColumn("cveid", cve_id)
        .groupBy("lake_year", is_replaced.alias("replaced"))
        .agg(count("*").alias("n_lines"), count_distinct("cveid").alias("n_ids"))
    )


def extract_year_csv(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Extract all years to CSV and return the values as written, with '' for empty cells."""
    workspace = workspace or Workspace.scratch(spark)
    extract(
        read_for_parsing(spark, data_dir, "advisory_files"), workspace, output="csv"
    )
    return workspace.csv(CSV_FOLDER).read().fillna("")


def debug_one_record(
    spark: SparkSession, data_dir: str, cve_id: str = "CVE-2024-10000001"
) -> DataFrame:
    """Preview the extracted record for one advisory without writing any output."""
    return find_record(read_table(spark, data_dir, "advisory_files"), cve_id)


def document_reject_reasons(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return each advisory file's validation result ('ok' or a rejection reason) and quarantine the failures."""
    workspace = workspace or Workspace.scratch(spark)
    validated_df = parse_and_validate(
        filter_advisory_files(read_for_parsing(spark, data_dir, "advisory_files"))
    )
    results_df = workspace.table("audit", "file_verdicts").replace(
        validated_df.select("file_path", "reason", "body")
    )
    workspace.quarantine("files").replace(results_df.filter(~is_ok()))
    return results_df.select("file_path", "reason")


def _build_write_metrics(is_written: Column) -> dict[str, Column]:
    empty_years = array_except(
        collect_set("year"), collect_set(when(is_written, col("year")))
    )
    return {
        "n_written": count_if(is_written),
        "n_quarantined": count_if(~is_written),
        "barren_years": empty_years,
    }


def _write_lake(
    records: DataFrame, workspace: Workspace, years: Sequence[int] | None
) -> dict[str, Any]:
    lines_df = records.select(
        when(is_ok(), lake.RECORDS).otherwise(lake.QUARANTINE).alias("zone"),
        "year",
        when(is_ok(), formats.lake_line())
        .otherwise(formats.format_quarantine_line())
        .alias("line_text"),
    )
    lines_df, observation = attach_observation(
        rebalance_by(lines_df, "zone", "year"),
        **_build_write_metrics(col("zone") == lake.RECORDS),
    )
    workspace.lake.write(lines_df, years)
    return observation.get


def _write_csv(
    records: DataFrame, workspace: Workspace, years: Sequence[int] | None
) -> dict[str, Any]:
    target = workspace.csv(CSV_FOLDER)
    quarantine_columns = ("year", "file_path", "reason", "body")
    with cached(
        records.withColumns(formats.format_csv_cells()).select(
            *quarantine_columns, *RECORD_SCHEMA
        )
    ) as formatted_df:
        valid_df = rebalance_by(
            formatted_df.filter(is_ok()).select("year", *RECORD_SCHEMA), "year"
        )
        target.publish(target.stage_years(valid_df, years, ["year"]))
        rejected_df = rebalance_by(
            formatted_df.filter(~is_ok()).select(*quarantine_columns), "year"
        )
        workspace.quarantine("csv_files").replace_years(rejected_df, years)
        return (
            formatted_df.agg(*alias_columns(_build_write_metrics(is_ok())))
            .first()
            .asDict()
        )
