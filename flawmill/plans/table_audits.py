"""Data quality audits of the warehouse tables: key uniqueness, missing values, mixed types and cast losses."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    map_entries,
    regexp_extract,
    to_date,
    transform_values,
    try_divide,
    when,
    zeroifnull,
)

from flawmill.functions import variants
from flawmill.functions.columns import alias_columns, struct_of
from flawmill.functions.names import id_year
from flawmill.operators import quality, typed
from flawmill.operators.current import current_advisories
from flawmill.operators.documents import filter_advisory_files
from flawmill.operators.frames import (
    checkpoint,
    materialise_with_stats,
    union_with_label,
    with_struct_fields,
)
from flawmill.operators.lake_lines import (
    validate_lines,
    filter_lake_lines,
    is_valid_line,
)
from flawmill.schemas import REQUIRED_COLUMNS
from flawmill.sources.tables import read_for_parsing, read_table

log = logging.getLogger(__name__)

ID_COLUMNS = {"bronze_records": "cveid", "year_records": "cve_id"}
EVENT_COLUMNS = {
    "updated": "updated_date",
    "triaged": "ssvc_timestamp",
    "listed": "cisa_kev_date",
}


def profile_fields(bronze: DataFrame) -> DataFrame:
    """Count records by JSON type for each field found in any record. Records missing the field count as 'absent'."""
    fields = variants.read(
        variants.parse_object(col("extracted_cve_record")), "", "map<string, variant>"
    )
    field_types = map_entries(
        transform_values(fields, lambda _, value: variants.kind(value))
    )
    # Each record also emits one entry with a null field name, so the same pass yields the total record count.
    entries = bronze.select(
        inline(array_append(field_types, None)).alias("field_name", "json_kind")
    )
    counts = entries.groupBy("field_name", "json_kind").agg(count("*").alias("n_rows"))
    profile = materialise_with_stats(counts, n_records=zeroifnull(F.max("n_rows")))
    present = profile.rows.dropna(subset="field_name")
    n_absent = profile.totals["n_records"] - F.sum("n_rows")
    absent = present.groupBy("field_name").agg(
        lit("absent").alias("json_kind"), n_absent.alias("n_rows")
    )
    return present.unionByName(absent.filter(col("n_rows") > 0))


def count_cast_losses(bronze: DataFrame) -> DataFrame:
    """For each column of the final table, count the non-empty source values and how many of them cast to null."""
    loss_flags = {
        name: when(variants.is_non_empty(col(f"record.{name}")), value.isNull())
        for name, value in typed.cast_final_fields().items()
    }
    totals = (
        struct_of(column_name=lit(name), n_present=count(name), n_lost=count_if(name))
        for name in loss_flags
    )
    return (
        with_struct_fields(typed.parse_records(bronze), struct_of(**loss_flags))
        .agg(array(*totals).alias("totals"))
        .select(inline("totals"))
        .withColumn("lost_share", try_divide("n_lost", "n_present"))
    )


def find_events_before_publication(records: DataFrame) -> DataFrame:
    """Return one row per update, triage or KEV listing dated before the publication day in an advisory's latest record."""
    event_dates = {event: to_date(column) for event, column in EVENT_COLUMNS.items()}
    return (
        current_advisories(records, "published_date", *EVENT_COLUMNS.values())
        .select(
            "cve_id",
            to_date("published_date").alias("published_day"),
            *alias_columns(event_dates),
        )
        .unpivot(["cve_id", "published_day"], list(event_dates), "event", "event_day")
        .withColumn("days_early", datediff("published_day", "event_day"))
        .filter(col("days_early") > 0)
    )


def reconcile_stage_ids(ids_by_stage: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct ids by id year and the combination of stages they appear in. Each input has a single id column."""
    flags = {f"in_{stage}": bool_or(col("stage") == stage) for stage in ids_by_stage}
    return (
        union_with_label(
            {stage: ids.toDF("cve_id") for stage, ids in ids_by_stage.items()}, "stage"
        )
        .groupBy("cve_id")
        .agg(*alias_columns(flags))
        .groupBy(id_year(col("cve_id")).alias("id_year"), *flags)
        .agg(count("*").alias("n_ids"))
    )


def check_unique_ids(
    spark: SparkSession, data_dir: str, id_columns: Mapping[str, str] = ID_COLUMNS
) -> DataFrame:
    """List each table's duplicate ids, distinguishing exact duplicates from conflicts; log pass or fail per table."""
    duplicates_by_table = {
        table: quality.find_duplicates(
            read_table(spark, data_dir, table), column
        ).withColumnRenamed(column, "cve_id")
        for table, column in id_columns.items()
    }
    counts = {table: count_if(col("table_name") == table) for table in id_columns}
    duplicates = materialise_with_stats(
        union_with_label(duplicates_by_table, "table_name"), **counts
    )
    for table, n_duplicate_ids in duplicates.totals.items():
        if n_duplicate_ids:
            log.warning(
                "%s failed the uniqueness test: %d repeated ids", table, n_duplicate_ids
            )
        else:
            log.info("%s passed the uniqueness test", table)
    return duplicates.rows


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and placeholders in every column of the typed table; a null in a required column is an error."""
    report = checkpoint(
        quality.count_missing_values(
            read_table(spark, data_dir, "year_records"), REQUIRED_COLUMNS
        )
    )
    quality.enforce_required_columns(report)
    return report


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types of each field in the bronze records to detect schema drift and mixed types."""
    return profile_fields(read_for_parsing(spark, data_dir, "bronze_records"))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the bronze values that are silently cast to null in the final table."""
    return count_cast_losses(read_for_parsing(spark, data_dir, "bronze_records"))


def check_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events dated before their advisory's publication, which distort latency reports."""
    return find_events_before_publication(read_table(spark, data_dir, "year_records"))


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per year, the advisories present in or missing from the source, the lake, bronze and the typed table."""
    files = filter_advisory_files(read_table(spark, data_dir, "advisory_files"))
    lines = validate_lines(
        filter_lake_lines(read_for_parsing(spark, data_dir, "lake_lines"))
    )
    return reconcile_stage_ids(
        {
            "source": files.select(regexp_extract("file_path", r"([^/]*)\.json\z", 1)),
            "lake": lines.filter(is_valid_line()).select("cveid"),
            "bronze": read_table(spark, data_dir, "bronze_records").select("cveid"),
            "typed": read_table(spark, data_dir, "year_records").select("cve_id"),
        }
    )
