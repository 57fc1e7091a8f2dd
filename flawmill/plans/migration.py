"""Compare legacy and standard normalisation output, for teams migrating from tables built with the legacy rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, when

from flawmill.functions.columns import evaluate_once, struct_of
from flawmill.operators.documents import filter_advisory_files
from flawmill.operators.frames import with_struct_fields
from flawmill.operators.normalise import (
    LEGACY,
    LOST_BY_LEGACY,
    OK,
    STANDARD,
    NormalisationRules,
    is_ok,
    parse_and_validate,
    extract_time_and_triage_fields,
)
from flawmill.sources.tables import read_for_parsing

# Fields the legacy rules can get wrong in records they keep, mapped to their parent struct (None if top-level).
LEGACY_AFFECTED_FIELDS = {
    "published_date": "identity",
    "updated_date": "identity",
    "ssvc_timestamp": None,
    "cisa_kev": "kev",
    "ssvc_automatable": "answers",
    "ssvc_decision": "answers",
}


def extract_standard_and_legacy_fields(files: DataFrame) -> DataFrame:
    """Return each valid advisory file's ``LEGACY_AFFECTED_FIELDS`` as ``standard`` and ``legacy`` structs.

    ``legacy`` is null if the legacy rules drop the record.
    """
    valid_files = parse_and_validate(filter_advisory_files(files), LEGACY).filter(
        col("reason").isin(OK, LOST_BY_LEGACY)
    )
    return with_struct_fields(
        valid_files,
        struct_of(legacy=when(is_ok(), _extract_legacy_affected_fields(LEGACY))),
    ).select(
        "file_path",
        "year",
        "legacy",
        _extract_legacy_affected_fields(STANDARD).alias("standard"),
    )


def count_migration_changes(files: DataFrame) -> DataFrame:
    """Count, per year, the records that migrating restores and, per field, the existing records that it corrects."""
    legacy = col("legacy")
    standard = col("standard")
    corrected_counts = (
        count_if(legacy.isNotNull() & ~legacy[name].eqNullSafe(standard[name])).alias(
            f"n_{name}"
        )
        for name in LEGACY_AFFECTED_FIELDS
    )
    by_year = extract_standard_and_legacy_fields(files).groupBy("year")
    return by_year.agg(
        count("*").alias("n_records"),
        count_if(legacy.isNull()).alias("n_restored"),
        *corrected_counts,
    )


def legacy_compatible_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy timestamp, KEV and triage defects, so that old tables can be reconciled with the source."""
    comparison = extract_standard_and_legacy_fields(
        read_for_parsing(spark, data_dir, "advisory_files")
    )
    return comparison.select("file_path", isnull("legacy").alias("lost"), "legacy.*")


def legacy_migration_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that consumers of the old tables will see when the legacy rules are disabled."""
    return count_migration_changes(read_for_parsing(spark, data_dir, "advisory_files"))


def _extract_legacy_affected_fields(rules: NormalisationRules) -> Column:
    def flatten(fields: Column) -> Column:
        return struct_of(
            **{
                name: (fields[parent] if parent else fields)[name]
                for name, parent in LEGACY_AFFECTED_FIELDS.items()
            }
        )

    return evaluate_once(struct_of(**extract_time_and_triage_fields(rules)), flatten)
