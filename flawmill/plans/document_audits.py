"""Data quality audits of the raw documents: file paths, schema conformance and CVSS scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, regexp_replace, when

from flawmill.functions import cvss, variants
from flawmill.functions.columns import first_matching_label, evaluate_once, struct_of
from flawmill.functions.cvss_scores import v3_base_score, v4_base_score
from flawmill.functions.names import expected_path, extract_segment
from flawmill.operators import documents
from flawmill.operators.assessments import all_assessments
from flawmill.operators.frames import with_struct_fields
from flawmill.operators.json_walk import count_json_paths
from flawmill.operators.normalise import is_ok, parse_and_validate
from flawmill.operators.validation import find_schema_violations
from flawmill.sources.tables import read_for_parsing

# Scores have one decimal place, so differences within this tolerance are ignored.
SCORE_TOLERANCE = 0.05


def find_misfiled_documents(files_df: DataFrame) -> DataFrame:
    """Return documents whose path does not match their CVE ID, labelled with the first mismatched segment."""
    actual = col("file_path")
    expected = col("expected_path")
    error_conditions = {"bad_id": expected.isNull()} | {
        label: extract_segment(actual, "/", position)
        != extract_segment(expected, "/", position)
        for position, label in enumerate(
            ("wrong_year", "wrong_folder", "wrong_name"), start=1
        )
    }
    return (
        documents.parse_documents(documents.filter_advisory_files(files_df))
        .filter(documents.read("cveMetadata", variants.OBJECT).isNotNull())
        .select(actual, documents.get_metadata_field("cveId").alias("cve_id"))
        .withColumn("expected_path", expected_path(col("cve_id")))
        .filter(~actual.eqNullSafe(expected))
        .withColumn("fault", first_matching_label(error_conditions))
    )


def find_score_mismatches(
    files_df: DataFrame, cvss_key: str, base_score: Callable[[Column], Column]
) -> DataFrame:
    """Return ``cvss_key`` scores that do not match their vectors. Each distinct (vector, score) pair is checked once."""
    assessments_df = all_assessments(
        documents.parse_published_documents(files_df),
        {"vectorString": "string", "baseScore": "variant"},
    )
    stated_scores_df = (
        assessments_df.filter(col("cvss_key") == cvss_key)
        .groupBy(
            col("said.vectorString").alias("vector_string"),
            variants.number(col("said.baseScore")).alias("stated_score"),
        )
        .agg(count("*").alias("n_objects"))
    )
    return (
        with_struct_fields(
            stated_scores_df, struct_of(computed_score=base_score(col("vector_string")))
        )
        .filter(F.abs(col("stated_score") - col("computed_score")) > SCORE_TOLERANCE)
        .select("vector_string", "stated_score", "computed_score", "n_objects")
    )


def find_cvss_conflicts(files_df: DataFrame) -> DataFrame:
    """Return one row per CVSS 3 or 4 metric value or severity that conflicts with its assessment's vector or score."""
    assessment = col("said")
    vector = col("said.vectorString")
    is_valid_vector = cvss.prefix(vector).isin(
        "CVSS:3.0", "CVSS:3.1", "CVSS:4.0"
    ) & cvss.is_well_formed(vector)
    has_vector = col("has_vector")
    expected = {
        name: when(has_vector, cvss.decode_metric(vector, *mapping))
        for name, mapping in cvss.METRIC_MAPPINGS.items()
    }
    # Severity depends only on the score, not the vector. CVSS 2 uses different severity ranges.
    severity = evaluate_once(
        cvss.valid_score(variants.decimal(assessment["baseScore"])), cvss.band
    )
    expected["baseSeverity"] = when(
        has_vector | (col("cvss_key") != "cvssV2_0"), severity
    )
    comparisons = (
        struct_of(member=lit(name), stated=assessment[name], implied=value)
        for name, value in expected.items()
    )
    field_types = dict.fromkeys(["vectorString", *expected], "string") | {
        "baseScore": "variant"
    }
    # CVSS 4.0 renamed this attack vector.
    normalised_value = regexp_replace("stated", r"\AADJACENT\z", "ADJACENT_NETWORK")
    return (
        all_assessments(documents.parse_published_documents(files_df), field_types)
        .withColumn("has_vector", is_valid_vector)
        .select(
            "file_path",
            "container_no",
            "metric_no",
            "cvss_key",
            inline(array(*comparisons)),
        )
        .filter((col("stated") != "") & (normalised_value != col("implied")))
    )


def count_rejections_by_issuer(files_df: DataFrame) -> DataFrame:
    """Count published documents that fail validation by issuer and reason, with their share of the issuer's total."""
    n_published = F.sum("n_documents").over(Window.partitionBy("assigner"))
    return (
        parse_and_validate(
            documents.filter_advisory_files(files_df).filter(col("http_status") == 200)
        )
        .filter(documents.is_published())
        .groupBy(documents.assigner().alias("assigner"), "reason")
        .agg(count("*").alias("n_documents"), F.min("file_path").alias("example_path"))
        .withColumn("share", col("n_documents") / n_published)
        .filter(~is_ok())
    )


def misfiled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents stored at the wrong path for their CVE ID, which a lookup by ID would miss."""
    return find_misfiled_documents(read_for_parsing(spark, data_dir, "advisory_files"))


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each JSON path and type in published documents by format version, to detect fields extraction misses."""
    return count_json_paths(read_for_parsing(spark, data_dir, "advisory_files"))


def document_format_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every violation of the public CVE record schema in the successfully fetched advisory files."""
    files_df = documents.filter_advisory_files(
        read_for_parsing(spark, data_dir, "advisory_files")
    )
    return find_schema_violations(files_df.filter(col("http_status") == 200))


def cvss3_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stated CVSS 3.1 base scores that do not match their vectors, with occurrence counts."""
    return find_score_mismatches(
        read_for_parsing(spark, data_dir, "advisory_files"), "cvssV3_1", v3_base_score
    )


def cvss4_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stated CVSS 4.0 base scores that do not match their vectors, with occurrence counts."""
    return find_score_mismatches(
        read_for_parsing(spark, data_dir, "advisory_files"), "cvssV4_0", v4_base_score
    )


def cvss_word_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CVSS metric values and severities that contradict their assessment. Extraction copies these unvalidated."""
    return find_cvss_conflicts(read_for_parsing(spark, data_dir, "advisory_files"))


def issuer_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarantined published documents by issuer and reason, so the right issuer can be asked to fix them."""
    return count_rejections_by_issuer(
        read_for_parsing(spark, data_dir, "advisory_files")
    )
