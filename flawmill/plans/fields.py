"""Jobs that each extract one group of record fields per published document, to check a rule in isolation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from flawmill.functions.columns import evaluate_once
from flawmill.functions.cvss import decode_vector
from flawmill.functions.ssvc import register_decision
from flawmill.operators import affected, assessments, normalise, triage
from flawmill.operators.documents import parse_published_documents
from flawmill.operators.frames import with_struct_fields
from flawmill.sources.tables import read_for_parsing


def normalise_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the published and updated timestamps to one ISO format. Invalid timestamps become null."""
    return _select_document_fields(spark, data_dir, normalise.identity())


def cvss_score_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the CVSS version, score and severity across issuer and enricher, and report their source."""
    applied_assessments = assessments.select_applied_assessments(
        assessments.SCORE_FIELDS
    )
    return _select_document_fields(
        spark, data_dir, evaluate_once(applied_assessments, assessments.score)
    )


def cvss_metric_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CVSS metric values of all applied assessments, filling in missing values from their vectors."""
    metric_values = assessments.words(
        assessments.select_applied_assessments(assessments.METRIC_FIELDS)
    )
    return _select_document_fields(spark, data_dir, metric_values).drop(
        *assessments.LISTED_FLAGS
    )


def ssvc_decide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the decision from the enricher's SSVC options. Also register the ``ssvc_decision`` SQL function."""
    register_decision(spark)
    timestamp = triage.extract_triage_timestamp(triage.extract_ssvc_notes()).alias(
        "ssvc_timestamp"
    )
    return _read_published_documents(spark, data_dir).select(
        "file_path", timestamp, inline(array(triage.standard_answers()))
    )


def kev_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advisory's KEV flag and date added, as reported by the enricher."""
    return _select_document_fields(spark, data_dir, triage.kev())


def affected_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the vendors, products and vulnerable versions listed by the issuer and enricher."""
    return _select_document_fields(spark, data_dir, affected.products())


def cwe_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one CWE per advisory and report its source."""
    return _select_document_fields(spark, data_dir, affected.weakness())


def cvss_vector_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CVSS vectors in the corpus and decode each one into its metric values."""
    vectors_df = (
        assessments.all_assessments(
            _read_published_documents(spark, data_dir), {"vectorString": "string"}
        )
        .select(col("said.vectorString").alias("vector_string"))
        .filter(col("vector_string") != "")
        .distinct()
    )
    return with_struct_fields(vectors_df, decode_vector(col("vector_string")))


def _read_published_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_published_documents(
        read_for_parsing(spark, data_dir, "advisory_files")
    )


def _select_document_fields(
    spark: SparkSession, data_dir: str, fields: Column
) -> DataFrame:
    return _read_published_documents(spark, data_dir).select(
        "file_path", inline(array(fields))
    )
