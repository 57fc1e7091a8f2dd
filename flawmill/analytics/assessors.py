"""Reports that list CVSS assessments and compare issuers with the enricher."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exists, transform, when

from flawmill.functions import cvss, variants
from flawmill.functions.columns import any_of, last_non_null, coalesce_array, struct_of
from flawmill.operators.affected import extract_cwe
from flawmill.operators.assessments import all_assessments, metrics
from flawmill.operators.documents import (
    ENRICHER,
    ISSUER,
    assigner,
    filter_advisory_files,
    parse_published_documents,
)
from flawmill.operators.frames import with_struct_fields
from flawmill.sources.tables import read_for_parsing

_ASSESSMENT_FIELDS = {"baseScore": "variant"} | dict.fromkeys(
    (
        "vectorString",
        "attackVector",
        "userInteraction",
        "scope",
        "confidentialityImpact",
        "vulnConfidentialityImpact",
    ),
    "string",
)


def extract_cvss_assessments(files: DataFrame) -> DataFrame:
    """Return one row per CVSS assessment from any provider in the published documents.

    Unlike in the flat record, explicit metric values are never overwritten: only missing ones are decoded from the
    assessment's own vector string. CVSS 3.0 is decoded like 3.1, and CVSS 4.0 user interaction values are supported.
    """
    assessment = col("said")
    vector = col("said.vectorString")
    is_v3 = cvss.prefix(vector).isin("CVSS:3.0", "CVSS:3.1")
    is_v4 = cvss.prefix(vector) == "CVSS:4.0"
    is_parseable = (is_v3 | is_v4) & cvss.is_well_formed(vector)

    def decode_from_vector(metric_name: str) -> Column:
        return cvss.decode_metric(vector, *cvss.METRIC_MAPPINGS[metric_name])

    def fill_missing(explicit_value: Column, decoded_value: Column) -> Column:
        return when(explicit_value != "", explicit_value).when(
            is_parseable, decoded_value
        )

    has_v4_key = col("cvss_key") == "cvssV4_0"
    columns = {
        "base_score": variants.decimal(assessment["baseScore"]),
        "attack_vector": fill_missing(
            assessment["attackVector"], decode_from_vector("attackVector")
        ),
        "user_interaction": fill_missing(
            assessment["userInteraction"], decode_from_vector("userInteraction")
        ),
        "scope": fill_missing(
            assessment["scope"], when(is_v3, decode_from_vector("scope"))
        ),
        "confidentiality_impact": fill_missing(
            when(has_v4_key, assessment["vulnConfidentialityImpact"]).otherwise(
                assessment["confidentialityImpact"]
            ),
            when(is_v4, decode_from_vector("vulnConfidentialityImpact")).otherwise(
                decode_from_vector("confidentialityImpact")
            ),
        ),
    }
    return (
        all_assessments(parse_published_documents(files), _ASSESSMENT_FIELDS)
        .withColumns(columns)
        .drop("said")
    )


def compare_issuer_scores(files: DataFrame) -> DataFrame:
    """Compare each issuer's last valid CVSS 3.1 score with the enricher's on the advisories that both scored."""

    def get_last_valid_score(provider: str) -> Column:
        base_scores = transform(
            metrics(provider, {"baseScore": "variant"})["cvssV3_1"]["baseScore"],
            variants.number,
        )
        return last_non_null(transform(base_scores, cvss.valid_score))

    scores = struct_of(
        assigner=assigner(),
        own=get_last_valid_score(ISSUER),
        other=get_last_valid_score(ENRICHER),
    )
    issuer_score = col("own")
    enricher_score = col("other")
    return (
        with_struct_fields(parse_published_documents(files), scores)
        .dropna(subset=["own", "other"])
        .groupBy("assigner")
        .agg(
            count("*").alias("n_pairs"),
            count_if(issuer_score > enricher_score).alias("n_higher"),
            count_if(issuer_score < enricher_score).alias("n_lower"),
            count_if(cvss.band(issuer_score) != cvss.band(enricher_score)).alias(
                "n_band_differs"
            ),
            avg(F.abs(issuer_score - enricher_score)).alias("mean_abs_gap"),
        )
    )


def summarize_enrichment_coverage(files: DataFrame) -> DataFrame:
    """Count enriched advisories per year and issuer, and those whose only score or CWE came from the enricher."""

    def has_score(provider: str) -> Column:
        provider_metrics = coalesce_array(metrics(provider, {}))
        return exists(
            provider_metrics,
            lambda metric: any_of(metric[key].isNotNull() for key in cvss.VERSION_KEYS),
        )

    # Each flag is null if the issuer supplied the value, and otherwise indicates whether the enricher did.
    coverage_fields = struct_of(
        assigner=assigner(),
        score_added=when(~has_score(ISSUER), has_score(ENRICHER)),
        cwe_added=when(extract_cwe(ISSUER).isNull(), extract_cwe(ENRICHER).isNotNull()),
    )
    return (
        with_struct_fields(
            parse_published_documents(filter_advisory_files(files)), coverage_fields
        )
        .groupBy("year", "assigner")
        .agg(
            count("*").alias("n_documents"),
            count("enrichment_at").alias("n_enriched"),
            count_if("score_added").alias("n_score_added"),
            count_if(~col("score_added")).alias("n_unscored"),
            count_if("cwe_added").alias("n_cwe_added"),
            count_if(~col("cwe_added")).alias("n_unclassed"),
        )
    )


def cvss_assessments_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all CVSS assessments from all providers; the flat record keeps only one."""
    return extract_cvss_assessments(read_for_parsing(spark, data_dir, "advisory_files"))


def scorer_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which issuers score higher or lower than the enricher, whose score the flat record overwrites."""
    return compare_issuer_scores(read_for_parsing(spark, data_dir, "advisory_files"))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show by issuer and year how many advisories were enriched and which missing fields were filled."""
    return summarize_enrichment_coverage(
        read_for_parsing(spark, data_dir, "advisory_files")
    )
