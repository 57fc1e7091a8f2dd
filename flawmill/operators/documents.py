"""Parse raw advisory documents.

A document contains metadata, the issuer container ``cna`` and a list ``adp`` of other provider
containers. The enricher container is the ``adp`` entry with the configured title. Each document is parsed
once into a VARIANT; the rules then declare a schema for each field they read, so unused fields add no further cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, get, transform, when

from flawmill.functions import variants
from flawmill.functions.columns import any_of, evaluate_once, or_blank, struct_of
from flawmill.functions.names import is_advisory_path, extract_path_year
from flawmill.operators.frames import with_struct_fields

# Session config key and default for the enricher container title, shared by all jobs.
TITLE_SETTING = "spark.flawmill.enrichmentTitle"
ENRICHMENT_TITLE = "ADP Enrichment"

# Output labels for the two sources that contribute to a record.
ISSUER, ENRICHER = "cna", "adp"


def filter_advisory_files(
    files_df: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Keep files matching YEAR/FOLDER/CVE-*.json and add ``year``. The ``years`` filter is pushed down to the scan."""
    path = col("file_path")
    if years:
        files_df = files_df.filter(
            any_of(path.startswith(f"{year:04d}/") for year in years)
        )
    return files_df.filter(is_advisory_path(path)).withColumn(
        "year", extract_path_year(path)
    )


def get_enrichment_title(spark: SparkSession) -> str:
    """Return the enricher container title configured for this session."""
    return spark.conf.get(TITLE_SETTING, ENRICHMENT_TITLE)


def parse_documents(df: DataFrame, enrichment_title: str | None = None) -> DataFrame:
    """Parse ``body`` for use by this package's column functions.

    Adds ``document`` (null unless the body is a single JSON object) and ``enrichment_at`` (the index of the
    last provider container with the given title, or null if none matches). The title defaults to the session config.
    """
    if enrichment_title is None:
        enrichment_title = get_enrichment_title(df.sparkSession)

    def with_enrichment_index(document: Column) -> Column:
        titles = variants.read(
            document, "containers.adp", "array<struct<title: string>>"
        )["title"]
        indexes = transform(
            titles, lambda title, index: when(title == enrichment_title, index)
        )
        return struct_of(document=document, enrichment_at=array_max(indexes))

    return with_struct_fields(
        df, evaluate_once(variants.parse_object(col("body")), with_enrichment_index)
    )


def parse_published_documents(
    df: DataFrame, enrichment_title: str | None = None
) -> DataFrame:
    """Apply ``parse_documents`` and keep only documents whose state is PUBLISHED."""
    return parse_documents(df, enrichment_title).filter(is_published())


def read(path: str, data_type: str) -> Column:
    """Extract the document value at ``path`` as the given data type."""
    return variants.read(col("document"), path, data_type)


def get_container_field(container: str, name: str, data_type: str) -> Column:
    """Extract a field from the issuer or enricher container."""
    if container == ISSUER:
        return read(f"containers.cna.{name}", data_type)
    return get(get_provider_fields(name, data_type), "enrichment_at")


def get_provider_fields(name: str, data_type: str) -> Column:
    """Extract a field from every ``adp`` provider container as an array."""
    return read("containers.adp", f"array<struct<{name}: {data_type}>>")[name]


def get_metadata_field(name: str) -> Column:
    """Extract a string field, such as ``cveId``, from the document metadata."""
    return read(f"cveMetadata.{name}", "string")


def assigner() -> Column:
    """Return the issuer's short name, or '' if it is missing."""
    return or_blank(get_metadata_field("assignerShortName"))


def is_published() -> Column:
    """Return whether the document is parseable and published. Never null."""
    return get_metadata_field("state").eqNullSafe("PUBLISHED")
