"""Resolve the replacement chains of rejected advisories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, lit

from flawmill.functions.columns import first_matching_label
from flawmill.operators.documents import (
    ISSUER,
    filter_advisory_files,
    get_metadata_field,
    parse_documents,
    get_container_field,
)
from flawmill.operators.frames import get_max_row_per_key, materialise_with_stats
from flawmill.operators.graph import resolve_pointer_chains
from flawmill.operators.joins import join_dimension
from flawmill.sources.tables import read_for_parsing


def resolve_replacement_chains(files: DataFrame) -> DataFrame:
    """Return the final ID and hop count of each rejected advisory's replacement chain.

    The outcome is 'published', 'missing' (no file has that ID), 'dead_end' (it is not published) or 'loop'.
    Files with the same ID are deduplicated by keeping the path that sorts last.
    """
    documents = parse_documents(filter_advisory_files(files)).select(
        "file_path",
        get_metadata_field("cveId").alias("node"),
        get_metadata_field("state").alias("state"),
        get(get_container_field(ISSUER, "replacedBy", "array<string>"), 0).alias(
            "target"
        ),
    )
    advisories = materialise_with_stats(
        get_max_row_per_key(
            documents.dropna(subset="node"), ["node"], ["file_path"]
        ).drop("file_path")
    )

    rejected = advisories.rows.filter(col("state") == "REJECTED")
    unreplaced = (
        rejected.filter(isnull("target"))
        .select("node", "node", lit(0))
        .toDF("node", "target", "hops")
    )
    resolved_chains = resolve_pointer_chains(
        rejected.dropna(subset="target")
    ).unionByName(unreplaced)
    status_lookup = advisories.select(
        "node", col("state").eqNullSafe("PUBLISHED")
    ).renamed("target", "published")
    outcome_conditions = {
        "loop": isnull("target"),
        "missing": isnull("published"),
        "published": col("published"),
    }
    return join_dimension(resolved_chains, status_lookup, ["target"], "left").select(
        col("node").alias("cve_id"),
        first_matching_label(outcome_conditions, otherwise="dead_end").alias("outcome"),
        col("target").alias("final_id"),
        col("hops").cast("int"),
    )


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rejected advisory to its final replacement, following chains of any length."""
    return resolve_replacement_chains(
        read_for_parsing(spark, data_dir, "advisory_files")
    )
