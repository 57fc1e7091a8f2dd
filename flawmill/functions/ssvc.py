"""The SSVC triage decision, as a column expression and as a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, lower

from flawmill.functions.columns import map_lookup

# Decisions per exploitation status, indexed by how many of two risk factors apply:
# the vulnerability is automatable, and its technical impact is total.
DECISIONS = {
    "none": ["Track", "Track", "Attend"],
    "poc": ["Track", "Attend", "Attend"],
    "active": ["Attend", "Act", "Act"],
}
UNKNOWN = "Unknown"
DECISIONS_BY_URGENCY = ("Act", "Attend", "Track")


def compute_decision(
    exploitation: Column, automatable: Column, technical_impact: Column
) -> Column:
    """Return Track, Attend or Act, or Unknown for an unrecognized exploitation status. Inputs are case-insensitive."""
    n_risk_factors = automatable.eqNullSafe(True).cast("int") + lower(
        technical_impact
    ).eqNullSafe("total").cast("int")
    return coalesce(
        map_lookup(lower(exploitation), DECISIONS)[n_risk_factors], lit(UNKNOWN)
    )


def register_decision(spark: SparkSession) -> None:
    """Register ``ssvc_decision(exploitation, automatable, technical_impact)`` as a temporary SQL function."""
    map_entries = ", ".join(
        f"{status!r}, array{tuple(decisions)!r}"
        for status, decisions in DECISIONS.items()
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION ssvc_decision(exploitation STRING, automatable BOOLEAN, impact STRING)
        RETURN coalesce(
            map({map_entries})[lower(exploitation)][int(automatable <=> true) + int(lower(impact) <=> 'total')],
            {UNKNOWN!r}
        )"""
    )
