"""CVSS vector parsing, metric labels and severity bands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, substring_index, when

from flawmill.functions.columns import (
    first_matching_label,
    or_blank,
    struct_of,
    map_lookup,
)

# Keys of the CVSS objects in a metric entry, in order of version preference.
VERSION_KEYS = ("cvssV4_0", "cvssV3_1", "cvssV3_0", "cvssV2_0")

# Labels for the single-letter codes in a vector.
ATTACK_VECTORS = {
    "N": "NETWORK",
    "A": "ADJACENT_NETWORK",
    "L": "LOCAL",
    "P": "PHYSICAL",
}
COMPLEXITIES = {"L": "LOW", "H": "HIGH"}
LEVELS = {"N": "NONE", "L": "LOW", "H": "HIGH"}
INTERACTIONS = {"N": "NONE", "R": "REQUIRED"}
V4_INTERACTIONS = {"P": "PASSIVE", "A": "ACTIVE"}
SCOPES = {"U": "UNCHANGED", "C": "CHANGED"}
REQUIREMENTS = {"N": "NONE", "P": "PRESENT"}

# Vector key for each impact metric. CVSS 4.0 prefixes it with V (vulnerable system) or S (subsequent system).
IMPACT_METRIC_KEYS = {
    "confidentiality_impact": "C",
    "integrity_impact": "I",
    "availability_impact": "A",
}

# Maps each CVSS object field to its vector key and code labels.
METRIC_MAPPINGS = {
    "attackVector": ("AV", ATTACK_VECTORS),
    "attackComplexity": ("AC", COMPLEXITIES),
    "attackRequirements": ("AT", REQUIREMENTS),
    "privilegesRequired": ("PR", LEVELS),
    "userInteraction": ("UI", INTERACTIONS | V4_INTERACTIONS),
    "scope": ("S", SCOPES),
    "confidentialityImpact": ("C", LEVELS),
    "integrityImpact": ("I", LEVELS),
    "availabilityImpact": ("A", LEVELS),
    "vulnConfidentialityImpact": ("VC", LEVELS),
    "vulnIntegrityImpact": ("VI", LEVELS),
    "vulnAvailabilityImpact": ("VA", LEVELS),
    "subConfidentialityImpact": ("SC", LEVELS),
    "subIntegrityImpact": ("SI", LEVELS),
    "subAvailabilityImpact": ("SA", LEVELS),
}

SEVERITY_BANDS = ("NONE", "LOW", "MEDIUM", "HIGH", "CRITICAL")


def prefix(vector: Column) -> Column:
    """Return the vector's first segment, which identifies the version in CVSS 3.0 and later."""
    return substring_index(vector, "/", 1)


def is_well_formed(vector: Column) -> Column:
    """Check that the vector is non-empty and every segment after the first has exactly one colon."""
    return (vector != "") & ~vector.rlike(r"/[^/:]*+(?:/|\z|:[^/:]*+:)")


def extract_metric_code(vector: Column, key: str) -> Column:
    """Extract a metric's code, or null if it is missing. Duplicate keys use the last occurrence."""
    remainder = substring_index(vector, f"/{key}:", -1)
    return when(vector.contains(f"/{key}:"), substring_index(remainder, "/", 1))


def decode_metric(vector: Column, key: str, labels: Mapping[str, str]) -> Column:
    """Return a metric's label, or null if its code is missing or unknown."""
    return map_lookup(extract_metric_code(vector, key), labels)


def decode_vector(vector: Column) -> Column:
    """Decode a vector into a struct of the record's nine CVSS columns, or null if it is malformed.

    Unknown codes decode to ''. Columns not defined for the vector's version are null: scope and
    single impacts are read from 3.1 only, attack requirements and impact pairs from 4.0 only.
    """
    is_v31 = prefix(vector) == "CVSS:3.1"
    is_v4 = prefix(vector) == "CVSS:4.0"

    def decode_impact(key: str) -> Column:
        v31_impact = array(or_blank(decode_metric(vector, key, LEVELS)))
        v4_impacts = array(
            decode_metric(vector, f"V{key}", LEVELS),
            decode_metric(vector, f"S{key}", LEVELS),
        )
        return when(is_v31, v31_impact).when(is_v4, array_compact(v4_impacts))

    decoded = struct_of(
        attack_vector=or_blank(decode_metric(vector, "AV", ATTACK_VECTORS)),
        attack_complexity=or_blank(decode_metric(vector, "AC", COMPLEXITIES)),
        privileges_required=or_blank(decode_metric(vector, "PR", LEVELS)),
        user_interaction=or_blank(decode_metric(vector, "UI", INTERACTIONS)),
        scope=when(is_v31, or_blank(decode_metric(vector, "S", SCOPES))),
        attack_requirements=when(
            is_v4, or_blank(decode_metric(vector, "AT", REQUIREMENTS))
        ),
        **{name: decode_impact(key) for name, key in IMPACT_METRIC_KEYS.items()},
    )
    return when(is_well_formed(vector), decoded)


def valid_score(score: Column) -> Column:
    """Return the score if it is between 0 and 10 inclusive, otherwise null."""
    return when(score.between(0, 10), score)


def band(score: Column) -> Column:
    """Map a valid score to its severity band."""
    conditions = (score == 0, score < 4, score < 7, score < 9, score >= 9)
    return first_matching_label(dict(zip(SEVERITY_BANDS, conditions, strict=True)))
