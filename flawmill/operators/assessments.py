"""Select and merge a document's CVSS assessments by precedence."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    concat,
    exists,
    forall,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from flawmill.functions import cvss, variants
from flawmill.functions.columns import (
    any_of,
    last_element,
    last_non_null,
    evaluate_once,
    or_blank,
    coalesce_array,
    reused,
    struct_of,
)
from flawmill.operators.documents import (
    ENRICHER,
    ISSUER,
    get_container_field,
    get_provider_fields,
)
from flawmill.schemas import IMPACT_COLUMNS, to_ddl

# Maps each record column to its source field in a CVSS object and its default value.
CVSS_METRICS = {
    "attack_vector": ("attackVector", ""),
    "attack_complexity": ("attackComplexity", ""),
    "privileges_required": ("privilegesRequired", ""),
    "user_interaction": ("userInteraction", ""),
    "scope": ("scope", "N/A"),
    "attack_requirements": ("attackRequirements", "N/A"),
}
# Source fields for each impact column: (pre-4.0, 4.0 vulnerable system, 4.0 subsequent system).
IMPACT_FIELDS = {
    "confidentiality_impact": (
        "confidentialityImpact",
        "vulnConfidentialityImpact",
        "subConfidentialityImpact",
    ),
    "integrity_impact": (
        "integrityImpact",
        "vulnIntegrityImpact",
        "subIntegrityImpact",
    ),
    "availability_impact": (
        "availabilityImpact",
        "vulnAvailabilityImpact",
        "subAvailabilityImpact",
    ),
}
# Version recorded when a CVSS object does not specify one.
DEFAULT_VERSION = 1.1

# CVSS object fields read by ``score`` and ``words``. Numeric fields distinguish JSON null from a missing field.
SCORE_FIELDS = {"version": "variant", "baseScore": "variant", "baseSeverity": "string"}
METRIC_FIELDS = (
    {"vectorString": "string"}
    | {field: "string" for field, _ in CVSS_METRICS.values()}
    | {field: "string" for fields in IMPACT_FIELDS.values() for field in fields}
)
LISTED_FLAGS = tuple(f"{name}_listed" for name in IMPACT_COLUMNS)


def metrics(container: str, fields: Mapping[str, str]) -> Column:
    """Return a container's metrics as structs of CVSS objects keyed by version, parsing only the given fields."""
    return get_container_field(container, "metrics", _build_metrics_schema(fields))


def select_applied_assessments(
    fields: Mapping[str, str], prefer_enricher: bool = False
) -> Column:
    """Return the applicable assessments as (source, rank, said) structs, in ascending order of precedence.

    Enricher assessments come first, skipping any preceded by a higher-priority CVSS version. Issuer
    assessments follow, limited to the issuer's highest-priority version. The issuer therefore takes
    precedence, even with an older version, unless ``prefer_enricher`` is set.
    """

    def filter_running_min_rank(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda candidate, i: candidate["rank"]
            == array_min(F.slice(candidates["rank"], 1, i + 1)),
        )

    def filter_min_rank(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda candidate: candidate["rank"] == array_min(candidates["rank"]),
        )

    enricher_assessments = evaluate_once(
        _extract_cvss_candidates(ENRICHER, fields), filter_running_min_rank
    )
    issuer_assessments = evaluate_once(
        _extract_cvss_candidates(ISSUER, fields), filter_min_rank
    )
    return (
        concat(issuer_assessments, enricher_assessments)
        if prefer_enricher
        else concat(enricher_assessments, issuer_assessments)
    )


def score(applied: Column) -> Column:
    """Return a struct of the last assessment's version and source, and the last specified score and severity."""

    def parse_version(cvss_object: Column) -> Column:
        return when(cvss_object["version"].isNull(), DEFAULT_VERSION).otherwise(
            variants.decimal(cvss_object["version"])
        )

    cvss_objects = applied["said"]
    return struct_of(
        cvss_version=last_element(transform(cvss_objects, parse_version)),
        base_score=_get_last_base_score(cvss_objects),
        base_severity=or_blank(last_non_null(cvss_objects["baseSeverity"])),
        score_source=last_element(applied["source"]),
        n_applied=size(applied),
    )


@reused
def base_score() -> Column:
    """Return a parsed document's base score, for jobs that need no other assessment fields."""
    return _get_last_base_score(
        select_applied_assessments({"baseScore": "variant"})["said"]
    )


def has_invalid_number(applied: Column) -> Column:
    """Return whether any assessment has a non-numeric version or score."""
    values = array_compact(
        concat(applied["said"]["version"], applied["said"]["baseScore"])
    )
    return exists(values, lambda value: variants.decimal(value).isNull())


def words(applied: Column) -> Column:
    """Merge the assessments in order into a struct of the nine CVSS columns and ``LISTED_FLAGS``.

    If any metric is still missing after merging an assessment, its decoded vector string is merged over
    all the metrics. This needs a fold, as what is missing depends on all earlier assessments. Impacts are
    arrays; the flag is false for single pre-4.0 values, which are stored in files as plain strings.
    """

    def merge_assessment(acc: Column, assessment: Column) -> Column:
        cvss_object = assessment["said"]
        is_v4 = assessment["rank"] == cvss.VERSION_KEYS.index("cvssV4_0")

        def apply_vector_fallback(merged: Column) -> Column:
            return when(
                _has_missing_metric(merged, is_v4),
                _merge_vector_metrics(merged, cvss_object["vectorString"]),
            ).otherwise(merged)

        return evaluate_once(
            _merge_metrics(acc, _extract_metric_values(cvss_object, is_v4), is_v4),
            apply_vector_fallback,
        )

    defaults = struct_of(
        **{name: lit(default) for name, (_, default) in CVSS_METRICS.items()},
        **dict.fromkeys(IMPACT_COLUMNS, array().cast("array<string>")),
        **dict.fromkeys(LISTED_FLAGS, lit(True)),
    )
    return aggregate(applied, defaults, merge_assessment)


def all_assessments(documents: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return one row per CVSS object across all containers of parsed documents, with the given fields in ``said``.

    ``container_no`` is 0 for the issuer and otherwise the 1-based position among the other providers.
    """
    provider_metrics = coalesce_array(
        get_provider_fields("metrics", _build_metrics_schema(fields))
    )
    metric_lists = concat(array(metrics(ISSUER, fields)), provider_metrics)
    cvss_objects = array(
        *(
            struct_of(cvss_key=lit(key), said=col(f"metric.{key}"))
            for key in cvss.VERSION_KEYS
        )
    )
    return (
        documents.select(
            "file_path", posexplode(metric_lists).alias("container_no", "metrics")
        )
        .select(
            "file_path",
            "container_no",
            posexplode("metrics").alias("position", "metric"),
        )
        .select(
            "file_path",
            "container_no",
            (col("position") + 1).alias("metric_no"),
            inline(cvss_objects),
        )
        .filter(col("said").isNotNull())
    )


def _get_last_base_score(cvss_objects: Column) -> Column:
    return evaluate_once(last_non_null(cvss_objects["baseScore"]), variants.decimal)


def _build_metrics_schema(fields: Mapping[str, str]) -> str:
    metric_schema = dict.fromkeys(cvss.VERSION_KEYS, f"struct<{to_ddl(fields)}>")
    return f"array<struct<{to_ddl(metric_schema)}>>"


def _extract_cvss_candidates(container: str, fields: Mapping[str, str]) -> Column:
    """Return the highest-priority CVSS object of each metric in a container; the rank is null if a metric has none."""

    def select_preferred_version(metric: Column) -> Column:
        cvss_objects = [metric[key] for key in cvss.VERSION_KEYS]
        ranks = [
            when(cvss_object.isNotNull(), rank)
            for rank, cvss_object in enumerate(cvss_objects)
        ]
        return struct_of(
            source=lit(container), rank=coalesce(*ranks), said=coalesce(*cvss_objects)
        )

    return transform(
        coalesce_array(metrics(container, fields)), select_preferred_version
    )


def _extract_metric_values(cvss_object: Column, is_v4: Column) -> dict[str, Column]:
    """Extract the metric values that apply to the object's CVSS version; missing values are null."""
    values = {name: cvss_object[field] for name, (field, _) in CVSS_METRICS.items()}
    values["scope"] = when(~is_v4, values["scope"])
    values["attack_requirements"] = when(is_v4, values["attack_requirements"])
    for name, (legacy, vulnerable, subsequent) in IMPACT_FIELDS.items():
        levels = when(
            is_v4, array(cvss_object[vulnerable], cvss_object[subsequent])
        ).otherwise(array(cvss_object[legacy]))
        values[name] = when(forall(levels, isnotnull), levels)
    return values


def _merge_metrics(
    current: Column, updates: Mapping[str, Column] | Column, is_v4: Column
) -> Column:
    """Overwrite the current metric values with the non-null updates."""
    return struct_of(
        **{
            name: coalesce(updates[name], current[name])
            for name in (*CVSS_METRICS, *IMPACT_COLUMNS)
        },
        **{
            flag: when(updates[name].isNull(), current[flag]).otherwise(is_v4)
            for name, flag in zip(IMPACT_COLUMNS, LISTED_FLAGS, strict=True)
        },
    )


def _merge_vector_metrics(current: Column, vector: Column) -> Column:
    is_v4 = cvss.prefix(vector) == "CVSS:4.0"
    return evaluate_once(
        cvss.decode_vector(vector),
        lambda decoded: _merge_metrics(current, decoded, is_v4),
    )


def _has_missing_metric(values: Column, is_v4: Column) -> Column:
    """Return whether any metric value is blank. Attack requirements are checked only for CVSS 4.0."""
    is_blank = {name: values[name] == "" for name in CVSS_METRICS} | {
        name: values[name] <= lit([""]) for name in IMPACT_COLUMNS
    }
    is_blank["attack_requirements"] &= is_v4
    return any_of(is_blank.values())
