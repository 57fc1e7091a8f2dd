"""Normalise each advisory document into a flat record, or assign it a reject reason.

Normalisation is a single narrow stage of built-in expressions, so it works for both batch and streaming.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    isnull,
    lit,
    regexp_replace,
    size,
    when,
)

from flawmill.functions import variants
from flawmill.functions.columns import (
    any_of,
    first_matching_label,
    or_blank,
    reused,
    struct_of,
)
from flawmill.functions.times import format_iso_timestamp, source_time
from flawmill.operators import affected, assessments, triage
from flawmill.operators.documents import (
    is_published,
    get_metadata_field,
    parse_documents,
)
from flawmill.operators.frames import with_struct_fields
from flawmill.schemas import MISSING_ID, RECORD_SCHEMA

OK = "ok"
# Reject reason for a valid document that fails only under the legacy rules.
LOST_BY_LEGACY = "lost_by_legacy"

# A document is rejected if any of these fields is present with a different JSON type.
_EXPECTED_JSON_TYPES = {
    "containers.adp": variants.LIST,
    "containers.cna": variants.OBJECT,
    "containers.cna.affected": variants.LIST,
    "containers.cna.metrics": variants.LIST,
    "containers.cna.problemTypes": variants.LIST,
}


@dataclass(frozen=True)
class NormalisationRules:
    """Options that control how documents are parsed and validated.

    ``enrichment_title`` overrides the session config. If ``require_providers`` is false, a missing ``adp`` is
    treated as an empty list. ``prefer_enricher`` lets the enricher's CVSS assessments override the issuer's.
    ``legacy`` reproduces known defects in older tables so that a migration can be reconciled against them:
    timestamps lose their last character, KEV listings are ignored, nothing is treated as automatable, and
    a record is rejected if its first SSVC option is not Exploitation.
    """

    enrichment_title: str | None = None
    legacy: bool = False
    prefer_enricher: bool = False
    require_providers: bool = True

    def read_time(self, raw_timestamp: Column) -> Column:
        """Parse a document's timestamp string, first dropping its last character in legacy mode."""
        return source_time(
            regexp_replace(raw_timestamp, r"(?s).\z", "")
            if self.legacy
            else raw_timestamp
        )


STANDARD = NormalisationRules()
LEGACY = NormalisationRules(legacy=True)


def normalise(files_df: DataFrame, rules: NormalisationRules = STANDARD) -> DataFrame:
    """Add ``reason``, ``cveid``, the record fields and the ``<impact>_listed`` flags to fetched files.

    ``files_df`` must contain ``http_status`` and ``body``. No rows are dropped. The record fields are null
    unless the reason is 'ok', and only rejected files keep their body, so they can be quarantined.
    """
    validated_df = parse_and_validate(files_df, rules, with_words=True)
    field_groups = (
        "identity.*",
        "kev.*",
        "answers.*",
        "score.*",
        "words.*",
        "products.*",
        "weakness.*",
    )
    flattened_df = with_struct_fields(
        validated_df, when(is_ok(), _build_field_groups(rules))
    ).select("*", *field_groups)
    return flattened_df.select(
        *files_df.columns, "reason", "cveid", *RECORD_SCHEMA, *assessments.LISTED_FLAGS
    )


def parse_and_validate(
    files_df: DataFrame, rules: NormalisationRules = STANDARD, with_words: bool = False
) -> DataFrame:
    """Parse documents and add ``reason``: the first validation error, or 'ok' if there is none.

    The ``applied`` assessments and SSVC ``notes`` extracted for validation are kept for downstream steps.
    """
    documents_df = with_struct_fields(
        parse_documents(files_df, rules.enrichment_title),
        _extract_assessments_and_notes(rules, with_words),
    )
    return with_struct_fields(documents_df, _get_reject_reason(rules)).withColumn(
        "body", when(~is_ok(), col("body"))
    )


def is_ok() -> Column:
    """Return whether a normalised file produced a record."""
    return col("reason") == OK


def identity(rules: NormalisationRules = STANDARD) -> Column:
    """Return a struct of the document's ID and its published and updated timestamps as ISO strings."""
    return struct_of(
        cve_id=or_blank(get_metadata_field("cveId")),
        published_date=format_iso_timestamp(
            rules.read_time(get_metadata_field("datePublished"))
        ),
        updated_date=format_iso_timestamp(
            rules.read_time(get_metadata_field("dateUpdated"))
        ),
    )


def extract_time_and_triage_fields(rules: NormalisationRules) -> dict[str, Column]:
    """Extract the fields of a validated document that differ between the standard and legacy rules."""
    default_kev = struct_of(cisa_kev=lit(False), cisa_kev_date=lit(None).cast("string"))
    return {
        "identity": identity(rules),
        "kev": default_kev if rules.legacy else triage.kev(),
        "ssvc_timestamp": triage.extract_triage_timestamp(
            col("notes"), rules.read_time
        ),
        "answers": triage.extract_ssvc_values(
            col("notes"), honour_automatable=not rules.legacy
        ),
    }


@reused
def _extract_assessments_and_notes(
    rules: NormalisationRules, with_words: bool
) -> Column:
    fields = assessments.SCORE_FIELDS | (
        assessments.METRIC_FIELDS if with_words else {}
    )
    return struct_of(
        applied=assessments.select_applied_assessments(fields, rules.prefer_enricher),
        notes=triage.extract_ssvc_notes(),
    )


@reused
def _build_field_groups(rules: NormalisationRules) -> Column:
    return struct_of(
        cveid=coalesce(get_metadata_field("cveId"), lit(MISSING_ID)),
        **extract_time_and_triage_fields(rules),
        score=assessments.score(col("applied")),
        words=assessments.words(col("applied")),
        products=affected.products(),
        weakness=affected.weakness(),
    )


@reused
def _get_reject_reason(rules: NormalisationRules) -> Column:
    document = col("document")
    notes = col("notes")
    has_type_mismatch = any_of(
        variants.is_type_mismatch(document, path, json_type)
        for path, json_type in _EXPECTED_JSON_TYPES.items()
    )
    reject_conditions = {
        "fetch_failed": ~col("http_status").eqNullSafe(200),
        "unreadable": document.isNull()
        | (size(variants.get_field_names(document)) == 0),
        "not_published": ~is_published(),
        "bad_published": _is_invalid_timestamp(
            get_metadata_field("datePublished"), STANDARD
        ),
        "bad_updated": _is_invalid_timestamp(
            get_metadata_field("dateUpdated"), STANDARD
        ),
        "no_adp": variants.is_absent(document, "containers.adp", variants.LIST),
        "bad_ssvc_time": _has_invalid_triage_timestamp(notes, STANDARD),
        "no_cna": variants.is_absent(document, "containers.cna", variants.OBJECT),
        "bad_shape": has_type_mismatch,
        "bad_number": assessments.has_invalid_number(col("applied")),
    }
    if not rules.require_providers:
        del reject_conditions["no_adp"]
    if rules.legacy:
        reject_conditions[LOST_BY_LEGACY] = (
            _is_invalid_timestamp(get_metadata_field("datePublished"), rules)
            | _is_invalid_timestamp(get_metadata_field("dateUpdated"), rules)
            | _has_invalid_triage_timestamp(notes, rules)
            | exists(F.slice(triage.options(notes), 1, 1)["Exploitation"], isnull)
        )
    return struct_of(reason=first_matching_label(reject_conditions, otherwise=OK))


def _is_invalid_timestamp(raw_timestamp: Column, rules: NormalisationRules) -> Column:
    return rules.read_time(raw_timestamp).isNull() & (raw_timestamp != "")


def _has_invalid_triage_timestamp(notes: Column, rules: NormalisationRules) -> Column:
    return exists(
        notes["timestamp"],
        lambda raw_timestamp: rules.read_time(raw_timestamp).isNull(),
    )
