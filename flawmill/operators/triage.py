"""Extract the enricher's triage data for an advisory: SSVC options and Known Exploited Vulnerabilities (KEV) status."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, flatten, lower, size, to_date, when

from flawmill.functions.columns import (
    last_element,
    last_non_null,
    evaluate_once,
    or_blank,
    coalesce_array,
    reused,
    struct_of,
)
from flawmill.functions.ssvc import compute_decision
from flawmill.functions.times import format_iso_timestamp, source_time
from flawmill.operators.documents import ENRICHER, get_container_field

_SSVC_OPTIONS_DDL = "options: array<struct<Exploitation: string, Automatable: string, `Technical Impact`: string>>"


@reused
def kev() -> Column:
    """Return a struct with the KEV flag and date added. The flag is set even if the date cannot be parsed."""

    def build_kev_struct(notes: Column) -> Column:
        added_at = source_time(last_element(notes["dateAdded"]))
        return struct_of(
            cisa_kev=size(notes) > 0, cisa_kev_date=to_date(added_at).cast("string")
        )

    return evaluate_once(_extract_notes("kev", "dateAdded: string"), build_kev_struct)


def extract_ssvc_notes() -> Column:
    """Return the content (timestamp, options) of each of the enricher's SSVC metrics."""
    return _extract_notes("ssvc", f"timestamp: string, {_SSVC_OPTIONS_DDL}")


def options(notes: Column) -> Column:
    """Flatten the options of all SSVC notes into one array, preserving order."""
    return array_compact(flatten(array_compact(notes["options"])))


def extract_triage_timestamp(
    notes: Column, parse_timestamp: Callable[[Column], Column] = source_time
) -> Column:
    """Return the timestamp of the last SSVC note as an ISO string."""
    return format_iso_timestamp(parse_timestamp(last_element(notes["timestamp"])))


def extract_ssvc_values(notes: Column, honour_automatable: bool = True) -> Column:
    """Return a struct with each SSVC option's last non-null value and the decision ('' if there are no options)."""

    def build_ssvc_struct(ssvc_options: Column) -> Column:
        exploitation, raw_automatable, impact = (
            last_non_null(ssvc_options[name])
            for name in ("Exploitation", "Automatable", "Technical Impact")
        )
        automatable = (
            lower(raw_automatable) == "yes"
            if honour_automatable
            else when(raw_automatable.isNotNull(), False)
        )
        return struct_of(
            ssvc_exploitation=exploitation,
            ssvc_automatable=automatable,
            ssvc_technical_impact=or_blank(impact),
            ssvc_decision=when(
                size(ssvc_options) > 0,
                compute_decision(exploitation, automatable, impact),
            ).otherwise(""),
        )

    return evaluate_once(options(notes), build_ssvc_struct)


@reused
def standard_answers() -> Column:
    """Apply ``extract_ssvc_values`` to a parsed document, for jobs that do not need the triage timestamp."""
    return extract_ssvc_values(_extract_notes("ssvc", _SSVC_OPTIONS_DDL))


def _extract_notes(note_type: str, content_ddl: str) -> Column:
    metrics = get_container_field(
        ENRICHER,
        "metrics",
        f"array<struct<other: struct<type: string, content: struct<{content_ddl}>>>>",
    )
    return coalesce_array(
        F.filter(metrics["other"], lambda metric: metric["type"] == note_type)[
            "content"
        ]
    )
