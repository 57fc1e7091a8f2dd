"""The public CVE Record Format 5.1, expressed as nested schema validation rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from flawmill.functions import cvss

TIME_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
)


@dataclass(frozen=True)
class SchemaRule:
    """Constraints on a JSON value. ``low`` and ``high`` bound a number, or the size of a string, array or object."""

    kind: str
    low: float | None = None
    high: float | None = None
    pattern: str | None = None
    choices: list[str] | None = None
    # Each entry names a required field, or alternatives separated by '|'; '+' joins fields required together.
    required: tuple[str, ...] = ()
    # Whether undeclared fields are rejected. Extensions named x_* are always allowed.
    closed: bool = False
    members: Mapping[str, SchemaRule] = field(default_factory=dict)
    element: SchemaRule | None = None
    # Whether a number must be an integer, and whether array elements must be unique.
    whole: bool = False
    unique: bool = False
    # A (field, pattern) pair that at least one array element must match.
    contains: tuple[str, str] | None = None


def _string(longest: int, shortest: int = 1) -> SchemaRule:
    return SchemaRule("string", shortest, longest)


def _regex(pattern: str) -> SchemaRule:
    return SchemaRule("string", pattern=pattern)


def _enum(*choices: str) -> SchemaRule:
    return SchemaRule("string", choices=list(choices))


def _non_empty_array(element: SchemaRule, longest: int | None = None) -> SchemaRule:
    return SchemaRule("array", 1, longest, element=element, unique=True)


def _unique_array(element: SchemaRule) -> SchemaRule:
    return SchemaRule("array", element=element, unique=True)


def _object(required: str, closed: bool = True, **members: SchemaRule) -> SchemaRule:
    return SchemaRule(
        "object", required=tuple(required.split()), closed=closed, members=members
    )


def _tags(*allowed_tags: str) -> SchemaRule:
    """Build a rule for an array of the given tags or extension tags named x_*."""
    return _non_empty_array(
        SchemaRule("string", high=128, pattern="|".join([*allowed_tags, "x_.+"]))
    )


def _optional_metrics(**words: Iterable[str]) -> dict[str, SchemaRule]:
    return {name: _enum(*choices, "NOT_DEFINED") for name, choices in words.items()}


def _cvss(
    version: str,
    vector_pattern: str,
    required: str,
    optional_fields: Mapping[str, SchemaRule],
    **words: Iterable[str],
) -> SchemaRule:
    """Build a CVSS rule from the base metrics in ``words``, adding environmental 'modified...' metrics from version 3."""
    modified_metrics = {
        f"modified{name[0].upper()}{name[1:]}": words[name]
        for name in words
        if name != "baseSeverity"
    }
    security_requirements = {
        f"{impact_type.lower()}Requirement": ("LOW", "MEDIUM", "HIGH")
        for impact_type in _IMPACT_TYPES
    }
    return _object(
        f"version vectorString baseScore {required}",
        version=_enum(version),
        vectorString=_regex(vector_pattern),
        baseScore=_SCORE,
        **{name: _enum(*choices) for name, choices in words.items()},
        **_optional_metrics(
            **security_requirements, **({} if version == "2.0" else modified_metrics)
        )
        | optional_fields,
    )


def _cvss3(version: str) -> SchemaRule:
    base_or_modified_pattern = (
        "M?(AV:[NALP]|AC:[LH]|PR:[NLH]|UI:[NR]|S:[UC]|[CIA]:[NLH])"
    )
    optional_pattern = "M[A-Z]+:X|E:[XUPFH]|RL:[XOTWU]|RC:[XURC]|[CIA]R:[XLMH]"
    return _cvss(
        version,
        f"CVSS:{version.replace('.', '[.]')}(/({base_or_modified_pattern}|{optional_pattern}))+",
        "baseSeverity",
        _CVSS3_OPTIONAL_FIELDS,
        baseSeverity=cvss.SEVERITY_BANDS,
        attackVector=cvss.ATTACK_VECTORS.values(),
        attackComplexity=cvss.COMPLEXITIES.values(),
        privilegesRequired=_LEVELS,
        userInteraction=cvss.INTERACTIONS.values(),
        scope=cvss.SCOPES.values(),
        **{f"{impact_type.lower()}Impact": _LEVELS for impact_type in _IMPACT_TYPES},
    )


_LEVELS = tuple(cvss.LEVELS.values())
_IMPACT_TYPES = ("Confidentiality", "Integrity", "Availability")
_CVE_ID = _regex(r"CVE-\d{4}-\d{4,19}")
_UUID = _regex(
    r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)
_TIME = _regex(TIME_PATTERN)
_LANGUAGE = _regex(r"[A-Za-z]{2,4}([_-][A-Za-z]{4})?([_-]([A-Za-z]{2}|\d{3}))?")
_SHORT_NAME = _string(32, shortest=2)
_STATUS = _enum("affected", "unaffected", "unknown")
_SCORE = SchemaRule("number", 0, 10)

# An absolute URI per RFC 3986: the scheme, an optional authority (user, host, port), then path, query and fragment.
_URI_CHAR = r"[\w.~!$&'()*+,;=-]|%[0-9A-Fa-f]{2}"
_AUTHORITY = (
    rf"//(({_URI_CHAR}|:)*@)?(\[({_URI_CHAR}|:)+\]|({_URI_CHAR})*)(:\d*)?(?=[/?#]|$)"
)
_URI_TAIL = rf"({_URI_CHAR}|[:@/?])*"
_URL = SchemaRule(
    "string",
    1,
    2048,
    pattern=rf"[A-Za-z][A-Za-z0-9+.-]*:({_AUTHORITY}|(?!//)){_URI_TAIL}(#{_URI_TAIL})?",
)

# CPE names in the 2.2 and 2.3 bindings. In 2.3, punctuation is escaped and wildcards may only start or end a field.
_CPE_FIELD = r"(:((\?*|\*)([\w.-]|\\[^\w.\s-])+(\*|\?*)|\*))"
_CPE_23 = rf"cpe:2\.3:[aho*-]{_CPE_FIELD}{{5}}:([A-Za-z]{{2,3}}(-([A-Za-z]{{2}}|\d{{3}}))?|[*-]){_CPE_FIELD}{{4}}"
_CPE_22 = r"c[pP][eE]:/[AHOaho]?(:[\w.~%-]*){0,6}"

# Allowed values for reference tags and credit types.
_REFERENCE_TAGS = _tags(
    *(
        "broken-link",
        "customer-entitlement",
        "exploit",
        "government-resource",
        "issue-tracking",
        "mailing-list",
    ),
    *(
        "media-coverage",
        "mitigation",
        "not-applicable",
        "patch",
        "permissions-required",
        "product",
        "related",
    ),
    *(
        "release-notes",
        "signature",
        "technical-description",
        "third-party-advisory",
        "vdb-entry",
        "vendor-advisory",
    ),
)
_CREDIT_TYPE = _enum(
    *(
        "finder",
        "reporter",
        "analyst",
        "coordinator",
        "remediation developer",
        "remediation reviewer",
    ),
    *("remediation verifier", "tool", "sponsor", "other"),
)

# The temporal, environmental and supplemental fields of each CVSS version.
_EXPLOIT_MATURITY_LEVELS = ("UNPROVEN", "PROOF_OF_CONCEPT", "FUNCTIONAL", "HIGH")
_REMEDIATION_LEVELS = ("OFFICIAL_FIX", "TEMPORARY_FIX", "WORKAROUND", "UNAVAILABLE")
_OPTIONAL_SCORES = {"temporalScore": _SCORE, "environmentalScore": _SCORE}
_OPTIONAL_SEVERITIES = dict.fromkeys(
    ("temporalSeverity", "environmentalSeverity"), _enum(*cvss.SEVERITY_BANDS)
)
_CVSS2_OPTIONAL_FIELDS = _OPTIONAL_SCORES | _optional_metrics(
    exploitability=_EXPLOIT_MATURITY_LEVELS,
    remediationLevel=_REMEDIATION_LEVELS,
    reportConfidence=("UNCONFIRMED", "UNCORROBORATED", "CONFIRMED"),
    collateralDamagePotential=("NONE", "LOW", "LOW_MEDIUM", "MEDIUM_HIGH", "HIGH"),
    targetDistribution=("NONE", "LOW", "MEDIUM", "HIGH"),
)
_CVSS3_OPTIONAL_FIELDS = (_OPTIONAL_SCORES | _OPTIONAL_SEVERITIES) | _optional_metrics(
    exploitCodeMaturity=_EXPLOIT_MATURITY_LEVELS,
    remediationLevel=_REMEDIATION_LEVELS,
    reportConfidence=("UNKNOWN", "REASONABLE", "CONFIRMED"),
)
_CVSS4_RATINGS = {
    **dict.fromkeys(("threatScore", "environmentalScore"), _SCORE),
    **dict.fromkeys(
        ("threatSeverity", "environmentalSeverity"), _enum(*cvss.SEVERITY_BANDS)
    ),
}
_CVSS4_OPTIONAL_FIELDS = _CVSS4_RATINGS | _optional_metrics(
    exploitMaturity=("UNREPORTED", "PROOF_OF_CONCEPT", "ATTACKED"),
    modifiedSubConfidentialityImpact=(*_LEVELS, "NEGLIGIBLE"),
    modifiedSubIntegrityImpact=(*_LEVELS, "NEGLIGIBLE", "SAFETY"),
    modifiedSubAvailabilityImpact=(*_LEVELS, "NEGLIGIBLE", "SAFETY"),
    Safety=("NEGLIGIBLE", "PRESENT"),
    Automatable=("NO", "YES"),
    Recovery=("AUTOMATIC", "USER", "IRRECOVERABLE"),
    valueDensity=("DIFFUSE", "CONCENTRATED"),
    vulnerabilityResponseEffort=("LOW", "MODERATE", "HIGH"),
    providerUrgency=("CLEAR", "GREEN", "AMBER", "RED"),
)

_MEDIA = _object(
    "type value", type=_string(256), base64=SchemaRule("boolean"), value=_string(16384)
)
_LOCALISED_TEXTS = _non_empty_array(
    _object(
        "lang value",
        lang=_LANGUAGE,
        value=_string(4096),
        supportingMedia=_non_empty_array(_MEDIA),
    )
)
_DESCRIPTIONS = replace(
    _LOCALISED_TEXTS,
    contains=("lang", r"en([_-][A-Za-z]{4})?([_-]([A-Za-z]{2}|\d{3}))?"),
)
_REFERENCES = _non_empty_array(
    _object("url", url=_URL, name=_string(512), tags=_REFERENCE_TAGS), longest=512
)
_VERSION = _object(
    "version status",
    version=_string(1024),
    status=_STATUS,
    versionType=_string(128),
    lessThan=_string(1024),
    lessThanOrEqual=_string(1024),
    changes=_non_empty_array(_object("at status", at=_string(1024), status=_STATUS)),
)
_PRODUCT = _object(
    "vendor+product|collectionURL+packageName versions|defaultStatus",
    closed=False,
    vendor=_string(512),
    product=_string(2048),
    collectionURL=_URL,
    packageName=_string(2048),
    cpes=_unique_array(_regex(f"{_CPE_22}|{_CPE_23}")),
    modules=_unique_array(_string(4096)),
    programFiles=_unique_array(_string(1024)),
    programRoutines=_unique_array(_object("name", name=_string(4096))),
    platforms=_non_empty_array(_string(1024, shortest=0)),
    repo=_URL,
    defaultStatus=_STATUS,
    versions=_non_empty_array(_VERSION),
)
_PROBLEM_TYPE_DESCRIPTION = _object(
    "lang description",
    lang=_LANGUAGE,
    description=_string(4096),
    cweId=_regex(r"CWE-[1-9]\d{0,4}"),
    type=_string(128),
    references=_REFERENCES,
)
_METRIC = _object(
    "|".join([*cvss.VERSION_KEYS, "other"]),
    format=_string(64),
    scenarios=_non_empty_array(
        _object("lang value", lang=_LANGUAGE, value=_string(4096))
    ),
    cvssV4_0=_cvss(
        "4.0",
        "CVSS:4[.]0/AV:[NALP]/AC:[LH]/AT:[NP]/PR:[NLH]/UI:[NPA]"
        "/VC:[HLN]/VI:[HLN]/VA:[HLN]/SC:[HLN]/SI:[HLN]/SA:[HLN](/[A-Z]{1,3}:[A-Za-z]+)*",
        "baseSeverity",
        _CVSS4_OPTIONAL_FIELDS,
        baseSeverity=cvss.SEVERITY_BANDS,
        attackVector=("NETWORK", "ADJACENT", "LOCAL", "PHYSICAL"),
        attackComplexity=cvss.COMPLEXITIES.values(),
        attackRequirements=cvss.REQUIREMENTS.values(),
        privilegesRequired=_LEVELS,
        userInteraction=("NONE", *cvss.V4_INTERACTIONS.values()),
        **{
            f"{system}{impact_type}Impact": _LEVELS
            for system in ("vuln", "sub")
            for impact_type in _IMPACT_TYPES
        },
    ),
    cvssV3_1=_cvss3("3.1"),
    cvssV3_0=_cvss3("3.0"),
    cvssV2_0=_cvss(
        "2.0",
        "AV:[NAL]/AC:[LMH]/Au:[MSN]/C:[NPC]/I:[NPC]/A:[NPC](/[A-Z]{1,3}:[A-Z]{1,3})*",
        "",
        _CVSS2_OPTIONAL_FIELDS,
        accessVector=("NETWORK", "ADJACENT_NETWORK", "LOCAL"),
        accessComplexity=("HIGH", "MEDIUM", "LOW"),
        authentication=("MULTIPLE", "SINGLE", "NONE"),
        **{
            f"{impact_type.lower()}Impact": ("NONE", "PARTIAL", "COMPLETE")
            for impact_type in _IMPACT_TYPES
        },
    ),
    other=_object("type content", type=_string(128), content=SchemaRule("object", 1)),
)
_PROVIDER = _object("orgId", orgId=_UUID, shortName=_SHORT_NAME, dateUpdated=_TIME)
_LOGICAL_OPERATOR_FIELDS = {
    "operator": _enum("AND", "OR"),
    "negate": SchemaRule("boolean"),
}
_CPE_MATCH = _object(
    "vulnerable criteria",
    vulnerable=SchemaRule("boolean"),
    criteria=_regex(_CPE_23),
    matchCriteriaId=_UUID,
    **{
        f"version{bound}{inclusivity}": _string(1024)
        for bound in ("Start", "End")
        for inclusivity in ("Including", "Excluding")
    },
)
_CPE_NODE = _object(
    "operator cpeMatch",
    closed=False,
    cpeMatch=SchemaRule("array", element=_CPE_MATCH),
    **_LOGICAL_OPERATOR_FIELDS,
)
_APPLICABILITY = _object(
    "nodes",
    closed=False,
    nodes=SchemaRule("array", element=_CPE_NODE),
    **_LOGICAL_OPERATOR_FIELDS,
)
_RELATION = _object(
    "taxonomyId relationshipName relationshipValue",
    taxonomyId=_string(2048),
    relationshipName=_string(128),
    relationshipValue=_string(2048),
)
_TAXONOMY = _object(
    "taxonomyName taxonomyRelations",
    taxonomyName=_string(128),
    taxonomyVersion=_string(128),
    taxonomyRelations=_non_empty_array(_RELATION),
)
_CONTAINER_FIELDS = {
    "providerMetadata": _PROVIDER,
    "datePublic": _TIME,
    "title": _string(256),
    "descriptions": _DESCRIPTIONS,
    "affected": SchemaRule("array", 1, element=_PRODUCT),
    "cpeApplicability": SchemaRule("array", element=_APPLICABILITY),
    "problemTypes": _non_empty_array(
        _object(
            "descriptions", descriptions=_non_empty_array(_PROBLEM_TYPE_DESCRIPTION)
        )
    ),
    "references": _REFERENCES,
    "impacts": _non_empty_array(
        _object(
            "descriptions",
            capecId=_regex(r"CAPEC-[1-9]\d{0,4}"),
            descriptions=_DESCRIPTIONS,
        )
    ),
    "metrics": _non_empty_array(_METRIC),
    "timeline": _non_empty_array(
        _object("time lang value", time=_TIME, lang=_LANGUAGE, value=_string(4096))
    ),
    "credits": _non_empty_array(
        _object(
            "lang value",
            lang=_LANGUAGE,
            value=_string(4096),
            user=_UUID,
            type=_CREDIT_TYPE,
        )
    ),
    "source": SchemaRule("object", 1),
    "taxonomyMappings": _non_empty_array(_TAXONOMY),
} | dict.fromkeys(
    ("configurations", "workarounds", "solutions", "exploits"), _LOCALISED_TEXTS
)


def _record(
    state: str, extra_metadata: Mapping[str, SchemaRule], **containers: SchemaRule
) -> SchemaRule:
    return _object(
        "dataType dataVersion cveMetadata containers",
        dataType=_enum("CVE_RECORD"),
        dataVersion=_regex(r"5(\.(0|[1-9]\d*)){1,2}"),
        cveMetadata=_object(
            "cveId assignerOrgId state",
            cveId=_CVE_ID,
            assignerOrgId=_UUID,
            assignerShortName=_SHORT_NAME,
            serial=SchemaRule("number", 1, whole=True),
            state=_enum(state),
            **dict.fromkeys(("dateReserved", "datePublished", "dateUpdated"), _TIME),
            **extra_metadata,
        ),
        containers=_object("cna", **containers),
    )


PUBLISHED_RECORD_SCHEMA = _record(
    "PUBLISHED",
    {"requesterUserId": _UUID},
    cna=_object(
        "providerMetadata descriptions affected references",
        dateAssigned=_TIME,
        tags=_tags(
            "disputed", "exclusively-hosted-service", "unsupported-when-assigned"
        ),
        **_CONTAINER_FIELDS,
    ),
    # An ADP container must have at least one field besides providerMetadata.
    adp=_non_empty_array(
        replace(
            _object("providerMetadata", tags=_tags("disputed"), **_CONTAINER_FIELDS),
            low=2,
        )
    ),
)
REJECTED_RECORD_SCHEMA = _record(
    "REJECTED",
    {"dateRejected": _TIME},
    cna=_object(
        "providerMetadata rejectedReasons",
        providerMetadata=_PROVIDER,
        rejectedReasons=_DESCRIPTIONS,
        replacedBy=_non_empty_array(_CVE_ID),
    ),
)
