"""Reference implementation of advisory document parsing and validation."""

import json
import re
from datetime import datetime

from flawmill.schemas import IMPACT_COLUMNS

CVSS_KEYS = ["cvssV4_0", "cvssV3_1", "cvssV3_0", "cvssV2_0"]
LEVELS = {"N": "NONE", "L": "LOW", "H": "HIGH"}
CVSS_METRIC_CODES = {
    "attack_vector": (
        "AV",
        {"N": "NETWORK", "A": "ADJACENT_NETWORK", "L": "LOCAL", "P": "PHYSICAL"},
    ),
    "attack_complexity": ("AC", {"L": "LOW", "H": "HIGH"}),
    "privileges_required": ("PR", LEVELS),
    "user_interaction": ("UI", {"N": "NONE", "R": "REQUIRED"}),
    "scope": ("S", {"U": "UNCHANGED", "C": "CHANGED"}),
    "attack_requirements": ("AT", {"N": "NONE", "P": "PRESENT"}),
}
# Decisions per exploitation status for zero, one and two risk factors (automatable, total technical impact).
SSVC_DECISIONS = {
    "none": "Track Track Attend",
    "poc": "Track Attend Attend",
    "active": "Attend Act Act",
}
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get(value, path, expected_type, default=None):
    """Return the value at a slash-separated path if it has the expected type, otherwise the default."""
    for name in path.split("/"):
        value = value.get(name) if isinstance(value, dict) else None
    return value if isinstance(value, expected_type) else default


def is_number(value):
    return type(value) in (int, float)


def decimal(value):
    if is_number(value) or (
        isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value)
    ):
        return float(value)
    return None


def iso_time(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)(?:T(\d\d?):(\d\d?):(\d\d?)(?:\.(\d{1,6}))?)?[Zz]?",
        text or "",
    )
    if not match:
        return None
    *components, fraction = match.groups("0")
    try:
        return datetime(*map(int, components), int(fraction.ljust(6, "0"))).isoformat()
    except ValueError:
        return None


def normalize_name(name):
    key = (name or "").strip(" ").lower()
    return None if key in ("", "n/a") else key


def severity_band(score):
    return sum([score > 0, score >= 4, score >= 7, score >= 9])


def is_advisory_path(path):
    return bool(re.fullmatch(r"\d{4}/[^/]+/CVE-[^/]*\.json", path))


def to_camel_case(column):
    return re.sub("_(.)", lambda match: match[1].upper(), column)


def parse_vector(vector):
    """Return the prefix and metric codes of a CVSS vector, or (None, {}) if it is missing or malformed."""
    prefix, *segments = (vector or "").split("/")
    if not vector or any(segment.count(":") != 1 for segment in segments):
        return None, {}
    return prefix, dict(segment.split(":") for segment in segments)


def decode(vector):
    """Decode a CVSS vector into column values. Impacts are strings for CVSS 3.1 and lists for CVSS 4.0."""
    prefix, codes = parse_vector(vector)
    if prefix is None:
        return {}
    required_prefixes = {"scope": "CVSS:3.1", "attack_requirements": "CVSS:4.0"}
    metrics = {
        name: labels.get(codes.get(key), "")
        for name, (key, labels) in CVSS_METRIC_CODES.items()
        if required_prefixes.get(name, prefix) == prefix
    }
    for name in IMPACT_COLUMNS:
        letter = name[0].upper()
        if prefix == "CVSS:3.1":
            metrics[name] = LEVELS.get(codes.get(letter), "")
        if prefix == "CVSS:4.0":
            metrics[name] = [
                LEVELS[codes[system + letter]]
                for system in "VS"
                if codes.get(system + letter) in LEVELS
            ]
    return metrics


def wrap_impacts_in_lists(row):
    return row | {
        name: [row[name]] for name in IMPACT_COLUMNS if isinstance(row.get(name), str)
    }


class Document:
    def __init__(self, body, path=None, status=200):
        self.path = path
        self.status = status
        self.root = parse_json_object(body)
        self.id = get(self.root, "cveMetadata/cveId", str)
        self.cveid = "none" if self.id is None else self.id
        self.state = get(self.root, "cveMetadata/state", str)
        self.assigner = get(self.root, "cveMetadata/assignerShortName", str, "")
        self.dates = [
            get(self.root, f"cveMetadata/{name}", str)
            for name in ("datePublished", "dateUpdated")
        ]
        self.cna = get(self.root, "containers/cna", dict)
        self.adp = get(self.root, "containers/adp", list, [])
        self.enrichment = next(
            (c for c in reversed(self.adp) if get(c, "title", str) == "ADP Enrichment"),
            None,
        )
        self.parties = [("adp", self.enrichment), ("cna", self.cna)]

    @staticmethod
    def assessments(container):
        """Return (metric number, CVSS key, CVSS object) for each assessment in a container."""
        metrics = enumerate(get(container, "metrics", list, []), start=1)
        return [
            (idx, key, metric[key])
            for idx, metric in metrics
            for key in CVSS_KEYS
            if get(metric, key, dict) is not None
        ]

    def all_assessments(self):
        return [
            (idx, *assessment)
            for idx, container in enumerate([self.cna, *self.adp])
            for assessment in self.assessments(container)
        ]

    def applied(self):
        for source, container in self.parties:
            assessments = self.assessments(container)
            for idx, key, cvss in assessments:
                candidate_keys = [
                    other_key
                    for other_idx, other_key, _ in assessments
                    if source == "cna" or other_idx <= idx
                ]
                if key == min(candidate_keys, key=CVSS_KEYS.index):
                    yield source, key, cvss

    def notes(self, metric_type):
        metrics = get(self.enrichment, "metrics", list, [])
        return [
            get(metric, "other/content", dict)
            for metric in metrics
            if get(metric, "other/type", str) == metric_type
        ]

    def triage_times(self):
        return [get(content, "timestamp", str) for content in self.notes("ssvc")]

    def options(self):
        return [
            o
            for content in self.notes("ssvc")
            for o in get(content, "options", list, [])
            if isinstance(o, dict)
        ]

    def reason(self):
        containers = get(self.root, "containers", dict, {})
        array_fields = [
            containers.get("adp"),
            *(
                (self.cna or {}).get(name, [])
                for name in ("affected", "metrics", "problemTypes")
            ),
        ]
        numeric_fields = [
            cvss[name]
            for _, _, cvss in self.applied()
            for name in ("version", "baseScore")
            if name in cvss
        ]
        checks = {
            "fetch_failed": self.status != 200,
            "unreadable": not self.root,
            "not_published": self.state != "PUBLISHED",
            "bad_published": self.dates[0] and not iso_time(self.dates[0]),
            "bad_updated": self.dates[1] and not iso_time(self.dates[1]),
            "no_adp": "adp" not in containers,
            "bad_ssvc_time": not all(map(iso_time, self.triage_times())),
            "no_cna": "cna" not in containers,
            "bad_shape": self.cna is None
            or not all(isinstance(value, list) for value in array_fields),
            "bad_number": None in map(decimal, numeric_fields),
        }
        return next((name for name, failed in checks.items() if failed), "ok")

    def identity(self):
        return {
            "cve_id": self.id or "",
            "published_date": iso_time(self.dates[0]),
            "updated_date": iso_time(self.dates[1]),
        }

    def score(self):
        applied = list(self.applied())
        cvss_objects = [cvss for _, _, cvss in reversed(applied)]
        return {
            "cvss_version": (
                decimal(cvss_objects[0].get("version", 1.1)) if cvss_objects else None
            ),
            "base_score": next(
                (
                    decimal(cvss["baseScore"])
                    for cvss in cvss_objects
                    if "baseScore" in cvss
                ),
                None,
            ),
            "base_severity": next(
                (
                    cvss["baseSeverity"]
                    for cvss in cvss_objects
                    if get(cvss, "baseSeverity", str) is not None
                ),
                "",
            ),
            "score_source": applied[-1][0] if applied else None,
            "n_applied": len(applied),
        }

    def words(self):
        metrics = dict.fromkeys(CVSS_METRIC_CODES, "") | {
            "scope": "N/A",
            "attack_requirements": "N/A",
        }
        metrics |= {name: [] for name in IMPACT_COLUMNS}
        for _, key, cvss in self.applied():
            explicit_values = {
                name: get(cvss, to_camel_case(name), str) for name in metrics
            }
            if key == "cvssV4_0":
                impact_pairs = {
                    name: [
                        get(cvss, to_camel_case(f"{system}_{name}"), str)
                        for system in ("vuln", "sub")
                    ]
                    for name in IMPACT_COLUMNS
                }
                explicit_values |= {
                    name: None if None in pair else pair
                    for name, pair in impact_pairs.items()
                } | {"scope": None}
            else:
                del explicit_values["attack_requirements"]
            metrics |= {
                name: value
                for name, value in explicit_values.items()
                if value is not None
            }
            if not all(metrics[name] for name in explicit_values):
                metrics |= decode(get(cvss, "vectorString", str))
        return metrics

    def ssvc(self, honour_automatable=True):
        decision_points = {
            name: value
            for option in self.options()
            for name, value in option.items()
            if isinstance(value, str)
        }
        automatable = (
            honour_automatable
            and decision_points.get("Automatable", "").lower() == "yes"
        )
        n_risk_factors = automatable + (
            decision_points.get("Technical Impact", "").lower() == "total"
        )
        decision = SSVC_DECISIONS.get(
            decision_points.get("Exploitation", "").lower(), "Unknown " * 3
        ).split()[n_risk_factors]
        return {
            "ssvc_timestamp": iso_time([None, *self.triage_times()][-1]),
            "ssvc_exploitation": decision_points.get("Exploitation"),
            "ssvc_automatable": (
                automatable if "Automatable" in decision_points else None
            ),
            "ssvc_technical_impact": decision_points.get("Technical Impact", ""),
            "ssvc_decision": decision if self.options() else "",
        }

    def kev(self):
        date_added = iso_time(get([None, *self.notes("kev")][-1], "dateAdded", str))
        return {
            "cisa_kev": bool(self.notes("kev")),
            "cisa_kev_date": date_added and date_added[:10],
        }

    def products(self):
        items = [
            item
            for _, container in self.parties
            for item in get(container, "affected", list, [])
        ]
        entries = [entry for item in items for entry in get(item, "versions", list, [])]
        vendors = [get(item, "vendor", str, "") for item in items]
        return {
            "impacted_vendor": ["", *vendors][-1],
            "all_vendors": vendors,
            "impacted_products": [get(item, "product", str, "") for item in items],
            "vulnerable_versions": [
                get(e, "version", str, "")
                for e in entries
                if get(e, "status", str) == "affected"
            ],
        }

    def weakness(self):
        candidates = [(None, None)]
        for source, container in self.parties:
            for problem in get(container, "problemTypes", list, []):
                entries = get(problem, "descriptions", list, [])
                candidates += [
                    (source, entry)
                    for entry in entries
                    if get(entry, "type", str) == "CWE"
                ][:1]
        source, entry = candidates[-1]
        return {
            "cwe_number": get(entry, "cweId", str, ""),
            "cwe_description": get(entry, "description", str, ""),
            "cwe_source": source,
        }

    def record(self):
        fields = self.identity() | self.kev() | self.score() | self.words()
        fields |= self.products() | self.weakness() | self.ssvc()
        return {
            name: fields[name]
            for name in fields
            if name not in ("score_source", "n_applied", "all_vendors", "cwe_source")
        }

    def statements(self):
        for source, container in self.parties:
            for item_no, item in enumerate(
                get(container, "affected", list, []), start=1
            ):
                for version_no, entry in list(
                    enumerate(get(item, "versions", list, []), start=1)
                ) or [(0, None)]:
                    upper_bounds = [
                        (get(entry, "lessThan", str), False),
                        (get(entry, "lessThanOrEqual", str), True),
                    ]
                    range_end, is_inclusive = next(
                        (bound for bound in upper_bounds if bound[0] is not None),
                        (None, None),
                    )
                    yield (
                        {
                            "file_path": self.path,
                            "container": source,
                            "item_no": item_no,
                            "version_no": version_no,
                        }
                        | {name: get(item, name, str) for name in ("vendor", "product")}
                        | {
                            name: get(entry, name, str)
                            for name in ("version", "status")
                        }
                        | {"range_end": range_end, "end_included": is_inclusive}
                    )


def parse_documents(files):
    return [
        Document(row["body"], row["file_path"], row["http_status"]) for row in files
    ]


def get_published_documents(data):
    return [
        document
        for document in parse_documents(data["advisory_files"])
        if document.state == "PUBLISHED"
    ]


def parse_advisories(files):
    return [
        document
        for document in parse_documents(files)
        if is_advisory_path(document.path)
    ]


def get_valid_advisories(files):
    return [
        document for document in parse_advisories(files) if document.reason() == "ok"
    ]
