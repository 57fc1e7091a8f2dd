"""Small, deliberately corrupted input tables. All advisories, vendors and paths are synthetic test data."""

import hashlib
import json
import random
from datetime import timedelta

from flawmill.schemas import IMPACT_COLUMNS, RECORD_SCHEMA
from tests.support import utc

WATCHED_ID = "CVE-2024-10000001"
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi" now',
        '" ',
        '"',
        "back\\slash\\",
        "\\u0022 ",
        "#hash",
        "'single'",
    ),
    *(
        "two\nlines",
        "dos\r\nline",
        "lone\rreturn",
        "tab\t",
        "Ünï©ode 漢字 🙂",
        "\u2028",
        "${env:HOME}",
    ),
    *(
        "null",
        "true",
        "7",
        "7.5",
        "-1",
        "[1]",
        "{}",
        '{"a":1}',
        "N/A",
        "n/a",
        '"vendor": 7',
    ),
]
INVALID_VALUES = [
    None,
    True,
    False,
    0,
    7,
    2.0,
    7.5,
    [],
    ["x"],
    [None],
    [[1]],
    {},
    {"x": 1},
    "",
    "text",
    "7.5",
]
VALID_TIMESTAMPS = [
    "2024-05-15T10:20:30.123Z",
    "2024-05-15T10:20:30Z",
    "2023-01-02T03:04:05.000Z",
    "2025-09-09T09:09:09.5z",
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-05-15",
        "2024-05-01",
        "2024-05-10",
        "2024-5-7T1:2:3",
        "2024-05-15Z",
        "2024-05-15T10:20:35",
        "0001-01-01Z",
    ),
    *(
        "2024-02-30",
        "2024-05-15T24:00:00",
        "2024-05-15T10:20:60",
        "2024-05-15T10:20:30.1234567",
        "0000-01-01",
    ),
    *(
        "2024-05-15 10:20:30",
        "2024-05-15T10:20:30+02:00",
        "2024-05-15T10:20:30.",
        "2024-05-15\n",
        "2024-05-15ZZ",
    ),
    *(
        "2025-09-01T00:00:00",
        "2025-10-01T00:00:00",
        "2025-09-30T23:59:59.999999",
        "1582-10-10T00:00:00",
        "2024",
        "",
    ),
]
VENDORS = [
    *("Acme", " ACME ", "Acme Inc."),
    *("Globex Systems", "Globex System", "Globez System", "globex-systems", "n/a", "-"),
]
PRODUCTS = [f"Tool {i}" for i in range(14)] + ["TOOL 1 ", "n/a", ""]
VERSIONS = [
    "0",
    "1",
    "1.0",
    "1.2",
    "1.9",
    "1.10",
    "01.2.0",
    "2.0.1",
    "3.0.0.1",
    "1234567890",
    "v2",
    "< 2.0",
    "*",
]
LEVELS = ["NONE", "LOW", "HIGH", ""]
CVSS_METRIC_VALUES = {
    "attackVector": ["NETWORK", "LOCAL", "ADJACENT", ""],
    "attackComplexity": ["LOW", "HIGH"],
    "privilegesRequired": LEVELS,
    "userInteraction": ["NONE", "REQUIRED", "PASSIVE"],
    "scope": ["CHANGED", "UNCHANGED", ""],
    "attackRequirements": ["NONE", "PRESENT", ""],
    "baseSeverity": ["LOW", "HIGH", ""],
} | {
    name: LEVELS
    for aspect in ("Confidentiality", "Integrity", "Availability")
    for name in (f"{aspect.lower()}Impact", f"vuln{aspect}Impact", f"sub{aspect}Impact")
}
V3_CODES = {
    "AV": "NALP",
    "AC": "LH",
    "PR": "NLH",
    "UI": "NR",
    "S": "UC",
    "C": "NLH",
    "I": "NLH",
    "A": "NLH",
}
V4_CODES = {
    "AV": "NALP",
    "AC": "LH",
    "AT": "NP",
    "PR": "NLH",
    "UI": "NPA",
} | dict.fromkeys(("VC", "VI", "VA", "SC", "SI", "SA"), "NLH")


class AdvisoryGenerator(random.Random):
    """Generate random advisories and inject random corruption into them."""

    def chance(self, probability):
        return self.random() < probability

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def mostly(self, common_values, rare_values, probability=0.15):
        return self.choice(rare_values if self.chance(probability) else common_values)

    def cve_id(self):
        return (
            WATCHED_ID
            if self.chance(0.3)
            else f"CVE-{self.choice([2021, 2023, 2025])}-{1000 + self.randrange(40)}"
        )

    def instant(self):
        offset = timedelta(
            days=self.choice([0, 1, 2, 7, 8, 45, 200, 365, 366]),
            hours=self.randrange(4),
        )
        return (
            utc("2024-06-30T22:00")
            + offset
            + timedelta(microseconds=self.choice([0, 0, 0, 1]))
        )

    def vector(self, version):
        codes = V4_CODES if version == "4.0" else V3_CODES
        segments = [
            f"CVSS:{version}",
            *(f"{key}:{self.choice(choices)}" for key, choices in codes.items()),
        ]
        if self.chance(0.2):
            segments.pop(self.randrange(len(segments)))
        if self.chance(0.25):
            segments.append(
                self.choice(
                    [
                        "AV:P",
                        "AV:x",
                        "av:N",
                        "",
                        "E:P",
                        "C:H:L",
                        "S",
                        "VC:",
                        ":",
                        "UI:A",
                        "I:\n",
                    ]
                )
            )
        return "/".join(segments)

    def metric(self):
        metric = {}
        for version in self.sample(
            ["4.0", "3.1", "3.1", "3.0", "2.0"], self.choice([0, 1, 1, 1, 2])
        ):
            fill_rate = self.choice([0, 0.5, 1])
            metric[f"cvssV{version.replace('.', '_')}"] = {
                "version": self.mostly([version], ["v3", 3.1], 0.03),
                "baseScore": self.mostly(
                    [0, 3.9, 4, 5.3, 7.5, 9, 9.8],
                    ["7.5", "+1", " 7", "7,5", "1e1", 11, -1],
                    0.1,
                ),
                "vectorString": self.vector(self.mostly([version], ["3.1", "4.0"])),
            } | {
                name: self.choice(choices)
                for name, choices in CVSS_METRIC_VALUES.items()
                if self.chance(fill_rate)
            }
        if not metric or self.chance(0.4):
            options = [
                {
                    "Exploitation": self.mostly(
                        ["none", "poc", "active"], ["ACTIVE", "rumoured", " poc", ""]
                    )
                },
                {"Automatable": self.choice(["yes", "no", "YES"])},
                {"Technical Impact": self.choice(["partial", "total", "Total"])},
            ]
            content = {
                "timestamp": self.mostly(VALID_TIMESTAMPS, EDGE_CASE_TIMESTAMPS, 0.08),
                "dateAdded": self.mostly(["2024-06-01"], EDGE_CASE_TIMESTAMPS, 0.5),
                "options": (
                    self.sample(options, self.randint(0, 3))
                    if self.chance(0.3)
                    else options
                ),
            }
            metric["other"] = {
                "type": self.choice(["ssvc", "ssvc", "ssvc", "kev", "KEV"]),
                "content": content,
            }
        return metric

    def item(self):
        def generate_version_entry():
            bound_keys = self.sample(
                ["lessThan", "lessThanOrEqual"], self.choice([0, 0, 1, 1, 2])
            )
            status = self.mostly(["affected"], ["unaffected", "Affected"])
            return {"version": self.choice(VERSIONS), "status": status} | {
                key: self.choice(VERSIONS) for key in bound_keys
            }

        names = {
            "vendor": self.mostly(VENDORS[:3], EDGE_CASE_TEXTS),
            "product": self.mostly(PRODUCTS[:2], EDGE_CASE_TEXTS, 0.3),
        }
        return names | {"versions": self.some(generate_version_entry, 4)}

    def container(self):
        def generate_weakness():
            problem_type = self.mostly(["CWE"], ["cwe", "text"], 0.3)
            cwe_id = f"CWE-{self.randrange(1, 5)}"
            return {
                "type": problem_type,
                "cweId": cwe_id,
                "description": self.choice(EDGE_CASE_TEXTS),
            }

        return {
            "title": self.mostly(
                ["ADP Enrichment"], ["Other", "adp enrichment", " ADP Enrichment"], 0.25
            ),
            "descriptions": [
                {
                    "lang": "en",
                    "value": self.mostly(["A made-up flaw"], EDGE_CASE_TEXTS),
                }
            ],
            "metrics": self.some(self.metric, 3),
            "affected": self.some(self.item, 3),
            "problemTypes": self.some(
                lambda: {"descriptions": self.some(generate_weakness, 2)}, 2
            ),
            "replacedBy": self.some(self.cve_id, 3),
        }

    def body(self, cve_id):
        document = {
            "dataVersion": self.choice(["5.0", "5.1"]),
            "cveMetadata": {
                "cveId": cve_id,
                "assignerShortName": self.choice(["one", "two"]),
                "state": self.mostly(
                    ["PUBLISHED"],
                    ["REJECTED", "REJECTED", "REJECTED", "published"],
                    0.25,
                ),
                "datePublished": self.mostly(
                    VALID_TIMESTAMPS, EDGE_CASE_TIMESTAMPS, 0.2
                ),
                "dateUpdated": self.mostly(VALID_TIMESTAMPS, EDGE_CASE_TIMESTAMPS, 0.1),
            },
            "containers": {
                "cna": self.container(),
                "adp": self.some(self.container, 3),
            },
        }
        return None if self.chance(0.02) else self.spoilt_text(document)

    def damaged(self, value, rate):
        if self.chance(rate):
            return self.choice(INVALID_VALUES)
        if isinstance(value, dict):
            return {
                key: self.damaged(child, rate)
                for key, child in value.items()
                if not self.chance(rate)
            }
        return (
            [self.damaged(child, rate) for child in value]
            if isinstance(value, list)
            else value
        )

    def spelt(self, value, rate):
        """Serialise to JSON with irregular whitespace, redundant escapes, and duplicate keys before the real ones."""
        if isinstance(value, dict):
            duplicates = [
                (key, self.choice(INVALID_VALUES)) for key in value if self.chance(rate)
            ]
            separator = self.mostly([":", ": "], [" :\n\t"], rate)
            members = (
                self.spelt(key, rate) + separator + self.spelt(child, rate)
                for key, child in [*duplicates, *value.items()]
            )
            return "{" + ",".join(members) + "}"
        if isinstance(value, list):
            return "[" + ", ".join(self.spelt(child, rate) for child in value) + "]"
        if isinstance(value, str) and value.isascii() and self.chance(rate):
            return (
                '"' + "".join(f"\\u{ord(character):04x}" for character in value) + '"'
            )
        return json.dumps(value, ensure_ascii=self.chance(0.5))

    def spoilt_text(self, value):
        text = self.spelt(
            self.damaged(value, self.choice([0, 0, 0.01, 0.05])),
            self.choice([0, 0, 0.1]),
        )
        corrupted_texts = [
            *(
                text[:-1],
                text[:40],
                text + "}",
                text + text,
                f"{text},{text}",
                text + ',"x":1',
                text + "]",
            ),
            *(
                f"[{text}]",
                text.replace('"', "'"),
                text.replace(",", ",,", 3),
                f" {text}\t",
            ),
            *("", " ", "{}", " { } ", "null", "7"),
        ]
        return self.mostly([text], corrupted_texts, 0.1)

    def record(self, cve_id):
        record = {
            name: self.mostly(["WORD"], EDGE_CASE_TEXTS) for name in RECORD_SCHEMA
        }
        for name in ("published_date", "updated_date", "ssvc_timestamp"):
            record[name] = self.mostly(
                [self.instant().replace(tzinfo=None).isoformat()],
                VALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS,
                0.3,
            )
        for name in ("cisa_kev", "ssvc_automatable"):
            record[name] = self.mostly(
                [True, False], ["TRUE", "false", " true", "yes", 1, ""]
            )
        for name in ("cvss_version", "base_score"):
            record[name] = self.mostly(
                [4.0, 7.5, 3],
                ["7.5", "-2", "7.5f", " 7.5", "NaN", "1e1", ".5", 12.5, 1e-7],
            )
        for name in (
            *IMPACT_COLUMNS,
            "impacted_vendor",
            "impacted_products",
            "vulnerable_versions",
        ):
            record[name] = self.mostly(
                [self.some(lambda: self.mostly(EDGE_CASE_TEXTS, INVALID_VALUES), 3)],
                LEVELS,
                0.4,
            )
        extra_fields = {self.choice(EDGE_CASE_TEXTS): 1} if self.chance(0.1) else {}
        return (
            record
            | extra_fields
            | {
                "cve_id": cve_id,
                "cisa_kev_date": self.mostly(
                    [None, "2024-06-01"], EDGE_CASE_TIMESTAMPS
                ),
            }
        )

    def typed_row(self):
        def maybe_null(value):
            return None if self.chance(0.1) else value

        enum_columns = [
            "attack_complexity",
            "privileges_required",
            "user_interaction",
            "scope",
            "base_severity",
            *IMPACT_COLUMNS,
        ]
        nullable_fields = {
            name: self.mostly(["LOW", "NONE"], [" low", "", "N/A"])
            for name in enum_columns
        } | {
            "published_date": self.instant(),
            "updated_date": self.choice([utc("2025-01-01"), self.instant()]),
            "cisa_kev_date": self.instant().date(),
            "cvss_version": 3.1,
            "base_score": self.choice([-1.0, 0.0, 3.9, 4.0, 7.0, 7.5, 9.0, 10.0, 75.0]),
            "attack_vector": self.choice(
                ["NETWORK", "adjacent ", "ADJACENT_NETWORK", "all", ""]
            ),
            "ssvc_timestamp": self.instant(),
            "ssvc_exploitation": self.choice(["none", "PoC", "active", " active", ""]),
            "ssvc_automatable": self.chance(0.5),
            "ssvc_technical_impact": self.choice(["partial", "Total"]),
            "ssvc_decision": self.choice(["Track", "Attend", "Act", "act", ""]),
            "impacted_vendor": self.mostly(VENDORS, EDGE_CASE_TEXTS),
            "impacted_products": self.some(
                lambda: maybe_null(
                    self.mostly(PRODUCTS, [f"Rare {self.randrange(90)}"], 0.3)
                ),
                4,
            ),
            "vulnerable_versions": self.some(
                lambda: maybe_null(self.mostly(VERSIONS, EDGE_CASE_TEXTS)), 3
            ),
            "cwe_number": self.choice(["CWE-1", "CWE-2", "CWE-3", ""]),
            "cwe_description": self.choice(EDGE_CASE_TEXTS),
        }
        cve_id = self.mostly(
            [f"CVE-2022-{self.randrange(9999)}", self.cve_id()],
            ["none", "odd", "CVE-0999-1"],
            0.05,
        )
        return {"cve_id": cve_id, "cisa_kev": self.chance(0.3)} | {
            name: maybe_null(value) for name, value in nullable_fields.items()
        }


def generate_messy_tables(seed):
    generator = AdvisoryGenerator(seed)
    files = _generate_files(generator)
    return {
        "advisory_files": files,
        "advisory_revisions": _generate_revisions(
            generator, [row["file_path"] for row in files]
        ),
        "lake_lines": _generate_lake_lines(generator),
        "bronze_records": _generate_bronze_records(generator),
        "year_records": _generate_typed_records(generator),
        **_generate_listing(generator, files),
        "installed_software": _generate_inventory(generator),
    }


def _generate_inventory(generator):
    return [
        {
            "install_id": install_id,
            "host_id": generator.randrange(90),
            "vendor": generator.choice(
                [
                    "Acme",
                    "acme_",
                    "Acme",
                    "ACME_Inc.",
                    "Acm",
                    "Amce",
                    "A.c-me",
                    "n/a",
                    None,
                ]
            ),
            "product": generator.choice(
                [
                    "Tool 0",
                    "tool_1",
                    " TOOL 1",
                    "Tool 11",
                    "Tol",
                    "Too 0",
                    "In-house",
                    "",
                    None,
                ]
            ),
            "version": generator.choice(
                [*VERSIONS, " v1.9 ", "1.5", "0.9", "V1", "1.2-rc1", "", None]
            ),
        }
        for install_id in range(500)
    ]


def _generate_files(generator):
    files = {}
    for i in range(700):
        cve_id = generator.cve_id() if i % 3 else f"CVE-2025-{2000 + i}"
        year, name = cve_id[4:8], f"{cve_id}.json"
        standard_paths = [
            f"{year}/{int(cve_id[9:]) // 1000}xxx/{name}",
            f"{year}/{i % 90}xxx/{name}",
        ]
        irregular_paths = [
            f"2019/1xxx/{name}",
            f"{year}/1xxx/CVE-{i}.json",
            f"{year}/{name}",
            f"drafts/1xxx/{name}",
        ]
        path = generator.mostly(
            standard_paths,
            [
                *irregular_paths,
                f"assets/1xxx/{name}",
                f"{year}/1xxx/old/{name}",
                f"{year}/1xxx/{name}.bak",
            ],
        )
        status = generator.mostly([200], [None, 404], 0.05)
        files[path] = {
            "file_path": path,
            "http_status": status,
            "fetched_at": generator.instant(),
            "body": generator.body(cve_id),
        }
    return list(files.values())


def _generate_listing(generator, files):
    entries = {}

    def add_entry(path, entry_type, **metadata):
        parent, _, name = path.rpartition("/")
        entries.setdefault(
            path,
            {
                "entry_path": path,
                "parent_path": parent,
                "entry_name": name,
                "entry_type": entry_type,
            }
            | metadata,
        )
        if "/" in parent:
            add_entry(parent, generator.mostly(["dir"], ["symlink"], 0.03))

    for row in [
        *files[20:],
        {"file_path": "2023/1xxx/CVE-2023-1999.json", "body": "new"},
    ]:
        digest = generator.mostly(
            [hashlib.sha1((row["body"] or "").encode()).hexdigest()], [None, "0" * 40]
        )
        entry_type = generator.mostly(["file"], ["symlink", "dir"], 0.05)
        add_entry(
            row["file_path"],
            entry_type,
            size_bytes=generator.choice([None, 10, 200]),
            content_sha=digest,
        )
    add_entry("2023/empty", "dir")
    root_types = dict.fromkeys(
        ("2013", "2021", "2023", "2024", "2025", "drafts", "assets", ".github"), "dir"
    )
    root_types["2019"] = "file"
    root_entries = [
        {"entry_name": name, "entry_type": entry_type}
        for name, entry_type in root_types.items()
    ]
    return {"root_entries": root_entries, "tree_entries": list(entries.values())}


def _generate_revisions(generator, paths):
    rows = []
    for revision_id in range(600):
        cve_id = generator.cve_id()
        committed_at = generator.instant()
        change_type = generator.mostly(
            ["modified", "modified", "added"], ["deleted"], 0.1
        )
        row = {
            "revision_id": revision_id,
            "cve_id": cve_id,
            "file_path": generator.mostly(paths[:200], [f"2025/new/{cve_id}.json"]),
            "change_type": change_type,
            "committed_at": committed_at,
            "received_at": committed_at
            + timedelta(hours=generator.choice([-1, 0, 1, 24, 24.5, 400])),
            "body": (
                None
                if change_type == "deleted" and generator.chance(0.7)
                else generator.body(cve_id)
            ),
        }
        rows += [row] * generator.mostly([1], [2, 3])
    return generator.sample(rows, len(rows))


def _generate_lake_lines(generator):
    rows = []
    for line_no in range(1, 500):
        year = generator.choice([2020, 2021, 2023, 2024])
        cve_id = generator.mostly([generator.cve_id()], ["none", '"', "7"], 0.05)
        record = generator.damaged(generator.record(cve_id), 0.05)
        payload = {
            "cveId": cve_id,
            "year": generator.choice([year, None, 1999]),
            "filename_string": "a",
            "extracted_cve_record": record,
        }
        text = json.dumps(payload)
        if year in (2021, 2024):
            overrides = [
                {"year": value} for value in ("2021", 2021.0, 2**63, 2**63 - 1, True)
            ]
            overrides += [{"cveid": None}, {" year": 1}]
            text = generator.spoilt_text(
                payload | generator.mostly([{}], overrides)
            ).replace("\n", " ")
        name = generator.mostly(
            ["a.ndjson", "b.ndjson"], ["a.ndjson.tmp", "backup/a.ndjson"], 0.05
        )
        rows.append(
            {
                "file_path": f"NDjson_files/{year}/{name}",
                "line_no": line_no,
                "line_text": generator.mostly([text], ["", "\t "], 0.03),
            }
        )
    return rows


def _generate_bronze_records(generator):
    rows = []
    for i in range(400):
        cve_id = generator.mostly(
            [generator.cve_id(), f"CVE-2022-{i}"], ["none", ""], 0.05
        )
        text = generator.spoilt_text(generator.record(cve_id))
        row = {
            "cveid": cve_id,
            "year": generator.choice([None, 2021, 2022, 2024]),
            "filename_string": "a",
            "extracted_cve_record": text,
        }
        rows += [row] * generator.mostly([1], [2])
    return rows


def _generate_typed_records(generator):
    rows = [generator.typed_row() for _ in range(500)]
    rows += [
        row
        | {"impacted_products": generator.choice([None, [], [None], ["Tool 1", None]])}
        for row in rows[:60]
    ]
    suites = [
        [f"Suite {i}" for i in range(start, stop)]
        for start, stop in ((0, 150), (5, 160), (140, 155), (140, 155))
    ]
    chain_edges = [[f"Link {i:03d}", f"Link {i + 1:03d}"] for i in range(40)]
    product_lists = enumerate([*suites, *chain_edges])
    linked_rows = [
        generator.typed_row()
        | {"cve_id": f"CVE-2020-{n}", "impacted_products": products}
        for n, products in product_lists
    ]
    return rows + rows[:20] + linked_rows
