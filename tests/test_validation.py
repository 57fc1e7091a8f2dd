"""Tests for audits with no brute-force reference implementation, using synthetic documents with known errors."""

import json
import re
from functools import reduce
from operator import getitem

from pyspark.sql.functions import col, isnull

from flawmill.analytics import releases
from flawmill.plans import document_audits
from tests.brute_force.documents import parse_advisories, get_published_documents
from tests.support import DataSet, assert_same_rows, select_fields

ORGANISATION_ID = "00000000-0000-4000-8000-000000000000"
VECTOR = "CVSS:4.0/AV:N/AC:L/AT:N/PR:N/UI:N/VC:H/VI:H/VA:H/SC:N/SI:N/SA:N"
ASSESSMENT_PATH = "containers.cna.metrics[0].cvssV4_0"
VERSION_ENTRY_PATH = "containers.cna.affected[0].versions[1]"
CNA_PATH = "containers.cna"
ITEM = f"{CNA_PATH}.affected[0]"
LINKS = f"{CNA_PATH}.references"
NODES = f"{CNA_PATH}.cpeApplicability"
TAXA = f"{CNA_PATH}.taxonomyMappings"
CREDITS_PATH = f"{CNA_PATH}.credits"
VALID_CPES = ["cpe:/a:acme:tool:1.0", r"cpe:2.3:a:acme:tool\+\+:1.*:-:*:en-US:*:*:*:*"]
VALID_URIS = [
    "https://guest@[2001:db8::1]:8443/a%20b?c=/d?#e",
    "mailto:security@acme.example",
    "file:///notes",
]
REMOVED = object()


def make_valid_document():
    versions = [
        {"version": "1.0", "status": "affected"},
        {
            "version": "2.0",
            "lessThan": "2.5",
            "versionType": "semver",
            "status": "affected",
        },
    ]
    assessment = {
        "version": "4.0",
        "vectorString": VECTOR,
        "baseScore": 9.3,
        "baseSeverity": "CRITICAL",
    }
    assessment |= {
        "exploitMaturity": "NOT_DEFINED",
        "modifiedSubIntegrityImpact": "SAFETY",
        "Automatable": "YES",
    }
    cna = {
        "providerMetadata": {"orgId": ORGANISATION_ID},
        "descriptions": [{"lang": "en", "value": "A made-up flaw"}],
        "affected": [{"vendor": "Acme", "product": "Tool", "versions": versions}],
        "references": [{"url": "https://acme.example/notes"}],
        "metrics": [{"cvssV4_0": assessment}],
        "x_generator": {"anything": [None]},
    }
    metadata = {
        "cveId": "CVE-2024-1000",
        "assignerOrgId": ORGANISATION_ID,
        "state": "PUBLISHED",
    }
    return {
        "dataType": "CVE_RECORD",
        "dataVersion": "5.1",
        "cveMetadata": metadata,
        "containers": {"cna": cna},
    }


def make_modified_document(json_path, value):
    document = make_valid_document()
    *parent_keys, key = (
        int(segment) if segment.isdigit() else segment
        for segment in re.findall(r"\w+", json_path)
    )
    parent = reduce(getitem, parent_keys, document)
    parent[key] = value
    if value is REMOVED:
        del parent[key]
    return document


def write_dataset(folder, documents):
    files = [
        {
            "file_path": f"2024/1xxx/CVE-{i}.json",
            "http_status": 200,
            "body": json.dumps(document),
        }
        for i, document in enumerate(documents)
    ]
    return DataSet.write(folder, advisory_files=files)


def test_each_invalid_document_reports_only_the_expected_violation(spark, tmp_path):
    cases = [
        ("cveMetadata.cveId", "CVE-24-1", "cveMetadata.cveId", "wrong_form"),
        ("cveMetadata.assignerOrgId", REMOVED, "cveMetadata", "missing_member"),
        (
            "cveMetadata.datePublished",
            "2024-02-30T00:00:00Z",
            "cveMetadata.datePublished",
            "impossible_date",
        ),
        ("containers.cna.affected", None, "containers.cna.affected", "wrong_kind"),
        ("containers.cna.references", [], "containers.cna.references", "out_of_bounds"),
        ("containers.cna.gossip", "much", "containers.cna", "unknown_member"),
        (
            f"{ASSESSMENT_PATH}.baseScore",
            93,
            f"{ASSESSMENT_PATH}.baseScore",
            "out_of_bounds",
        ),
        (
            f"{ASSESSMENT_PATH}.baseScore",
            "9.3",
            f"{ASSESSMENT_PATH}.baseScore",
            "wrong_kind",
        ),
        (
            f"{VERSION_ENTRY_PATH}.status",
            "Affected",
            f"{VERSION_ENTRY_PATH}.status",
            "not_a_choice",
        ),
        (
            f"{VERSION_ENTRY_PATH}.lessThanOrEqual",
            "2.4",
            VERSION_ENTRY_PATH,
            "ambiguous_range",
        ),
        (
            f"{VERSION_ENTRY_PATH}.versionType",
            REMOVED,
            VERSION_ENTRY_PATH,
            "ambiguous_range",
        ),
        (
            LINKS,
            [{"url": "https://acme.example"}] * 2,
            f"{LINKS}[1]",
            "repeated_element",
        ),
        (
            f"{CNA_PATH}.descriptions[0].lang",
            "de",
            f"{CNA_PATH}.descriptions",
            "missing_element",
        ),
        ("cveMetadata.serial", 1.5, "cveMetadata.serial", "not_whole"),
        (
            ITEM,
            {"vendor": "Acme", "packageName": "tool", "defaultStatus": "affected"},
            ITEM,
            "missing_member",
        ),
        (
            NODES,
            [{"nodes": [{"operator": "XOR", "cpeMatch": []}]}],
            f"{NODES}[0].nodes[0].operator",
            "not_a_choice",
        ),
        (
            TAXA,
            [{"taxonomyName": "A", "taxonomyRelations": [7]}],
            f"{TAXA}[0].taxonomyRelations[0]",
            "wrong_kind",
        ),
        (
            f"{CNA_PATH}.tags",
            ["disputed", "patch"],
            f"{CNA_PATH}.tags[1]",
            "wrong_form",
        ),
        (
            f"{LINKS}[0].tags",
            ["patch", "x_own", "fix"],
            f"{LINKS}[0].tags[2]",
            "wrong_form",
        ),
        (
            f"{LINKS}[0].url",
            "https://acme.example/100%",
            f"{LINKS}[0].url",
            "wrong_form",
        ),
        (
            f"{LINKS}[0].url",
            "https://acme.example:port/",
            f"{LINKS}[0].url",
            "wrong_form",
        ),
        (
            f"{LINKS}[0].url",
            "https://acme.example/a[1]",
            f"{LINKS}[0].url",
            "wrong_form",
        ),
        (
            f"{LINKS}[0].url",
            "https://acme.example/#a#b",
            f"{LINKS}[0].url",
            "wrong_form",
        ),
        (
            LINKS,
            [{"url": url} for url in (*VALID_URIS, "https://a@b@acme.example")],
            f"{LINKS}[3].url",
            "wrong_form",
        ),
        (f"{ASSESSMENT_PATH}.scope", "CHANGED", ASSESSMENT_PATH, "unknown_member"),
        (
            f"{ASSESSMENT_PATH}.threatScore",
            11,
            f"{ASSESSMENT_PATH}.threatScore",
            "out_of_bounds",
        ),
        (
            CREDITS_PATH,
            [{"lang": "en", "value": "Someone", "type": "hero"}],
            f"{CREDITS_PATH}[0].type",
            "not_a_choice",
        ),
        (
            f"{ASSESSMENT_PATH}.exploitMaturity",
            "FUNCTIONAL",
            f"{ASSESSMENT_PATH}.exploitMaturity",
            "not_a_choice",
        ),
        (
            f"{ASSESSMENT_PATH}.modifiedAttackVector",
            "REMOTE",
            f"{ASSESSMENT_PATH}.modifiedAttackVector",
            "not_a_choice",
        ),
        (
            f"{ITEM}.cpes",
            [*VALID_CPES, "cpe:2.3:a:acme:tool"],
            f"{ITEM}.cpes[2]",
            "wrong_form",
        ),
        (
            "containers.adp",
            [{"providerMetadata": {"orgId": ORGANISATION_ID}}],
            "containers.adp[0]",
            "out_of_bounds",
        ),
    ]
    rejected = make_modified_document("cveMetadata.state", "REJECTED")
    reasons = [{"lang": "en", "value": "A duplicate"}]
    rejected["containers"]["cna"] = {
        "providerMetadata": {"orgId": ORGANISATION_ID},
        "rejectedReasons": reasons,
    }
    data = write_dataset(
        tmp_path,
        [
            *(make_modified_document(path, value) for path, value, _, _ in cases),
            make_valid_document(),
            rejected,
        ],
    )
    expected = [
        {
            "file_path": f"2024/1xxx/CVE-{i}.json",
            "json_path": violation_path,
            "rule": rule,
        }
        for i, (_, _, violation_path, rule) in enumerate(cases)
    ]
    assert_same_rows(
        document_audits.document_format_validation(spark, data.folder).drop("detail"),
        expected,
    )


def test_non_object_bodies_are_reported_as_unreadable(spark, data):
    unreadable_df = document_audits.document_format_validation(
        spark, data.folder
    ).filter(col("rule") == "unreadable")
    fetched = [
        document
        for document in parse_advisories(data["advisory_files"])
        if document.status == 200
    ]
    assert_same_rows(
        unreadable_df.select("file_path"),
        [{"file_path": d.path} for d in fetched if d.root is None],
    )


def test_cvss4_audit_reports_only_score_vector_mismatches(spark, tmp_path):
    data = write_dataset(
        tmp_path,
        [
            make_modified_document(f"{ASSESSMENT_PATH}.baseScore", score)
            for score in (9.3, 9.8, 9.8, "9.8", None)
        ],
    )
    expected = [
        {
            "vector_string": VECTOR,
            "stated_score": 9.8,
            "computed_score": 9.3,
            "n_objects": 2,
        }
    ]
    assert_same_rows(document_audits.cvss4_score_audit(spark, data.folder), expected)


def test_each_version_entry_has_range_with_sort_keys_for_bounds(spark, data):
    ranges_df = releases.free_text_version_ranges(spark, data.folder)
    key_columns = ("file_path", "container", "item_no", "version_no")
    expected = [
        select_fields(row, *key_columns)
        for document in get_published_documents(data)
        for row in document.statements()
        if row["version_no"]
    ]
    assert_same_rows(ranges_df.select(*key_columns), expected)
    sortable_df = ranges_df.filter(col("range_kind") != "commits")
    for side in ("lower", "upper"):
        assert sortable_df.filter(
            isnull(f"{side}_bound") != isnull(f"{side}_key")
        ).isEmpty()


def test_sample_versions_containing_digits_have_known_range_kind(spark, sample):
    ranges_df = releases.free_text_version_ranges(spark, sample.folder)
    unknown_df = ranges_df.filter(
        (col("range_kind") == "unknown") & col("version").rlike(r"\d")
    )
    assert unknown_df.select("version", "range_end").collect() == []


def test_detects_severity_score_conflict_without_vector(spark, tmp_path):
    data = write_dataset(
        tmp_path,
        [
            make_modified_document(
                ASSESSMENT_PATH,
                {"baseScore": 9.8, "baseSeverity": "LOW", "attackVector": "LOCAL"},
            )
        ],
    )
    conflicts_df = document_audits.cvss_word_conflicts(spark, data.folder)
    assert conflicts_df.select("member", "stated", "implied").collect() == [
        ("baseSeverity", "LOW", "CRITICAL")
    ]


def test_nearest_safe_release_avoids_free_text_and_open_ended_affected_ranges(
    spark, tmp_path
):
    cases = {
        "below": ({"version": "< 1.8.6"}, "1.8.6"),
        "older": ({"version": "1.7.2 and older"}, "2.0.0"),
        "every": ({"version": "*"}, None),
        "open": ({"version": "1.5", "lessThan": "*"}, None),
        "other": ({"version": "1.4"}, "1.7.2"),
    }
    statuses = {"1.3": "affected", "1.7.2": "unaffected", "2": "unaffected"}
    base_versions = [
        {"version": version, "status": status} for version, status in statuses.items()
    ]
    products = [
        {
            "vendor": "Acme",
            "product": name,
            "versions": [*base_versions, entry | {"status": "affected"}],
        }
        for name, (entry, _) in cases.items()
    ]
    upgrades_df = releases.nearest_safe_release(
        spark,
        write_dataset(
            tmp_path, [make_modified_document(f"{CNA_PATH}.affected", products)]
        ).folder,
    )
    actual = dict(
        upgrades_df.filter("release = '1.3.0'")
        .select("product_key", "safe_release")
        .collect()
    )
    assert actual == {name: safe_release for name, (_, safe_release) in cases.items()}
