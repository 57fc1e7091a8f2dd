"""Tests for the audits and reports built from raw documents."""

import math
import re
from collections import Counter
from statistics import fmean

import pytest

from flawmill.analytics import assessors, releases, replacements
from flawmill.plans import document_audits
from flawmill.schemas import IMPACT_COLUMNS
from tests.brute_force import documents as model
from tests.brute_force.documents import (
    CVSS_METRIC_CODES,
    JSON_TYPE_NAMES,
    LEVELS,
    Document,
    parse_advisories,
    get,
    get_published_documents,
)
from tests.brute_force.warehouse import group_rows
from tests.support import assert_same_rows, rows_of


def test_misfiled_documents(spark, data):
    expected = []
    for document in parse_advisories(data["advisory_files"]):
        id_match = re.fullmatch(r"CVE-(\d{4})-(\d{4,18})", document.id or "")
        expected_parts = id_match and [
            id_match[1],
            f"{int(id_match[2]) // 1000}xxx",
            f"{document.id}.json",
        ]
        if get(
            document.root, "cveMetadata", dict
        ) is not None and expected_parts != document.path.split("/"):
            checks = zip(
                ("wrong_year", "wrong_folder", "wrong_name"),
                expected_parts or [],
                document.path.split("/"),
                strict=False,
            )
            reason = next(
                (
                    name
                    for name, expected_part, actual_part in checks
                    if expected_part != actual_part
                ),
                "bad_id",
            )
            expected.append(
                {
                    "file_path": document.path,
                    "cve_id": document.id,
                    "expected_path": expected_parts and "/".join(expected_parts),
                    "fault": reason,
                }
            )
    assert_same_rows(document_audits.misfiled_documents(spark, data.folder), expected)


def test_schema_drift_counts_every_json_path_and_type(spark, data):
    def walk_json(value, path):
        yield path, JSON_TYPE_NAMES[type(value)]
        if isinstance(value, dict):
            for name, child in value.items():
                yield from walk_json(child, f"{path}.{name}")
        if isinstance(value, list):
            for child in value:
                yield from walk_json(child, f"{path}[]")

    occurrences = [
        ((get(document.root, "dataVersion", str, ""), *path_and_type), document.path)
        for document in get_published_documents(data)
        for name, value in document.root.items()
        for path_and_type in walk_json(value, name)
    ]
    expected = [
        {
            "data_version": version,
            "json_path": path,
            "json_kind": json_type,
            "n_documents": len(set(group)),
            "n_values": len(group),
        }
        for (version, path, json_type), group in group_rows(occurrences, 0).items()
    ]
    assert_same_rows(
        document_audits.document_schema_drift(spark, data.folder), expected
    )


def compute_v3_score(vector):
    match = re.fullmatch(
        "(?s)CVSS:3.1/AV:([NALP])/AC:([LH])/PR:([NLH])/UI:([NR])/S:([UC])/C:([NLH])/I:([NLH])/A:([NLH])(?:/.*)?",
        vector,
    )
    if not match:
        return None
    attack_vector, complexity, privileges, interaction, scope, *impacts = match.groups()
    impact_subscore = 1 - math.prod(
        1 - {"N": 0, "L": 0.22, "H": 0.56}[code] for code in impacts
    )
    impact = (
        6.42 * impact_subscore
        if scope == "U"
        else 7.52 * (impact_subscore - 0.029) - 3.25 * (impact_subscore - 0.02) ** 15
    )
    weights = [
        {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2}[attack_vector],
        {"L": 0.77, "H": 0.44}[complexity],
        {"NU": 0.85, "NC": 0.85, "LU": 0.62, "LC": 0.68, "HU": 0.27, "HC": 0.5}[
            privileges + scope
        ],
        {"N": 0.85, "R": 0.62}[interaction],
    ]
    raw_score = min(
        (impact + 8.22 * math.prod(weights)) * (1.08 if scope == "C" else 1), 10
    )
    return math.ceil(round(raw_score * 100_000) / 10_000) / 10 if impact > 0 else 0.0


def test_score_audit_reports_score_and_vector_mismatches(spark, data):
    assessments = [
        cvss
        for document in get_published_documents(data)
        for _, _, key, cvss in document.all_assessments()
        if key == "cvssV3_1"
    ]
    vector_score_counts = Counter(
        (get(cvss, "vectorString", str, ""), float(cvss["baseScore"]))
        for cvss in assessments
        if model.is_number(cvss.get("baseScore"))
    )
    expected = [
        {
            "vector_string": vector,
            "stated_score": stated_score,
            "computed_score": compute_v3_score(vector),
            "n_objects": n,
        }
        for (vector, stated_score), n in vector_score_counts.items()
        if compute_v3_score(vector) is not None
        and abs(compute_v3_score(vector) - stated_score) > 0.05
    ]
    assert_same_rows(document_audits.cvss3_score_audit(spark, data.folder), expected)


def test_assessments_fill_only_missing_metrics_from_vector(spark, data):
    def resolve_metrics(key, cvss):
        prefix, codes = model.parse_vector(get(cvss, "vectorString", str))
        codes = {
            "CVSS:3.0": codes,
            "CVSS:3.1": codes,
            "CVSS:4.0": codes | {"C": codes.get("VC"), "S": None},
        }.get(prefix, {})
        metric_specs = {
            "attack_vector": ("attackVector", *CVSS_METRIC_CODES["attack_vector"]),
            "user_interaction": (
                "userInteraction",
                "UI",
                {"N": "NONE", "R": "REQUIRED", "P": "PASSIVE", "A": "ACTIVE"},
            ),
            "scope": ("scope", *CVSS_METRIC_CODES["scope"]),
            "confidentiality_impact": (
                (
                    "vulnConfidentialityImpact"
                    if key == "cvssV4_0"
                    else "confidentialityImpact"
                ),
                "C",
                LEVELS,
            ),
        }
        return {
            name: get(cvss, field, str) or lookup.get(codes.get(code))
            for name, (field, code, lookup) in metric_specs.items()
        }

    expected = [
        {
            "file_path": document.path,
            "container_no": container_no,
            "metric_no": metric_no,
            "cvss_key": key,
        }
        | {"base_score": model.decimal(cvss.get("baseScore"))}
        | resolve_metrics(key, cvss)
        for document in get_published_documents(data)
        for container_no, metric_no, key, cvss in document.all_assessments()
    ]
    assert_same_rows(assessors.cvss_assessments_flat(spark, data.folder), expected)


def test_reports_metrics_that_conflict_with_vector_or_score(spark, data):
    metric_specs = {
        model.to_camel_case(name): spec for name, spec in CVSS_METRIC_CODES.items()
    }
    metric_specs["userInteraction"] = (
        "UI",
        {"N": "NONE", "R": "REQUIRED", "P": "PASSIVE", "A": "ACTIVE"},
    )
    for impact in IMPACT_COLUMNS:
        for field_prefix, code_prefix in (("", ""), ("vuln_", "V"), ("sub_", "S")):
            metric_specs[model.to_camel_case(field_prefix + impact)] = (
                code_prefix + impact[0].upper(),
                LEVELS,
            )

    def find_conflicts(cvss_key, cvss):
        prefix, codes = model.parse_vector(get(cvss, "vectorString", str))
        has_vector = prefix in ("CVSS:3.0", "CVSS:3.1", "CVSS:4.0")
        score = model.decimal(cvss.get("baseScore"))
        implied_values = {
            field: lookup.get(codes.get(key))
            for field, (key, lookup) in metric_specs.items()
            if has_vector
        }
        if (
            score is not None
            and 0 <= score <= 10
            and (has_vector or cvss_key != "cvssV2_0")
        ):
            implied_values["baseSeverity"] = [
                "NONE",
                "LOW",
                "MEDIUM",
                "HIGH",
                "CRITICAL",
            ][model.severity_band(score)]
        for field, value in implied_values.items():
            accepted_values = (
                None,
                "",
                value,
                value and value.removesuffix("_NETWORK"),
            )
            if value and get(cvss, field, str) not in accepted_values:
                yield {"member": field, "stated": cvss[field], "implied": value}

    expected = [
        {
            "file_path": document.path,
            "container_no": container_no,
            "metric_no": metric_no,
            "cvss_key": key,
        }
        | conflict
        for document in get_published_documents(data)
        for container_no, metric_no, key, cvss in document.all_assessments()
        for conflict in find_conflicts(key, cvss)
    ]
    assert_same_rows(document_audits.cvss_word_conflicts(spark, data.folder), expected)


def test_validation_failures_are_counted_per_assigner(spark, data):
    published = [
        d
        for d in parse_advisories(data["advisory_files"])
        if d.status == 200 and d.state == "PUBLISHED"
    ]
    expected = [
        {
            "assigner": assigner,
            "reason": reason,
            "n_documents": len(invalid_documents),
            "example_path": min(document.path for document in invalid_documents),
            "share": len(invalid_documents) / len(documents),
        }
        for assigner, documents in group_rows(
            published, lambda document: document.assigner
        ).items()
        for reason, invalid_documents in group_rows(documents, Document.reason).items()
        if reason != "ok"
    ]
    assert_same_rows(document_audits.issuer_fault_report(spark, data.folder), expected)


def test_cna_scores_are_compared_with_adp_scores(spark, data):
    def get_last_valid_score(container):
        scores = [
            cvss.get("baseScore")
            for _, key, cvss in Document.assessments(container)
            if key == "cvssV3_1"
        ]
        return [
            value for value in scores if model.is_number(value) and 0 <= value <= 10
        ][-1:]

    pairs = [
        (d.assigner, cna, adp)
        for d in get_published_documents(data)
        for cna in get_last_valid_score(d.cna)
        for adp in get_last_valid_score(d.enrichment)
    ]
    expected = [
        {
            "assigner": assigner,
            "n_pairs": len(rows),
            "n_higher": sum(cna > adp for _, cna, adp in rows),
            "n_lower": sum(cna < adp for _, cna, adp in rows),
            "n_band_differs": sum(
                model.severity_band(cna) != model.severity_band(adp)
                for _, cna, adp in rows
            ),
            "mean_abs_gap": fmean(abs(cna - adp) for _, cna, adp in rows),
        }
        for assigner, rows in group_rows(pairs, 0).items()
    ]
    assert_same_rows(assessors.scorer_disagreement(spark, data.folder), expected)


def test_enrichment_coverage(spark, data):
    documents = [
        document
        for document in get_published_documents(data)
        if model.is_advisory_path(document.path)
    ]
    expected = []
    for (year, assigner), group in group_rows(
        documents, lambda d: (int(d.path[:4]), d.assigner)
    ).items():
        score_source_counts = Counter(
            document.score()["score_source"] for document in group
        )
        cwe_source_counts = Counter(
            document.weakness()["cwe_source"] for document in group
        )
        expected.append(
            {
                "year": year,
                "assigner": assigner,
                "n_documents": len(group),
                "n_enriched": sum(bool(document.enrichment) for document in group),
                "n_score_added": score_source_counts["adp"],
                "n_unscored": score_source_counts[None],
                "n_cwe_added": cwe_source_counts["adp"],
                "n_unclassed": cwe_source_counts[None],
            }
        )
    assert_same_rows(assessors.enrichment_coverage(spark, data.folder), expected)


def test_flattened_versions_preserve_product_associations(spark, data):
    expected = [
        statement
        for document in get_published_documents(data)
        for statement in document.statements()
    ]
    assert_same_rows(releases.affected_versions_flat(spark, data.folder), expected)


def numbers(text):
    return (
        (*map(int, text.split(".")), 0, 0)[:3]
        if re.fullmatch(r"\d{1,9}(\.\d{1,9}){0,2}", text or "")
        else None
    )


def expected_exposures(data):
    ranges = []
    for document in get_published_documents(data):
        for row in document.statements():
            product_key = model.normalize_name(row["vendor"]), model.normalize_name(
                row["product"]
            )
            low = numbers(row["version"])
            high = low if row["range_end"] is None else numbers(row["range_end"])
            if (
                row["container"] == "cna"
                and document.id is not None
                and all(product_key)
                and low
                and high
            ):
                ranges.append(
                    row
                    | {
                        "key": product_key,
                        "low": low,
                        "high": high,
                        "cve_id": document.id,
                    }
                )

    def affects_release(row, release):
        in_range = row["low"] <= release <= row["high"] and (
            release != row["high"] or row["end_included"] is not False
        )
        return in_range and row["status"] == "affected"

    return [
        {
            "vendor_key": vendor,
            "product_key": product,
            "release": ".".join(map(str, release)),
        }
        | {
            "n_advisories": len(
                {row["cve_id"] for row in rows if affects_release(row, release)}
            )
        }
        for (vendor, product), rows in group_rows(ranges, "key").items()
        for release in {row[bound] for row in rows for bound in ("low", "high")}
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sweep_line_exposure_matches_brute_force(spark, data):
    assert_same_rows(
        releases.version_range_exposure(spark, data.folder), expected_exposures(data)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_affected_releases_map_to_next_unaffected_release(spark, data):
    def parse_release(key):
        parts = (
            tuple(map(int, key[:-12].split(".")))
            if key and key.endswith("-90000000000")
            else None
        )
        return (
            parts[:3] if parts and not any(parts[3:]) and max(parts) < 10**9 else None
        )

    def get_advisory_key(row):
        return row["file_path"] if row["cve_id"] is None else row["cve_id"]

    def affects_release(row, key):
        low, high = row["lower_key"], row["upper_key"]
        within_lower_bound = (
            low is None or low < key or (low == key and row["lower_included"])
        )
        within_upper_bound = (
            high is None or key < high or (key == high and row["upper_included"])
        )
        return row["status"] == "affected" and within_lower_bound and within_upper_bound

    ranges_df = releases.free_text_version_ranges(spark, data.folder).filter(
        "range_kind IN ('exact', 'range', 'all')"
    )
    ranges_by_product = group_rows(
        rows_of(ranges_df),
        lambda row: (
            model.normalize_name(row["vendor"]),
            model.normalize_name(row["product"]),
        ),
    )
    expected = []
    for (vendor, product), ranges in ranges_by_product.items():
        rows = [
            {
                "vendor_key": vendor,
                "product_key": product,
                "release": ".".join(map(str, parse_release(key))),
            }
            | {
                "n_advisories": len(
                    {
                        get_advisory_key(row)
                        for row in ranges
                        if affects_release(row, key)
                    }
                )
            }
            for key in {
                row[bound] for row in ranges for bound in ("lower_key", "upper_key")
            }
            if vendor and product and parse_release(key)
        ]
        safe_releases = sorted(
            (row["release"] for row in rows if not row["n_advisories"]), key=numbers
        )
        for row in rows:
            later_releases = (
                release
                for release in safe_releases
                if numbers(release) > numbers(row["release"])
            )
            if row["n_advisories"]:
                expected.append(row | {"safe_release": next(later_releases, None)})
    assert_same_rows(releases.nearest_safe_release(spark, data.folder), expected)


def test_resolves_replacement_chains_for_rejected_advisories(spark, data):
    by_id = {
        d.id: d
        for d in sorted(parse_advisories(data["advisory_files"]), key=lambda d: d.path)
        if d.id is not None
    }
    replaced_by = {
        cve_id: [*get(d.cna, "replacedBy", list, []), None][0]
        for cve_id, d in by_id.items()
        if d.state == "REJECTED"
    }
    expected = []
    for cve_id in replaced_by:
        chain = [cve_id]
        while isinstance(replaced_by.get(chain[-1]), str) and len(set(chain)) == len(
            chain
        ):
            chain.append(replaced_by[chain[-1]])
        final_doc = by_id.get(chain[-1])
        outcome = (
            "missing"
            if final_doc is None
            else "published" if final_doc.state == "PUBLISHED" else "dead_end"
        )
        row = {"outcome": outcome, "final_id": chain[-1], "hops": len(chain) - 1}
        expected.append(
            {"cve_id": cve_id}
            | (
                row
                if len(set(chain)) == len(chain)
                else dict.fromkeys(row) | {"outcome": "loop"}
            )
        )
    assert_same_rows(replacements.replacement_chains(spark, data.folder), expected)
