"""Test the inventory jobs against a brute-force comparison of every installation with every version statement."""

import json
import random
import re
from string import ascii_lowercase

import pytest

from flawmill.analytics import inventory
from flawmill.plain_sql import render_sql
from flawmill.sources.tables import read_table
from flawmill.streaming import tickets
from flawmill.streaming.feeds import read_parquet_stream
from tests.brute_force import feed
from tests.brute_force.documents import normalize_name, get_published_documents
from tests.brute_force.warehouse import group_rows
from tests.support import DataSet, assert_same_rows, count_shuffled_rows, write_rows

NUMERIC_VERSION_PATTERN = r"v?(\d{1,9}(?:\.\d{1,9}){0,2})"


def get_vendor_product_key(row):
    return tuple(
        normalize_name(row[col] and row[col].replace("_", " ")) or ""
        for col in ("vendor", "product")
    )


def parse_versions(pattern, text):
    match = re.fullmatch(
        pattern.replace("N", NUMERIC_VERSION_PATTERN), text or "", re.ASCII
    )
    return match and [
        (*map(int, group.split(".")), 0, 0)[:3] for group in match.groups()
    ]


def verdict(statement, version):
    text, end = statement["version"] or "", statement["range_end"]
    predicates = {
        "N": lambda v, exact: v == exact,
        "< N": lambda v, upper: v < upper,
        ">= N, < N": lambda v, lower, upper: lower <= v < upper,
        "N and older": lambda v, upper: v <= upper,
    }
    if end is not None:
        text, end_inclusive = f"{text} until {end}", statement["end_included"]
        predicates = {
            r"N until \*": lambda v, lower: lower <= v,
            "N until N": lambda v, lower, upper: lower <= v <= upper
            and (end_inclusive or v != upper),
        }
    installed = parse_versions("N", version)
    pattern = next((p for p in predicates if parse_versions(p, text)), None)
    if text == "*" or (
        installed
        and pattern
        and predicates[pattern](*installed, *parse_versions(pattern, text))
    ):
        return "affected"
    return None if installed and pattern else "undecided"


def group_hosts_by_release(data):
    hosts = {}
    for row in data["installed_software"]:
        hosts.setdefault(get_vendor_product_key(row), {}).setdefault(
            (row["version"] or "").strip(" "), set()
        ).add(row["host_id"])
    return hosts


def statements(document):
    rows = (row for row in document.statements() if row["status"] == "affected")
    return [
        row
        for row in rows
        if document.id is not None and all(get_vendor_product_key(row))
    ]


def compute_findings(documents, hosts):
    findings = {}
    for document in documents:
        for row in statements(document):
            for version in hosts.get(get_vendor_product_key(row), ()):
                if outcome := verdict(row, version):
                    key = (*get_vendor_product_key(row), version, document.id)
                    findings[key] = min(findings.get(key, outcome), outcome)
    return findings


def expected_exposure(data):
    hosts = group_hosts_by_release(data)
    return [
        dict(zip((*inventory.RELEASE_KEYS, "cve_id"), key, strict=True))
        | {"verdict": outcome, "n_hosts": len(hosts[key[:2]][key[2]])}
        for key, outcome in compute_findings(
            get_published_documents(data), hosts
        ).items()
    ]


def expected_tickets(data):
    hosts = group_hosts_by_release(data)
    tickets_by_key = {}
    for revisions in feed.get_revision_histories(data):
        for row, next_row in zip(
            revisions, [*revisions[1:], {"committed_at": None}], strict=True
        ):
            for key, outcome in compute_findings(
                [row["document"]] * (row["status"] == "published"), hosts
            ).items():
                if outcome == "affected":
                    new = dict(zip(inventory.RELEASE_KEYS, key[:3], strict=True)) | {
                        "opened_at": row["committed_at"]
                    }
                    ticket = tickets_by_key.setdefault(
                        (row["cve_id"], *key[:3]), new | {"cve_id": row["cve_id"]}
                    )
                    ticket |= {
                        "closed_at": next_row["committed_at"],
                        "n_hosts": len(hosts[key[:2]][key[2]]),
                    }
    return list(tickets_by_key.values())


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exposure_matches_reference(spark, data):
    assert_same_rows(
        inventory.inventory_exposure(spark, data.folder), expected_exposure(data)
    )


def test_exposure_at_version_range_boundaries(spark, tmp_path):
    """Check each version statement format using synthetic advisories and installations."""
    texts = (
        "2",
        "< v2",
        ">= 1, < 2",
        "2 and older",
        "*",
        ">= x, < 2",
        "<= 2",
        ">= 1, < 2.0.0.0",
        None,
    )
    upper_bounds = (
        {},
        {"lessThan": "3"},
        {"lessThanOrEqual": "v3"},
        {"lessThan": "*"},
        {"lessThan": "soon"},
    )
    entries = [
        {"version": text, "status": "affected"} | bound
        for text in texts
        for bound in upper_bounds
    ]
    files = []
    for i, entry in enumerate(entries):
        cna = {"affected": [{"vendor": "Acme", "product": "Tool", "versions": [entry]}]}
        document = {
            "cveMetadata": {"state": "PUBLISHED", "cveId": f"CVE-{i}"},
            "containers": {"cna": cna},
        }
        files.append({"file_path": str(i), "body": json.dumps(document)})
    versions = ("0.9", "1", "2.0.0", "2.0.1", "3", "3.0.1", "unknown")
    installed = [
        {"host_id": 1, "vendor": "acme", "product": "tool", "version": version}
        for version in versions
    ]
    data = DataSet.write(tmp_path, advisory_files=files, installed_software=installed)
    assert_same_rows(
        inventory.inventory_exposure(spark, data.folder), expected_exposure(data)
    )


def test_patch_priority_ranks_hosts_by_findings(spark, data):
    hosts = group_hosts_by_release(data)
    records = {row["cve_id"]: row for row in data.query(render_sql("current_records"))}
    findings = compute_findings(get_published_documents(data), hosts)
    expected = []
    for host_id in {row["host_id"] for row in data["installed_software"]}:
        host_findings = [key for key in findings if host_id in hosts[key[:2]][key[2]]]
        affected = [key for key in host_findings if findings[key] == "affected"]
        cves = [records[key[3]] for key in affected if key[3] in records]
        expected.append(
            {
                "host_id": host_id,
                "n_findings": len(affected),
                "n_undecided": len(host_findings) - len(affected),
            }
            | {
                "n_products": len({key[:2] for key in affected}),
                "n_kev": sum(bool(row["cisa_kev"]) for row in cves),
            }
            | {"n_act": sum(row["ssvc_decision"] == "Act" for row in cves)}
            | {
                "max_score": max(
                    (row["score"] for row in cves if row["score"] is not None),
                    default=None,
                )
            }
        )

    def priority_key(row):
        score = -1 if row["max_score"] is None else row["max_score"]
        return row["n_kev"], row["n_act"], score, row["n_findings"], -row["host_id"]

    ranked = [
        row | {"place": rank}
        for rank, row in enumerate(sorted(expected, key=priority_key, reverse=True), 1)
    ]
    assert_same_rows(inventory.host_patch_priority(spark, data.folder), ranked)


def expected_blind_spots(data):
    def name_distance(left, right):
        stems = [
            [re.sub(r" inc\.\Z|[ ,.-]", "", key) for key in pair]
            for pair in zip(left, right, strict=True)
        ]
        return sum(
            edit_distance(*pair) if len(set(pair[0]) ^ set(pair[1])) <= 4 else 3
            for pair in stems
        )

    known = group_rows(
        {
            (get_vendor_product_key(row), document.id)
            for document in get_published_documents(data)
            for row in statements(document)
        },
        0,
    )
    expected = []
    for name, releases in group_hosts_by_release(data).items():
        if name not in known:
            candidates = (
                (name_distance(name, other), -len(ids), *other)
                for other, ids in known.items()
                if all(name)
            )
            best_match = min(
                (candidate for candidate in candidates if candidate[0] <= 2),
                default=[None] * 4,
            )
            expected.append(
                {
                    "vendor_key": name[0],
                    "product_key": name[1],
                    "n_hosts": len(set().union(*releases.values())),
                }
                | {
                    "distance": best_match[0],
                    "suggested_vendor": best_match[2],
                    "suggested_product": best_match[3],
                }
            )
    return expected


def write_name_matching_dataset(folder, known, installed):
    """Write a synthetic advisory per known name and a synthetic host per installed name, duplicating every row."""
    files = []
    for i, (vendor, product) in enumerate(known):
        cna = {
            "affected": [
                {
                    "vendor": vendor,
                    "product": product,
                    "versions": [{"status": "affected"}],
                }
            ]
        }
        document = {
            "cveMetadata": {"state": "PUBLISHED", "cveId": f"CVE-{i}"},
            "containers": {"cna": cna},
        }
        files.append({"file_path": str(i), "body": json.dumps(document)})
    hosts = [
        {"host_id": i, "vendor": name[0], "product": name[1]}
        for i, name in enumerate(installed)
    ]
    return DataSet.write(folder, advisory_files=files * 2, installed_software=hosts * 2)


def test_blind_spots_suggest_closest_known_name(spark, data):
    assert_same_rows(
        inventory.inventory_blind_spots(spark, data.folder), expected_blind_spots(data)
    )


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_fuzzy_match_handles_vendor_and_product_typos_in_small_and_large_groups(
    spark, request, tmp_path, joins
):
    if joins == "shuffled":
        request.getfixturevalue("as_on_a_cluster")
    rng = random.Random(7)
    alphabet = "abcdé\U0001f642"

    def random_word():
        return "".join(rng.choices(alphabet, k=rng.randint(1, 18)))

    def add_typos(name):
        parts = list(name)
        for i in rng.choices((0, 1), k=rng.randint(1, 3)):
            text = parts[i]
            pos = rng.randint(0, len(text))
            parts[i] = (
                text[:pos]
                + rng.choice(["", "", "-", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return parts

    known = [(vendor, random_word()) for vendor in ("acme", "acne") for _ in range(140)]
    known += [(random_word(), "portal") for _ in range(140)] + [
        (random_word(), random_word()) for _ in range(60)
    ]
    known += [("-", "."), ("a", "-"), ("a" * 120, "b"), *rng.sample(known, 50)]
    edge_cases = [
        (None, "portal"),
        ("acme", None),
        (None, None),
        ("", "n/a"),
        (",", "-"),
        ("-", "ab"),
        ("a" * 119 + "b", "c"),
    ]
    data = write_name_matching_dataset(
        tmp_path,
        known + edge_cases[:4],
        [add_typos(name) for name in known] + edge_cases,
    )
    expected = expected_blind_spots(data)
    assert {row["distance"] for row in expected} == {0, 1, 2, None}
    assert_same_rows(inventory.inventory_blind_spots(spark, data.folder), expected)


def test_fuzzy_match_shuffles_few_rows_per_name(spark, tmp_path):
    rng = random.Random(7)
    words = ["".join(rng.choices(ascii_lowercase, k=14)) for _ in range(200)]
    known = [(words[i // 5], product) for i, product in enumerate(words)]
    installed = [(vendor, product[1:]) for vendor, product in known]
    result_df = inventory.inventory_blind_spots(
        spark, write_name_matching_dataset(tmp_path, known, installed).folder
    )
    assert [row.distance for row in result_df.collect()] == [1] * len(installed)
    assert 0 < count_shuffled_rows(result_df) < 20 * len(known + installed)


@pytest.mark.parametrize("size", ["sample", "empty"])
def test_tickets_from_replayed_feed_match_reference(spark, request, size):
    data = request.getfixturevalue(size)
    assert_same_rows(
        tickets.stream_exposure_tickets(spark, data.folder), expected_tickets(data)
    )


def test_ticket_stream_handles_late_and_duplicate_revisions_after_restart(
    spark, messy, workspace, tmp_path
):
    rows = sorted(
        messy["advisory_revisions"], key=lambda row: row["committed_at"], reverse=True
    )
    installed_df = read_table(spark, messy.folder, "installed_software")
    for i, batch in enumerate([rows[::2], rows[1::2] + rows[:50]]):
        write_rows(tmp_path / f"{i}.parquet", "advisory_revisions", batch)
        tickets_df = tickets.track_tickets(
            read_parquet_stream(spark, str(tmp_path), "advisory_revisions"),
            installed_df,
            workspace,
        )
    assert not tickets_df.isEmpty()
    assert_same_rows(tickets_df, expected_tickets(messy))
