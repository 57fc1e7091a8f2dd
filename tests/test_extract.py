"""Tests for the extract stage: lake and CSV output, quarantine, reruns and legacy mode. Inline data is synthetic."""

import csv
import json

import pytest

from flawmill.operators.normalise import NormalisationRules
from flawmill.plans import archive, extract, migration
from flawmill.schemas import ARRAY_COLUMNS, RECORD_SCHEMA, TYPED_SCHEMA
from flawmill.sources.tables import read_table
from tests.brute_force.documents import (
    parse_advisories,
    get,
    wrap_impacts_in_lists,
    iso_time,
    get_valid_advisories,
)
from tests.brute_force.warehouse import validate_lines, group_rows
from tests.support import assert_same_rows, select_fields, list_published_files, rows_of


def expected_lake_line(document):
    record = document.record()
    if record["ssvc_automatable"] is None:
        record["ssvc_automatable"] = ""
    year = document.path[:4]
    return {
        "cveId": document.cveid,
        "year": int(year),
        "filename_string": f"{year}/{document.cveid}.json",
        "extracted_cve_record": record,
    }


def expected_failures(data):
    bodies = {row["file_path"]: row["body"] for row in data["advisory_files"]}
    rejected = [
        document
        for document in parse_advisories(data["advisory_files"])
        if document.reason() != "ok"
    ]
    return [
        {"file_path": d.path, "reason": d.reason(), "body": bodies[d.path]}
        for d in rejected
    ]


def create_single_file_df(spark, **containers):
    body = json.dumps({"cveMetadata": {"state": "PUBLISHED"}, "containers": containers})
    schema = "file_path string, http_status int, body string"
    return spark.createDataFrame([("2024/1xxx/CVE-2024-1.json", 200, body)], schema)


def read_csv_rows(folder, expected_header):
    """Yield the rows of a CSV dataset using the standard library, as a non-Spark consumer would."""
    for path in list_published_files(folder):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == list(expected_header)
            yield from reader


def test_writes_one_lake_line_per_valid_file_and_quarantines_invalid_files(
    spark, data, workspace
):
    lines = [
        expected_lake_line(document)
        for document in get_valid_advisories(data["advisory_files"])
    ]
    expected = [
        {"cveid": line["cveId"]}
        | select_fields(line, "year", "filename_string")
        | wrap_impacts_in_lists(document.record())
        for document, line in zip(
            get_valid_advisories(data["advisory_files"]), lines, strict=True
        )
    ]
    assert_same_rows(
        extract.extract_year_files(spark, data.folder, workspace), expected
    )
    actual_lines = [
        json.dumps(json.loads(row["line_text"]))
        for row in rows_of(workspace.lake.lines())
    ]
    assert sorted(actual_lines) == sorted(map(json.dumps, lines))
    assert_same_rows(workspace.lake.quarantined().drop("year"), expected_failures(data))


def test_csv_output_round_trips_with_spark_and_stdlib_readers(spark, data, workspace):
    def to_csv_row(record):
        return {
            name: (
                ",".join(value)
                if name in ARRAY_COLUMNS
                else "" if value is None else str(value)
            )
            for name, value in record.items()
        }

    expected = [
        {"year": int(d.path[:4])} | to_csv_row(d.record())
        for d in get_valid_advisories(data["advisory_files"])
    ]
    assert_same_rows(extract.extract_year_csv(spark, data.folder, workspace), expected)
    assert_same_rows(
        read_csv_rows(workspace.path(extract.CSV_FOLDER), RECORD_SCHEMA),
        [select_fields(row, *RECORD_SCHEMA) for row in expected],
    )
    assert_same_rows(
        workspace.quarantine("csv_files").read().drop("year"), expected_failures(data)
    )


def test_typed_table_round_trips_through_csv(spark, data, workspace):
    def to_export_row(row):
        joined_arrays = {
            name: ",".join(item for item in row[name] or [] if item is not None)
            for name in ARRAY_COLUMNS
        }
        segment = [*row["cve_id"].split("-"), ""][1]
        year = segment if len(segment) == 4 and segment.isdigit() else "unknown"
        return {"id_year": year} | {
            name: None if value == "" else value
            for name, value in (row | joined_arrays).items()
        }

    archive.export_year_csv(spark, data.folder, workspace)
    assert_same_rows(
        archive.export_year_csv(spark, data.folder, workspace),
        map(to_export_row, data["year_records"]),
    )
    assert len(
        list(read_csv_rows(workspace.path(archive.EXPORT_FOLDER), TYPED_SCHEMA))
    ) == len(data["year_records"])


def test_overwrites_only_selected_year_partitions(spark, data):
    retained_keys = [
        (line["lake_year"], line["cveid"])
        for line in validate_lines(data)
        if line["lake_year"] not in (2023, 2025)
    ]
    new_keys = [
        (int(d.path[:4]), d.cveid)
        for d in get_valid_advisories(data["advisory_files"])
        if d.path[:4] in ("2023", "2025")
    ]
    expected = [
        {
            "lake_year": year,
            "replaced": year in (2023, 2025),
            "n_lines": len(lines),
            "n_ids": len({cve_id for _, cve_id in lines if isinstance(cve_id, str)}),
        }
        for year, lines in group_rows(retained_keys + new_keys, 0).items()
    ]
    assert_same_rows(extract.extract_selected_years(spark, data.folder), expected)


def test_clears_selected_year_without_input_and_preserves_other_partitions(
    spark, messy, workspace
):
    files_df = read_table(spark, messy.folder, "advisory_files")
    extract.extract(files_df, workspace)
    unselected_year_files = list_published_files(workspace.lake.folder, "year=2021")
    extract.extract(
        files_df.filter("file_path NOT LIKE '2023/%'"), workspace, [2023, 2025]
    )
    assert workspace.lake.lines([2023]).isEmpty()
    assert workspace.lake.quarantined().filter("year = 2023").isEmpty()
    assert workspace.lake.lines([2025]).count() == sum(
        d.path[:4] == "2025" for d in get_valid_advisories(messy["advisory_files"])
    )
    assert (
        unselected_year_files
        == list_published_files(workspace.lake.folder, "year=2021")
        != set()
    )


def test_reports_first_reject_reason_per_file(spark, data, workspace):
    expected = [
        {"file_path": d.path, "reason": d.reason()}
        for d in parse_advisories(data["advisory_files"])
    ]
    assert_same_rows(
        extract.document_reject_reasons(spark, data.folder, workspace), expected
    )
    assert_same_rows(workspace.quarantine("files").read(), expected_failures(data))


def test_messy_dataset_covers_every_reject_reason(messy):
    assert (
        len(
            {
                document.reason()
                for document in parse_advisories(messy["advisory_files"])
            }
        )
        == 11
    )


@pytest.mark.parametrize(
    "cve_id",
    ["CVE-2024-10000001", "CVE-2023-1003.json", "CVE-2021-1010", "CVE-2021-it's"],
)
def test_looks_up_single_record_by_file_name(spark, data, cve_id):
    name = cve_id.removesuffix(".json")
    candidates = [
        d
        for d in parse_advisories(data["advisory_files"])
        if d.path[:4] == name[4:8] and d.path.endswith(f"/{name}.json")
    ]
    selected = sorted(candidates, key=lambda document: document.path)[-1:]
    expected = [
        {"file_path": d.path} | wrap_impacts_in_lists(d.record())
        for d in selected
        if d.reason() == "ok"
    ]
    assert_same_rows(extract.debug_one_record(spark, data.folder, cve_id), expected)


def legacy(document):
    published, updated = (
        iso_time(text[:-1]) if text else None for text in document.dates
    )
    triage_times = [iso_time(text[:-1]) for text in document.triage_times()]
    is_dropped = (
        any(
            text and not time
            for text, time in zip(document.dates, (published, updated), strict=True)
        )
        or None in triage_times
        or any(
            get(option, "Exploitation", str) is None
            for option in document.options()[:1]
        )
    )
    values = {
        "published_date": published,
        "updated_date": updated,
        "ssvc_timestamp": [None, *triage_times][-1],
        "cisa_kev": False,
    } | select_fields(
        document.ssvc(honour_automatable=False), "ssvc_automatable", "ssvc_decision"
    )
    return {"file_path": document.path, "lost": is_dropped} | (
        dict.fromkeys(values) if is_dropped else values
    )


def test_legacy_rules_reproduce_timestamp_and_ssvc_bugs(spark, data):
    expected = map(legacy, get_valid_advisories(data["advisory_files"]))
    assert_same_rows(migration.legacy_compatible_extract(spark, data.folder), expected)


def test_extract_in_legacy_mode_writes_legacy_values(spark, messy):
    actual_df = extract.extract_year_files(
        spark, messy.folder, rules=NormalisationRules(legacy=True)
    )
    expected = [
        select_fields(row, *migration.LEGACY_AFFECTED_FIELDS)
        for row in map(legacy, get_valid_advisories(messy["advisory_files"]))
        if not row["lost"]
    ]
    assert_same_rows(actual_df.select(*migration.LEGACY_AFFECTED_FIELDS), expected)


def test_migration_impact_is_counted_per_year_and_field(spark, data):
    expected = []
    for year, documents in group_rows(
        get_valid_advisories(data["advisory_files"]),
        lambda document: int(document.path[:4]),
    ).items():
        record_pairs = [
            (legacy(document), document.record())
            for document in documents
            if not legacy(document)["lost"]
        ]
        diff_counts = {
            f"n_{name}": sum(old[name] != new[name] for old, new in record_pairs)
            for name in migration.LEGACY_AFFECTED_FIELDS
        }
        expected.append(
            {
                "year": year,
                "n_records": len(documents),
                "n_restored": len(documents) - len(record_pairs),
            }
            | diff_counts
        )
    assert_same_rows(migration.legacy_migration_impact(spark, data.folder), expected)


def test_prefer_enricher_gives_adp_score_precedence(spark):
    def make_container(score):
        return {
            "title": "ADP Enrichment",
            "metrics": [{"cvssV3_1": {"baseScore": score}}],
        }

    files_df = create_single_file_df(
        spark, cna=make_container(5.0), adp=[make_container(9.0)]
    )
    assert extract.find_record(files_df, "CVE-2024-1").first().base_score == 5.0
    assert (
        extract.find_record(
            files_df, "CVE-2024-1", NormalisationRules(prefer_enricher=True)
        )
        .first()
        .base_score
        == 9.0
    )


def test_enrichment_title_is_configurable(spark):
    title = 'It\'s "ours" \\ ${x}'
    files_df = create_single_file_df(
        spark, cna={}, adp=[{"title": title, "metrics": [{"other": {"type": "kev"}}]}]
    )
    assert (
        extract.find_record(files_df, "CVE-2024-1", NormalisationRules(title))
        .first()
        .cisa_kev
    )
    assert not extract.find_record(files_df, "CVE-2024-1").first().cisa_kev


def test_parse_years():
    assert extract.parse_years(" 2025,2023 , 2025,") == [2023, 2025]
    assert extract.parse_years(None) is extract.parse_years(" ") is None
    with pytest.raises(ValueError, match="four digits"):
        extract.parse_years("2023,*")
