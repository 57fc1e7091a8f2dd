"""Tests for the load stage: line validation, full refresh, per-year reloads and upserts."""

import json
from pathlib import Path

from flawmill.plans import load
from flawmill.schemas import BRONZE_SCHEMA, INPUT_SCHEMAS, to_ddl
from flawmill.sources.tables import read_table
from tests.brute_force.warehouse import (
    validate_lines,
    final_row,
    group_rows,
    nulls_first_key,
    get_valid_lines,
)
from tests.support import assert_same_rows, select_fields, list_published_files, rows_of


def normalize_bronze_rows(rows):
    """Select the bronze columns and normalize each row's JSON record for comparison."""

    def normalize_json(text):
        try:
            return json.dumps(json.loads(text), sort_keys=True)
        except ValueError:
            return text

    return [
        select_fields(row, *BRONZE_SCHEMA)
        | {"extracted_cve_record": normalize_json(row["extracted_cve_record"])}
        for row in rows
    ]


def test_validation_reports_first_error_per_line(spark, data, workspace):
    lines = list(validate_lines(data))
    result_df = load.lake_line_validation(spark, data.folder, workspace)
    assert_same_rows(
        result_df,
        [
            select_fields(line, "file_path", "line_no", "lake_year", "verdict")
            for line in lines
        ],
    )
    invalid = [
        select_fields(line, "file_path", "line_no", "verdict", "line_text")
        for line in lines
        if line["verdict"] != "ok"
    ]
    assert_same_rows(workspace.quarantine("lake_lines").read(), invalid)


def test_full_refresh_rejects_years_with_invalid_lines(spark, data, workspace):
    rejected_years = {
        line["lake_year"] for line in validate_lines(data) if line["verdict"] != "ok"
    }
    expected = normalize_bronze_rows(
        line for line in validate_lines(data) if line["lake_year"] not in rejected_years
    )
    assert_same_rows(
        normalize_bronze_rows(
            rows_of(load.load_bronze_full_refresh(spark, data.folder, workspace))
        ),
        expected,
    )
    n_builds = len(list(Path(workspace.bronze.folder).iterdir()))
    assert load.load(workspace) == sorted(rejected_years)
    assert len(list(Path(workspace.bronze.folder).iterdir())) == n_builds + 1
    assert_same_rows(
        normalize_bronze_rows(rows_of(spark.table(workspace.bronze.name))), expected
    )
    assert spark.catalog.databaseExists(f"{workspace.prefix}_final")


def test_full_refresh_of_one_year_drops_other_years(spark, messy, workspace):
    load.load_bronze_full_refresh(spark, messy.folder, workspace)
    load.load(workspace, [2020])
    assert workspace.bronze.read().count() == sum(
        line["lake_year"] == 2020 for line in get_valid_lines(messy)
    )


def test_reload_overwrites_only_selected_year_partitions(spark, data, workspace):
    unchanged = [
        row for row in data["bronze_records"] if row["year"] not in (2021, 2024)
    ]
    new = [
        line | {"year": line["lake_year"]}
        for line in get_valid_lines(data)
        if line["lake_year"] in (2021, 2024)
    ]
    assert_same_rows(
        normalize_bronze_rows(
            rows_of(load.load_bronze_replace_years(spark, data.folder, workspace))
        ),
        normalize_bronze_rows(unchanged + new),
    )

    files_before = list_published_files(workspace.bronze.folder, "year=2022")
    reloaded_df = load.reload_years(
        read_table(spark, data.folder, "lake_lines"), workspace, [2021, 2024]
    )
    assert_same_rows(
        normalize_bronze_rows(rows_of(reloaded_df)),
        normalize_bronze_rows(unchanged + new),
    )
    assert files_before == list_published_files(workspace.bronze.folder, "year=2022")


def test_reload_clears_year_with_no_source_lines(spark, messy):
    bronze_df = load.load_bronze_replace_years(spark, messy.folder, years=[2022])
    assert bronze_df.count() == sum(
        row["year"] != 2022 for row in messy["bronze_records"]
    )


def test_upsert_keeps_latest_record_per_id(spark, data, workspace):
    def precedence_key(row):
        return nulls_first_key(
            final_row(row)["updated_date"],
            row.get("file_path"),
            row.get("line_no"),
            row["extracted_cve_record"],
        )

    expected = []
    for cve_id, rows in group_rows(
        [*data["bronze_records"], *get_valid_lines(data)], "cveid"
    ).items():
        latest = max(rows, key=precedence_key)
        action = (
            "inserted"
            if "line_no" in rows[0]
            else "updated" if "line_no" in latest else "kept"
        )
        if cve_id != "none":
            values = select_fields(
                final_row(latest), "updated_date", "base_score", "ssvc_decision"
            )
            expected.append({"cveid": cve_id, "action": action} | values)
    assert_same_rows(load.bronze_upsert(spark, data.folder, workspace), expected)

    stored_rows = rows_of(workspace.bronze.read())
    build = workspace.bronze.current()
    assert len(stored_rows) == len(expected)
    load.upsert(read_table(spark, data.folder, "lake_lines"), workspace)
    assert_same_rows(workspace.bronze.read(), stored_rows)
    assert workspace.bronze.current() == build


def test_upsert_rewrites_only_old_and_new_partitions_of_moved_record(spark, workspace):
    rows = [(f"CVE-{year}", year, None, "{}") for year in (2020, 2021, 2022)]
    load.seed_bronze(spark.createDataFrame(rows, to_ddl(BRONZE_SCHEMA)), workspace)
    files_before = list_published_files(workspace.bronze.folder, "year=2020")
    line = json.dumps({"cveId": "CVE-2021", "year": 12345, "extracted_cve_record": {}})
    updates_df = spark.createDataFrame(
        [("NDjson_files/2022/a.ndjson", 1, line)], to_ddl(INPUT_SCHEMAS["lake_lines"])
    )
    load.upsert(updates_df, workspace)
    assert sorted(workspace.bronze.read().collect()) == [
        rows[0],
        ("CVE-2021", 12345, None, "{}"),
        rows[2],
    ]
    assert set(workspace.bronze.current().partitions) == {
        "lake_year=2020",
        "lake_year=2022",
    }
    assert files_before and files_before == list_published_files(
        workspace.bronze.folder, "year=2020"
    )
