"""Tests for the transform stage and warehouse table audits."""

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from flawmill.operators.quality import KeyReport, DataQualityError, check_key_column
from flawmill.plain_sql import render_sql
from flawmill.plans import table_audits, transform, upkeep
from flawmill.schemas import FINAL_SCHEMA, IMPACT_COLUMNS, TYPED_SCHEMA
from tests.brute_force.documents import (
    JSON_TYPE_NAMES,
    parse_advisories,
    parse_json_object,
)
from tests.brute_force.warehouse import (
    final_row,
    group_rows,
    nulls_first_key,
    scalar_texts,
    get_valid_lines,
    typed,
)
from tests.support import DataSet, assert_same_rows, select_fields, utc


def parse_bronze_records(data):
    return [
        record
        for row in data["bronze_records"]
        if (record := parse_json_object(row["extracted_cve_record"])) is not None
    ]


def test_casts_all_bronze_rows_to_final_schema(spark, data):
    final_df = transform.transform_final_table(spark, data.folder)
    assert final_df.dtypes == list(FINAL_SCHEMA.items())
    assert_same_rows(final_df, map(final_row, data["bronze_records"]))


def test_strict_build_fails_on_malformed_kev_date_and_keeps_previous_table(
    spark, sample, messy, workspace
):
    transform.transform_final_table(spark, sample.folder, workspace)
    with pytest.raises(DataQualityError, match="malformed KEV date"):
        transform.transform_final_table(spark, messy.folder, workspace, strict=True)
    assert (
        spark.table(workspace.final.name).count()
        == workspace.final.read().count()
        == len(sample["bronze_records"])
    )


def test_final_files_are_range_partitioned_and_sorted_by_updated_date(spark, sample):
    file_ranges = []
    for path in transform.transform_final_table(spark, sample.folder).inputFiles():
        timestamps = pq.read_table(path)["updated_date"].drop_null().to_pylist()
        assert timestamps == sorted(timestamps)
        file_ranges += [(timestamps[0], timestamps[-1])] if timestamps else []
    assert len(file_ranges) > 4
    assert all(
        earlier[1] <= later[0] for earlier, later in pairwise(sorted(file_ranges))
    )


def test_recently_updated_advisories_filters_by_updated_date_range(spark, data):
    recent_df = transform.recently_updated_advisories(spark, data.folder)
    dated_rows = [
        row for row in map(final_row, data["bronze_records"]) if row["updated_date"]
    ]
    expected = [
        select_fields(row, *recent_df.columns)
        for row in dated_rows
        if utc("2025-09-01") <= row["updated_date"] < utc("2025-10-01")
    ]
    assert_same_rows(recent_df, expected)


def test_year_table_keeps_vendors_and_both_impact_values(spark, data, workspace):
    accepted, rejected = [], []
    for row in data["bronze_records"]:
        record = parse_json_object(row["extracted_cve_record"]) or {}
        year_row = typed(
            row["cveid"], record, TYPED_SCHEMA | {"attack_requirements": "string"}
        ) | {"year": row["year"]}
        year_row["impacted_vendor"] = (
            scalar_texts(record.get("impacted_vendor")) or [year_row["impacted_vendor"]]
        )[-1]
        for name in IMPACT_COLUMNS:
            year_row[name], year_row[f"sub_{name}"], *_ = [
                *(scalar_texts(record.get(name)) or [year_row[name]]),
                None,
            ]
        accepted += [year_row] * (year_row["cisa_kev"] is not None)
        rejected += [row] * (year_row["cisa_kev"] is None)
    assert_same_rows(
        transform.build_year_table(spark, data.folder, workspace), accepted
    )
    assert_same_rows(workspace.quarantine("year_rows").read(), rejected)


def test_only_rows_that_pass_the_audit_are_published(spark, data, workspace):
    id_counts = Counter(row["cveid"] for row in data["bronze_records"])

    def get_outcome(row):
        record = parse_json_object(row["extracted_cve_record"])
        typed_row = final_row(row)
        timestamps = typed_row["updated_date"], typed_row["published_date"]
        checks = {
            "no_record": record is None,
            "no_id": row["cveid"] in ("none", ""),
            "repeated_id": id_counts[row["cveid"]] > 1,
            "no_kev_flag": typed_row["cisa_kev"] is None,
            "bad_kev_date": (record or {}).get("cisa_kev_date") is not None
            and not typed_row["cisa_kev_date"],
            "bad_score": not 0 <= (typed_row["base_score"] or 0) <= 10,
            "updated_before_published": all(timestamps)
            and timestamps[0] < timestamps[1],
        }
        return next((name for name, failed in checks.items() if failed), "published")

    counts = Counter((row["year"], get_outcome(row)) for row in data["bronze_records"])
    expected = [
        {"year": year, "outcome": name, "n_rows": n}
        for (year, name), n in counts.items()
    ]
    assert_same_rows(
        transform.final_audit_and_publish(spark, data.folder, workspace), expected
    )
    valid_rows = [
        final_row(row)
        for row in data["bronze_records"]
        if get_outcome(row) == "published"
    ]
    assert_same_rows(workspace.final.read(), valid_rows)
    assert workspace.quarantine("final_rows").read().count() == len(
        data["bronze_records"]
    ) - len(valid_rows)


def test_field_profile_counts_json_types_and_missing_fields(spark, data):
    field_names = {name for record in parse_bronze_records(data) for name in record}
    counts = Counter(
        (name, JSON_TYPE_NAMES[type(r[name])] if name in r else "absent")
        for r in parse_bronze_records(data)
        for name in field_names
    )
    expected = [
        {"field_name": name, "json_kind": json_type, "n_rows": n}
        for (name, json_type), n in counts.items()
    ]
    assert_same_rows(table_audits.bronze_field_profile(spark, data.folder), expected)


def test_cast_loss_report_counts_values_cast_to_null(spark, data):
    pairs = [(record, typed(None, record)) for record in parse_bronze_records(data)]
    expected = []
    for name in list(FINAL_SCHEMA)[1:]:
        loss_flags = [
            typed_row[name] is None
            for record, typed_row in pairs
            if record.get(name) not in (None, "", [])
        ]
        loss_rate = sum(loss_flags) / len(loss_flags) if loss_flags else None
        expected.append(
            {
                "column_name": name,
                "n_present": len(loss_flags),
                "n_lost": sum(loss_flags),
                "lost_share": loss_rate,
            }
        )
    assert_same_rows(table_audits.cast_loss_report(spark, data.folder), expected)


def test_nulls_and_placeholders_are_counted_per_column(spark, data):
    expected = []
    for name in TYPED_SCHEMA:
        values = [row[name] for row in data["year_records"]]
        placeholder_flags = [
            (
                value.strip(" ").lower() in ("", "n/a")
                if isinstance(value, str)
                else value == []
            )
            for value in values
        ]
        counts = {
            "n_rows": len(values),
            "n_null": values.count(None),
            "n_placeholder": sum(placeholder_flags),
        }
        expected.append(
            {
                "column_name": name,
                "is_required": name in ("cve_id", "cisa_kev"),
                "passed": None not in values,
            }
            | counts
        )
    assert_same_rows(table_audits.check_missing_values(spark, data.folder), expected)


def test_null_in_required_column_raises(spark, tmp_path):
    invalid_data = DataSet.write(tmp_path, year_records=[{"cve_id": "CVE-2024-1"}])
    with pytest.raises(DataQualityError, match="cisa_kev"):
        table_audits.check_missing_values(spark, invalid_data.folder)


def test_key_report_counts_null_and_duplicate_keys(spark):
    df = spark.createDataFrame(
        [("a",), ("a",), ("a",), ("b",), (None,), (None,)], "id string"
    )
    assert check_key_column(df, "id", "made_up") == KeyReport(n_null=2, n_repeated=1)
    assert check_key_column(df.filter("id = 'b'"), "id", "made_up").passed


def test_ids_are_reconciled_across_stages(spark, data):
    ids_by_stage = {
        "in_source": {
            document.path.split("/")[2][:-5]
            for document in parse_advisories(data["advisory_files"])
        },
        "in_lake": {line["cveid"] for line in get_valid_lines(data)},
        "in_bronze": {row["cveid"] for row in data["bronze_records"]},
        "in_typed": {row["cve_id"] for row in data["year_records"]},
    }

    def get_group_key(cve_id):
        year_part = [*cve_id.split("-"), ""][1]
        return (
            year_part if len(year_part) == 4 and year_part.isdigit() else "unknown",
            *(cve_id in ids for ids in ids_by_stage.values()),
        )

    counts = Counter(map(get_group_key, set().union(*ids_by_stage.values())))
    expected = [
        dict(zip(["id_year", *ids_by_stage, "n_ids"], [*key, n], strict=True))
        for key, n in counts.items()
    ]
    assert_same_rows(table_audits.stage_reconciliation(spark, data.folder), expected)


def test_snapshot_diff_compares_risk_fields(spark, data):
    def recency_key(row):
        return nulls_first_key(
            final_row(row)["updated_date"], row["extracted_cve_record"]
        )

    old_by_id = {
        row["cve_id"]: row for row in data.query(render_sql("current_records"))
    }
    valid_rows = [
        r
        for r in data["bronze_records"]
        if r["cveid"] != "none"
        and parse_json_object(r["extracted_cve_record"]) is not None
    ]
    new_by_id = {
        cve_id: final_row(max(rows, key=recency_key))
        for cve_id, rows in group_rows(valid_rows, "cveid").items()
    }
    expected = []
    for cve_id in old_by_id | new_by_id:
        before, after = old_by_id.get(cve_id, {}), new_by_id.get(cve_id, {})
        changed_fields = [
            name
            for name in sorted(upkeep.RISK_FIELDS)
            if before and after and before[name] != after[name]
        ]
        if change_kind := (
            "added"
            if not before
            else "removed" if not after else changed_fields and "changed"
        ):
            scores = {
                "old_score": before.get("base_score"),
                "new_score": after.get("base_score"),
            }
            expected.append(
                {
                    "cve_id": cve_id,
                    "change_kind": change_kind,
                    "changed_fields": changed_fields,
                }
                | scores
            )
    assert_same_rows(upkeep.warehouse_snapshot_diff(spark, data.folder), expected)
