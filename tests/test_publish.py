"""Tests for the published files as read by non-Spark consumers. Inline test data is synthetic."""

import csv
import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, format_string, lit, raise_error

from flawmill.plans import publish
from flawmill.schemas import RECORD_SCHEMA
from flawmill.session import overridden
from flawmill.sources.builds import VersionedDataset
from flawmill.sources.public import CSV_LAYOUT, NDJSON_LAYOUT, PublicFolder
from flawmill.sources.tables import read_table
from tests.brute_force.documents import get_valid_advisories
from tests.support import DataSet, assert_same_rows, count_shuffled_rows


def to_report_row(address, record):
    string_fields = {
        name: record[name] or None
        for name in ("cve_id", "updated_date", "impacted_vendor")
    }
    score = record["base_score"]
    return string_fields | {
        "address": address,
        "base_score": None if score in (None, "") else float(score),
    }


def read_published_rows(folder):
    for path in folder.glob("NDjson_files/*/*.ndjson"):
        for line in path.read_bytes().splitlines():
            yield to_report_row(
                f"NDjson_files/{path.parent.name}/*.ndjson",
                json.loads(line)["extracted_cve_record"],
            )
    for path in folder.glob("cve_csvs/*/[!.]*"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == list(RECORD_SCHEMA)
            yield from (
                to_report_row(f"cve_csvs/{path.parent.name}", row) for row in reader
            )


def read_visible_files(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.glob("[!_]*/*/[!.]*")
    }


def create_synthetic_records(spark, *years):
    df = spark.createDataFrame(
        [(year, "{}") for year in years], "year int, line_text string"
    )
    return df.withColumns(dict.fromkeys(RECORD_SCHEMA, lit("x")))


def expected_rows(data):
    return [
        to_report_row(layout.address.format(document.path[:4]), document.record())
        for document in get_valid_advisories(data["advisory_files"])
        for layout in (NDJSON_LAYOUT, CSV_LAYOUT)
    ]


def test_publishes_each_record_once_per_format_under_its_year(spark, data, workspace):
    expected = expected_rows(data)
    assert_same_rows(
        publish.publish_year_files(spark, data.folder, workspace), expected
    )
    assert_same_rows(
        read_published_rows(Path(workspace.path(publish.PUBLIC_FOLDER))), expected
    )


def test_writes_both_formats_twice_without_reshuffling(spark, sample, monkeypatch):
    original_stage = VersionedDataset.stage
    shuffled_row_counts = []

    def stage_spy(dataset, df, partition_by):
        if partition_by == ["year"]:
            shuffled_row_counts.append(count_shuffled_rows(df))
        return original_stage(dataset, df, partition_by)

    monkeypatch.setattr(VersionedDataset, "stage", stage_spy)
    publish.publish_year_files(spark, sample.folder)
    assert shuffled_row_counts == [0, 0, 0, 0]


def test_large_year_partition_is_split_across_tasks_and_keeps_duplicates(
    spark, sample, workspace, tmp_path
):
    """The paths, duplicates and missing bodies are synthetic."""
    row = next(row for row in sample["advisory_files"] if get_valid_advisories([row]))
    large_year_rows = [
        file | {"file_path": f"2024/0xxx/CVE-{i}.json"}
        for i, file in enumerate(sample["advisory_files"])
    ]
    edge_cases = [
        {"file_path": "2019/0xxx/CVE-1.json"},
        {"body": None},
        {"body": ""},
        {"http_status": None},
    ]
    data = DataSet.write(
        tmp_path,
        advisory_files=large_year_rows * 2
        + [row | overrides for overrides in edge_cases],
    )
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        assert_same_rows(
            publish.publish_year_files(spark, data.folder, workspace),
            expected_rows(data),
        )
    folders = [
        name.rpartition("/")[0]
        for name in read_visible_files(Path(workspace.path(publish.PUBLIC_FOLDER)))
    ]
    for layout in (NDJSON_LAYOUT, CSV_LAYOUT):
        assert (
            folders.count(layout.folder.format(2024))
            > folders.count(layout.folder.format(2019))
            == 1
        )


def test_publishes_delivered_lake_files_at_original_paths(spark, sample, tmp_path):
    expected = {}
    for row in sorted(sample["lake_lines"], key=lambda row: row["line_no"]):
        if re.fullmatch(r"NDjson_files/\d{4}/[^/]+\.ndjson", row["file_path"]):
            expected[row["file_path"]] = (
                expected.get(row["file_path"], b"") + row["line_text"].encode() + b"\n"
            )
    publish.publish_delivery(
        read_table(spark, sample.folder, "lake_lines"),
        PublicFolder(spark, str(tmp_path)),
    )
    assert read_visible_files(tmp_path) == expected


def test_parts_of_large_files_share_year_folder_without_collisions(spark, tmp_path):
    path = format_string("NDjson_files/2024/%d.ndjson", col("id") % 10)
    line_columns = {
        "file_path": path,
        "line_no": col("id"),
        "line_text": col("id").cast("string"),
    }
    lines_df = spark.range(20_000, numPartitions=4).withColumns(line_columns)
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        publish.publish_delivery(lines_df, PublicFolder(spark, str(tmp_path)))
    files = read_visible_files(tmp_path)
    assert set(files) > {f"NDjson_files/2024/{i}.ndjson" for i in range(10)}
    assert sorted(map(int, b"".join(files.values()).split())) == list(range(20_000))


def test_failed_write_preserves_output_and_republish_removes_empty_years(
    spark, tmp_path
):
    public_folder = PublicFolder(spark, str(tmp_path))
    publish.publish_records(create_synthetic_records(spark, 999, 2024), public_folder)
    before = read_visible_files(tmp_path)
    failing_df = create_synthetic_records(spark, 2024).withColumn(
        "cve_id", raise_error("no CSV").cast("string")
    )
    with pytest.raises(Exception, match="no CSV"):
        publish.publish_records(failing_df, public_folder)
    assert read_visible_files(tmp_path) == before

    publish.publish_records(create_synthetic_records(spark, 999), public_folder)
    folders = {name.rpartition("/")[0] for name in read_visible_files(tmp_path)}
    assert folders == {"NDjson_files/0999", "cve_csvs/cve_data_0999.csv"}


def test_refuses_to_modify_files_from_another_run(spark, tmp_path):
    publish.publish_records(
        create_synthetic_records(spark, 2024), PublicFolder(spark, str(tmp_path))
    )
    before = read_visible_files(tmp_path)
    with pytest.raises(FileExistsError, match="NDjson_files/2024"):
        publish.publish_records(
            create_synthetic_records(spark, 2025), PublicFolder(spark, str(tmp_path))
        )
    assert read_visible_files(tmp_path) == before
