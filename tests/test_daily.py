"""Tests for the end-to-end daily pipeline, its retry and resume behaviour, and the CLI."""

import json
from pathlib import Path

import pytest

from flawmill import cli, jobs
from flawmill.plain_sql import render_sql
from flawmill.plans import daily, extract
from flawmill.sources.warehouse import Workspace
from tests.brute_force.documents import wrap_impacts_in_lists, get_valid_advisories
from tests.brute_force.warehouse import get_valid_lines, typed
from tests.support import (
    assert_same_rows,
    list_published_files,
    write_delivery,
    write_tree,
)


def get_listed_files(data):
    paths = {row["file_path"] for row in data.query(render_sql("file_manifest"))}
    return [row for row in data["advisory_files"] if row["file_path"] in paths]


def final_rows(files):
    return [
        typed(document.cveid, document.record())
        for document in get_valid_advisories(files)
    ]


@pytest.fixture(scope="module")
def tree(messy, tmp_path_factory):
    return write_tree(tmp_path_factory.mktemp("tree"), messy["advisory_files"])


@pytest.fixture
def flawmill(workspace):
    """Return a function that runs a CLI command in the test workspace."""
    return lambda *args: cli.main(
        ["--prefix", workspace.prefix, *args, "--workspace", workspace.folder]
    )


def test_daily_refresh_loads_all_valid_manifest_files(spark, data):
    assert_same_rows(
        daily.daily_refresh(spark, data.folder), final_rows(get_listed_files(data))
    )


def test_rerun_is_idempotent_and_logs_duplicate_ids(spark, messy, workspace, caplog):
    daily.daily_refresh(spark, messy.folder, workspace)
    assert_same_rows(
        daily.daily_refresh(spark, messy.folder, workspace),
        final_rows(get_listed_files(messy)),
    )
    assert f"{workspace.final.name}.cve_id: 0 null" in caplog.text


def test_failed_stage_retries_once_and_blocks_downstream_until_resumed(workspace):
    calls = []
    failures = [OSError("made-up outage")] * 2

    def run_flaky_stage():
        calls.append("second")
        if failures:
            raise failures.pop()

    stages = {
        "first": lambda: calls.append("first"),
        "second": run_flaky_stage,
        "third": lambda: calls.append("third"),
    }
    with pytest.raises(OSError, match="outage"):
        daily.run_stages(stages, workspace, "monday")
    assert calls == ["first", "second", "second"]
    daily.run_stages(stages, workspace, "monday")
    assert calls[3:] == ["second", "third"]
    daily.run_stages(stages, workspace, "tuesday")
    assert calls[5:] == ["first", "second", "third"]


def test_stages_run_individually_from_directory_tree(messy, tree, workspace, flawmill):
    flawmill("run", "extract", "--tree", tree, "--years", "2021, 2025")
    assert not workspace.bronze.exists()
    flawmill("run", "load")
    flawmill("run", "transform", "--strict")
    selected_files = [
        row
        for row in messy["advisory_files"]
        if row["file_path"][:4] in ("2021", "2025")
    ]
    assert_same_rows(workspace.final.read(), final_rows(selected_files))


def test_csv_output_stops_after_extract_stage(messy, workspace, flawmill):
    flawmill("run", "all", "--tables", messy.folder, "--output", "csv", "--legacy")
    assert {
        path.suffix
        for path in list_published_files(
            workspace.path(extract.CSV_FOLDER), "year=2021"
        )
    } == {".csv"}
    assert not workspace.lake.exists()
    with pytest.raises(ValueError, match="csv output"):
        flawmill("run", "load", "--output", "csv")


@pytest.mark.usefixtures("spark")
def test_show_prints_single_record_as_json(messy, tree, capsys):
    document = next(
        d
        for d in get_valid_advisories(messy["advisory_files"])
        if d.path.startswith("2025/2xxx/CVE-2025-2")
    )
    cli.main(["run", "extract", "--tree", tree, "--show", Path(document.path).name])
    assert json.loads(capsys.readouterr().out) == {
        "file_path": document.path
    } | wrap_impacts_in_lists(document.record())
    with pytest.raises(SystemExit, match="has no record"):
        cli.main(["run", "extract", "--tree", tree, "--show", "CVE-1999-0001"])


def test_delivery_is_merged_by_id_or_by_year(messy, workspace, flawmill, tmp_path):
    delivery = write_delivery(tmp_path, messy["lake_lines"])
    flawmill("merge", delivery, "--years", "2020")
    assert workspace.bronze.read().count() == sum(
        line["lake_year"] == 2020 for line in get_valid_lines(messy)
    )
    flawmill("merge", delivery)
    assert workspace.bronze.read().count() == len(
        {line["cveid"] for line in get_valid_lines(messy)} - {"none"}
    )


def test_job_writes_to_workspace_and_saves_result(
    spark, messy, workspace, flawmill, tmp_path
):
    flawmill(
        "job",
        "keep_current_records",
        "--tables",
        messy.folder,
        "--save",
        str(tmp_path / "result"),
    )
    expected = messy.query(render_sql("keep_current_records"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)
    assert_same_rows(workspace.table("final", "current_advisories").read(), expected)


def test_all_jobs_are_listed_in_cli_and_readme(capsys):
    cli.main(["jobs"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(jobs.JOBS)
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in jobs.JOBS if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    "words",
    ["run extract --workspace anywhere", "run load --show CVE-2024-1", "run transform"],
)
def test_incomplete_commands_are_rejected(words):
    with pytest.raises(SystemExit):
        cli.main(words.split())


def test_prefix_must_be_valid_in_database_name(spark):
    with pytest.raises(ValueError, match="database"):
        Workspace(spark, "anywhere", "two words")
