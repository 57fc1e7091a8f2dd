"""Tests for the jobs' operational behaviour: run reports, logging, quarantines, catalog metadata and configuration."""

import logging
from collections import Counter

import pytest
from pyspark.sql.functions import udf

from flawmill import cli
from flawmill.analytics import assessors, providers
from flawmill.operators.documents import TITLE_SETTING
from flawmill.plain_sql import render_sql
from flawmill.plans import (
    archive,
    dictionary,
    extract,
    history,
    models,
    recovery,
    table_audits,
    upkeep,
)
from flawmill.schemas import TYPED_SCHEMA
from flawmill.session import configure, overridden
from flawmill.sources.lake import Lake
from flawmill.sources.tables import read_table
from flawmill.sources.tree import read_tree
from flawmill.streaming import alerts
from tests.brute_force import feed
from tests.brute_force.documents import (
    Document,
    parse_advisories,
    parse_documents,
    get,
    is_advisory_path,
    get_published_documents,
)
from tests.brute_force.warehouse import final_row, group_rows
from tests.support import (
    DataSet,
    assert_same_rows,
    select_fields,
    list_published_files,
    rows_of,
    utc,
    write_tree,
)


@pytest.fixture
def logged(caplog):
    caplog.set_level(logging.INFO, "flawmill")
    return caplog


@pytest.mark.parametrize("output", extract.OUTPUT_FORMATS)
def test_extract_quarantines_empty_file_and_logs_counts(
    spark, sample, workspace, tmp_path, logged, output
):
    valid = next(
        row
        for row in sample["advisory_files"]
        if parse_documents([row])[0].reason() == "ok"
    )
    files = [
        valid | {"file_path": "2024/1xxx/CVE-1.json"},
        valid | {"file_path": "2019/1xxx/CVE-2.json", "body": ""},
    ]
    extract.extract(
        read_tree(spark, write_tree(tmp_path, files)), workspace, output=output
    )
    quarantined_df = (
        workspace.lake.quarantined()
        if output == "lake"
        else workspace.quarantine("csv_files").read()
    )
    assert quarantined_df.select("file_path", "reason").collect() == [
        ("2019/1xxx/CVE-2.json", "unreadable")
    ]
    assert "Extracted 1 records and quarantined 1 files" in logged.text
    assert "Year 2019 has" in logged.text and "Year 2024 has" not in logged.text


def test_run_report_accounts_for_every_listed_file(spark, data):
    reasons = {
        document.path: document.reason()
        for document in parse_documents(data["advisory_files"])
    }

    def classify(path):
        metric_by_reason = {None: "n_unfetched", "ok": "n_written"}
        return (
            metric_by_reason.get(reasons.get(path), "n_quarantined")
            if is_advisory_path(path)
            else "n_skipped"
        )

    counts = Counter(
        (row["year_folder"], classify(row["file_path"]))
        for row in data.query(render_sql("file_manifest"))
    )
    expected = []
    for row in data.query(render_sql("list_year_folders")):
        row |= {
            name: counts[row["year_folder"], name]
            for name in ("n_skipped", "n_unfetched", "n_quarantined")
        }
        n_listed = row.pop("n_files")
        n_written = counts[row["year_folder"], "n_written"]
        status = (
            "complete"
            if n_written == n_listed
            else "partial" if n_written else "nothing_written"
        )
        expected.append(
            row
            | {
                "n_listed": n_listed,
                "n_written": n_written,
                "status": status if n_listed else "empty",
            }
        )
    assert_same_rows(recovery.extract_run_report(spark, data.folder), expected)


def test_quarantine_replay_releases_valid_files_and_is_idempotent(
    spark, data, workspace
):
    revisions = (
        row
        for row in feed.get_unique_revisions(data)
        if row["status"] == "deleted" or row["body"] is not None
    )
    latest_revisions = {row["file_path"]: row for row in revisions}
    files = {row["file_path"]: row for row in data["advisory_files"]}
    expected = []
    quarantined = []
    n_lines = Counter()
    for old_doc in parse_advisories(files.values()):
        file = files[old_doc.path]
        fix = latest_revisions.get(old_doc.path, {})
        fix = (
            fix
            if fix
            and (old_doc.status != 200 or fix["committed_at"] > file["fetched_at"])
            else {}
        )
        new_doc = Document(
            (fix or file)["body"], old_doc.path, 200 if fix else old_doc.status
        )
        if new_doc.root:
            new_doc.root["containers"] = {"adp": []} | get(
                new_doc.root, "containers", dict, {}
            )
        reason = None if fix.get("status") == "deleted" else new_doc.reason()
        n_lines[old_doc.path[:4]] += "ok" in (old_doc.reason(), reason)
        if old_doc.reason() != "ok":
            outcome = {None: "deleted", "ok": "released"}.get(reason, "held")
            fields = select_fields(
                new_doc.record(),
                "updated_date",
                "base_score",
                "ssvc_decision",
                "impacted_products",
            )
            fields["cveid"] = new_doc.cveid
            expected.append(
                {
                    "file_path": old_doc.path,
                    "revision_id": fix.get("revision_id"),
                    "old_reason": old_doc.reason(),
                }
                | {"new_reason": reason, "outcome": outcome}
                | (fields if reason == "ok" else dict.fromkeys(fields))
            )
            quarantined += [
                {
                    "file_path": old_doc.path,
                    "reason": reason,
                    "body": (fix or file)["body"],
                }
            ] * (outcome == "held")
    replayed_df = recovery.quarantine_replay(spark, data.folder, workspace)
    assert_same_rows(
        replayed_df,
        [row | {"n_year_lines": n_lines[row["file_path"][:4]]} for row in expected],
    )
    assert_same_rows(workspace.lake.quarantined().drop("year"), quarantined)

    build = workspace.lake.current()
    inputs = (
        read_table(spark, data.folder, name)
        for name in ("advisory_files", "advisory_revisions")
    )
    recovery.replay_quarantine(
        workspace.lake, *inputs, recovery.PROVIDERS_OPTIONAL_RULES
    )
    assert workspace.lake.current() == build


@pytest.fixture
def partly_fixed(sample, tmp_path):
    """Synthetic failures and fixes: a file is fixed in 2020 and 2021, deleted in 2022 and 2023, unchanged otherwise."""
    valid = next(
        row
        for row in sample["advisory_files"]
        if parse_documents([row])[0].reason() == "ok"
    )
    files = [
        valid | {"file_path": f"{year}/0xxx/CVE-1.json"}
        for year in (2020, 2022, 2024, 2024)
    ]
    files += [
        valid | {"file_path": f"{year}/0xxx/CVE-2.json", "body": None}
        for year in (*range(2020, 2026), 2025)
    ]
    changes = {
        2020: ("modified", valid["body"]),
        2021: ("added", valid["body"]),
        2024: ("modified", None),
    }
    changes |= dict.fromkeys((2019, 2022, 2023), ("deleted", None))
    revisions = [
        {
            "revision_id": year,
            "file_path": f"{year}/0xxx/CVE-2.json",
            "committed_at": utc("2030-01-01"),
        }
        | {"change_type": change_type, "body": body}
        for year, (change_type, body) in changes.items()
    ]
    return DataSet.write(
        tmp_path, advisory_files=files, advisory_revisions=[*revisions, *revisions, {}]
    )


def test_quarantine_replay_reads_each_lake_year_once(spark, partly_fixed, monkeypatch):
    original_lines, years_read = Lake.lines, []

    def lines_spy(lake, years=None):
        years_read.extend(year for year in lake.years() if not years or year in years)
        return original_lines(lake, years)

    monkeypatch.setattr(Lake, "lines", lines_spy)
    replayed_df = recovery.quarantine_replay(spark, partly_fixed.folder).orderBy(
        "file_path"
    )
    expected = [
        ("released", 2),
        ("released", 1),
        ("deleted", 1),
        ("deleted", 0),
        ("held", 2),
        ("held", 0),
        ("held", 0),
    ]
    assert replayed_df.select("outcome", "n_year_lines").collect() == expected
    assert sorted(years_read) == [2020, 2022, 2024]


def test_quarantine_replay_reads_change_feed_once(spark, partly_fixed, workspace):
    n_read = spark.sparkContext.accumulator(0)

    def count_read(path):
        n_read.add(1)
        return path

    files, revisions = (
        read_table(spark, partly_fixed.folder, f"advisory_{name}")
        for name in ("files", "revisions")
    )
    instrumented_df = revisions.withColumn(
        "file_path", udf(count_read).asNondeterministic()("file_path")
    )
    extract.extract(files, workspace)
    recovery.replay_quarantine(
        workspace.lake, files, instrumented_df, recovery.PROVIDERS_OPTIONAL_RULES
    )
    assert n_read.value == len(partly_fixed["advisory_revisions"])


def test_data_dictionary_describes_every_catalog_column(spark, data):
    tables = group_rows(
        rows_of(dictionary.warehouse_data_dictionary(spark, data.folder)), "table_name"
    )
    assert {name: len(rows) for name, rows in tables.items()} == {
        "bronze": 4,
        "final": 24,
        "year": 31,
    }
    for rows in tables.values():
        assert len(
            {row["description"] for row in rows if len(row["description"].split()) >= 3}
        ) == len(rows)
    typed = list(map(final_row, data["bronze_records"]))
    row_counts = {
        "bronze": {len(typed)},
        "final": {len(typed)},
        "year": {sum(row["cisa_kev"] is not None for row in typed)},
    }
    assert {
        name: {row["n_rows"] for row in rows} for name, rows in tables.items()
    } == row_counts
    assert all(
        row["n_filled"] == sum(rec[row["column_name"]] is not None for rec in typed)
        for row in tables["final"]
    )
    required = {
        row["column_name"]: row["data_type"]
        for rows in tables.values()
        for row in rows
        if row["is_required"]
    }
    assert required == {
        "cveid": "string",
        "extracted_cve_record": "json",
        "cve_id": "string",
        "cisa_kev": "boolean",
    }


def test_provider_counts_treat_each_title_as_enrichment_source(spark, data, logged):
    counts = {}
    for document in get_published_documents(data):
        for title, containers in group_rows(
            document.adp, lambda container: get(container, "title", str)
        ).items():
            document.enrichment, document.parties[0] = containers[-1], (
                "adp",
                containers[-1],
            )
            counts.setdefault(title, Counter()).update(
                n_containers=len(containers),
                n_documents=1,
                n_kev=int(document.kev()["cisa_kev"]),
                n_triaged=int(document.ssvc()["ssvc_decision"] != ""),
                n_act=int(document.ssvc()["ssvc_decision"] == "Act"),
                n_score_source=int(document.score()["score_source"] == "adp"),
                n_cwe_source=int(document.weakness()["cwe_source"] == "adp"),
            )
    counts.pop(None, None)
    expected = [
        {"title": title, "is_configured": title == "ADP Enrichment", **stats}
        for title, stats in counts.items()
    ]
    assert_same_rows(providers.provider_title_census(spark, data.folder), expected)
    assert ("No document has a container titled" in logged.text) == (
        "ADP Enrichment" not in counts
    )


def test_streaming_batch_and_cli_jobs_use_configured_enrichment_title(
    spark, sample, tmp_path
):
    def replace_title(table):
        return [
            row
            | {"body": row["body"] and row["body"].replace("ADP Enrichment", "Other")}
            for row in sample[table]
        ]

    retitled = DataSet.write(
        tmp_path,
        **{
            table: replace_title(table)
            for table in ("advisory_files", "advisory_revisions")
        },
    )
    for job in (alerts.stream_kev_alerts, assessors.enrichment_coverage):
        with overridden(spark, {TITLE_SETTING: "Other"}):
            result_df = job(spark, retitled.folder)
        assert_same_rows(result_df, job(spark, sample.folder))
    out_path = str(tmp_path / "history")
    cli.main(
        [
            "job",
            "advisory_history",
            "--tables",
            retitled.folder,
            "--enrichment-title",
            "Other",
            "--save",
            out_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(out_path), history.advisory_history(spark, sample.folder)
    )


def test_configure_preserves_caller_overrides(spark):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert configure(spark).conf.get("spark.sql.adaptive.enabled") == "false"


def test_model_build_logs_key_checks_and_rebuilds_only_selected_models(
    spark, sample, empty, workspace, logged
):
    df = models.dependent_model_build(spark, sample.folder, workspace)
    assert (
        "all_ids.cve_id: 1 null" in logged.text
        and "watched_id.cve_id: 0 null, 1 repeated" in logged.text
    )
    expected = rows_of(df.filter("model = 'watched_id'"))
    upstream = workspace.table("models", "all_ids").current()
    assert_same_rows(
        models.dependent_model_build(
            spark, empty.folder, workspace, select=["watched_id"]
        ),
        expected,
    )
    assert workspace.table("models", "all_ids").current() == upstream
    with pytest.raises(ValueError, match="Unknown models"):
        models.dependent_model_build(
            spark, sample.folder, workspace, select=["nothing"]
        )


def test_compaction_keeps_one_file_per_year_after_rerun(spark, sample, workspace):
    compacted = rows_of(archive.compact_small_files(spark, sample.folder, workspace))
    assert_same_rows(
        archive.compact_small_files(spark, sample.folder, workspace), compacted
    )
    file_counts = Counter(
        path.parent.name
        for path in list_published_files(workspace.table("raw", "archive").folder)
    )
    assert file_counts == {f"year={row['year']}": 1 for row in compacted}


def test_backfill_updates_stale_decisions_and_is_idempotent(
    spark, messy, workspace, tmp_path
):
    changes = (
        upkeep.stale_decision_backfill(spark, messy.folder, workspace)
        .select("cve_id", "new_decision")
        .collect()
    )
    repaired = rows_of(workspace.table("final", "repaired_advisories").read())
    new_decisions = dict(changes)
    current = (
        select_fields(row, *TYPED_SCHEMA)
        for row in messy.query(render_sql("current_records"))
    )
    expected = [
        row | {"ssvc_decision": new_decisions.get(row["cve_id"], row["ssvc_decision"])}
        for row in current
    ]
    assert new_decisions
    assert_same_rows(repaired, expected)
    assert upkeep.stale_decision_backfill(
        spark, DataSet.write(tmp_path, year_records=repaired).folder
    ).isEmpty()


def test_typed_rows_without_an_id_are_quarantined(spark, messy, workspace):
    upkeep.keep_current_records(spark, messy.folder, workspace)
    rows_without_id = [row for row in messy["year_records"] if row["cve_id"] == "none"]
    assert rows_without_id
    assert_same_rows(workspace.quarantine("typed_without_id").read(), rows_without_id)


def test_uniqueness_check_accepts_custom_tables_and_logs_each_result(
    spark, sample, logged
):
    id_columns = {"advisory_files": "file_path", "lake_lines": "file_path"}
    duplicates_df = table_audits.check_unique_ids(spark, sample.folder, id_columns)
    assert {row.table_name for row in duplicates_df.collect()} == {"lake_lines"}
    assert "advisory_files passed" in logged.text and "lake_lines failed" in logged.text
