"""Tests that streaming jobs match batch results regardless of batching, arrival order, duplicates and crashes."""

from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flawmill.plain_sql import render_sql
from flawmill.sources.tables import read_table
from flawmill.streaming import activity, alerts, ingest
from flawmill.streaming.feeds import ROCKSDB_STATE_SETTINGS, read_parquet_stream
from flawmill.streaming.sinks import UpsertTable
from tests.brute_force import feed
from tests.brute_force.warehouse import validate_lines, final_row, get_valid_lines
from tests.support import DataSet, assert_same_rows, select_fields, write_rows

SETTINGS = ROCKSDB_STATE_SETTINGS | {"spark.sql.shuffle.partitions": "2"}


def make_sql_reference(name):
    return lambda data: data.query(render_sql(name))


def final_rows(data):
    return [
        select_fields(line, "file_path", "line_no") | final_row(line)
        for line in get_valid_lines(data)
    ]


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (ingest.stream_extract_to_bronze, feed.bronze_records),
        (ingest.stream_lake_to_final, final_rows),
        (alerts.stream_latest_state, feed.latest_states),
        (alerts.stream_kev_alerts, feed.kev_alerts),
        (alerts.stream_rescoring_alerts, feed.rescoring_alerts),
        (activity.stream_enrichment_delay, feed.enrichment_delays),
    ],
)
def test_table_replay_matches_batch_result(spark, data, workspace, job, answer):
    assert_same_rows(job(spark, data.folder, workspace), answer(data))
    if data["advisory_revisions"]:
        assert (
            len(
                list(Path(workspace.folder).glob("streams/*/checkpoint/commits/[0-9]*"))
            )
            >= 3
        )


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (ingest.stream_extract_to_bronze, feed.bronze_records),
        (ingest.stream_lake_to_final, final_rows),
        (alerts.stream_latest_state, feed.latest_states),
        (alerts.stream_kev_alerts, feed.kev_alerts),
        (alerts.stream_rescoring_alerts, feed.rescoring_alerts),
        (activity.stream_daily_changes, make_sql_reference("stream_daily_changes")),
        (activity.stream_edit_sessions, make_sql_reference("stream_edit_sessions")),
        (activity.stream_enrichment_delay, feed.enrichment_delays),
    ],
)
def test_incremental_run_matches_batch_result_after_each_new_file(
    spark, messy, workspace, tmp_path, job, answer
):
    table = "lake_lines" if job is ingest.stream_lake_to_final else "advisory_revisions"
    folder = tmp_path / "in [1]" / f"{table}.parquet"
    cumulative_rows = []
    folder.mkdir(parents=True)
    write_rows(
        folder.with_name("year_records.parquet"), "year_records", messy["year_records"]
    )
    for i in range(4):
        write_rows(folder / f"{i}.parquet", table, messy[table][i::4])
        cumulative_rows += messy[table][i::4]
        snapshot = DataSet.write(
            tmp_path / f"whole{i}",
            year_records=messy["year_records"],
            **{table: cumulative_rows},
        )
        assert_same_rows(job(spark, str(folder.parent), workspace), answer(snapshot))
    assert (
        "RocksDB"
        in next(
            Path(workspace.folder).glob("streams/*/checkpoint/offsets/0")
        ).read_text()
    )


@pytest.fixture
def deliver(spark, messy, tmp_path):
    """Return a writer for the next batch of the messy feed. The second batch has late and duplicate revisions."""
    rows = sorted(
        messy["advisory_revisions"], key=lambda row: row["committed_at"], reverse=True
    )
    batches = iter(enumerate([rows[::2], rows[1::2] + rows[:50]]))

    def write_next_batch():
        i, batch = next(batches)
        write_rows(tmp_path / f"{i}.parquet", "advisory_revisions", batch)
        return read_parquet_stream(
            spark, str(tmp_path), "advisory_revisions", settings=SETTINGS
        )

    return write_next_batch


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (alerts.track_latest_state, feed.latest_states),
        (alerts.track_exploitation, feed.kev_alerts),
        (alerts.track_rescoring, feed.rescoring_alerts),
        (activity.track_daily_changes, make_sql_reference("stream_daily_changes")),
        (activity.track_edit_sessions, make_sql_reference("stream_edit_sessions")),
        (activity.track_enrichment_delay, feed.enrichment_delays),
    ],
)
def test_output_is_exactly_once_after_crash_between_write_and_commit(
    spark, messy, workspace, deliver, monkeypatch, job, answer
):
    static_dfs = (
        [read_table(spark, messy.folder, "year_records")]
        if job is alerts.track_rescoring
        else []
    )
    job(deliver(), *static_dfs, workspace)
    late_stream = deliver()
    original_apply = UpsertTable.apply

    def apply_then_crash(*args):
        original_apply(*args)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(UpsertTable, "apply", apply_then_crash)
        job(late_stream, *static_dfs, workspace)
    assert_same_rows(job(late_stream, *static_dfs, workspace), answer(messy))


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (activity.track_edit_sessions, make_sql_reference("stream_edit_sessions")),
        (activity.track_enrichment_delay, feed.enrichment_delays),
    ],
)
def test_out_of_order_batches_merge_with_adjacent_stored_periods(
    spark, messy, workspace, tmp_path, job, answer
):
    batches = list(
        batched(
            sorted(messy["advisory_revisions"], key=lambda row: row["committed_at"]),
            130,
        )
    )
    for i, batch in enumerate(batches[1::2] + batches[::2]):
        write_rows(tmp_path / f"{i}.parquet", "advisory_revisions", batch)
    stream = read_parquet_stream(
        spark, str(tmp_path), "advisory_revisions", files_per_batch=1, settings=SETTINGS
    )
    assert_same_rows(job(stream, workspace), answer(messy))


def test_resumed_ingestion_stores_or_quarantines_each_revision_once(
    messy, workspace, deliver
):
    ingest.ingest_revisions(deliver(), workspace)
    result = ingest.ingest_revisions(deliver(), workspace)
    assert_same_rows(result.accepted, feed.bronze_records(messy))
    changes = [
        row | {"reason": row["document"].reason()}
        for row in feed.get_unique_revisions(messy)
        if row["status"] != "deleted"
    ]
    assert_same_rows(
        result.quarantined,
        [
            select_fields(row, "revision_id", "reason", "body")
            for row in changes
            if row["reason"] != "ok"
        ],
    )


def test_resumed_loading_stores_or_quarantines_each_line_once(
    spark, messy, workspace, tmp_path
):
    for i in range(2):
        write_rows(tmp_path / f"{i}.parquet", "lake_lines", messy["lake_lines"][i::2])
        result = ingest.ingest_lines(
            read_parquet_stream(spark, str(tmp_path), "lake_lines"), workspace
        )
    assert_same_rows(result.accepted, final_rows(messy))
    assert result.quarantined.count() == sum(
        line["verdict"] != "ok" for line in validate_lines(messy)
    )


def test_upsert_table_is_consistent_across_snapshots_and_retries(spark, tmp_path):
    table = UpsertTable(
        str(tmp_path), {"key": "int", "value": "int"}, ["key"], batches_per_snapshot=3
    )
    expected = {}
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        changes = [
            (batch_id, batch_id, False),
            (9, batch_id, False),
            (batch_id - 2, None, True),
        ]
        table.apply(
            spark.createDataFrame(changes, "key int, value int, removed boolean"),
            batch_id,
        )
        expected.pop(batch_id - 2, None)
        expected |= {batch_id: batch_id, 9: batch_id}
        assert dict(table.read(spark).collect()) == expected
    folders_read = {
        path.split("/")[-2][-10:] for path in table.read(spark).inputFiles()
    }
    assert folders_read == {"2-snapshot", "03-changes", "04-changes"}
