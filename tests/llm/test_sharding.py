"""Test the differencing method for load balancing and the shard assignment invariants."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from flawmill.llm.queries import balanced_shards
from flawmill.llm.sharding import assign_shards, difference, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, collect_row_counts
from tests.support import rows_of


def check_and_measure_shards(rows, n_shards):
    """Assert that each shard's slots are contiguous and ordered by doc_id, then return the shard sizes in bytes."""
    for shard in range(n_shards):
        shard_rows = sorted(
            (row for row in rows if row["shard"] == shard), key=lambda row: row["slot"]
        )
        sort_keys = [
            (row["doc_id"] is not None, row["doc_id"] or 0) for row in shard_rows
        ]
        assert [row["slot"] for row in shard_rows] == list(
            range(len(shard_rows))
        ) and sort_keys == sorted(sort_keys)
    return np.bincount(
        [row["shard"] for row in rows], [row["size"] for row in rows], n_shards
    )


def test_differencing_balances_better_than_greedy_assignment():
    weights = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(difference(weights, [0, 0]), weights)) == [14, 16]
    weights = random.Random(1).sample(range(10**6, 10**7), 400)
    greedy_loads = np.zeros(8)
    for weight in sorted(weights, reverse=True):
        greedy_loads[greedy_loads.argmin()] += weight
    assert (
        np.ptp(np.bincount(difference(weights, [0] * 8), weights))
        < np.ptp(greedy_loads) / 10
    )


def test_differencing_balances_uneven_initial_loads():
    assert Counter(difference([1] * 9, [6, 0, 3])) == {1: 6, 2: 3}


def test_blocks_balance_shards_despite_skewed_group(spark):
    rng = random.Random(2)
    rows = [(doc_id, f"{doc_id}" + "x" * rng.randrange(100)) for doc_id in range(1200)]
    rows += [(doc_id, "y" * 30) for doc_id in range(1200, 1800)]
    assignments = rows_of(assign_shards(create_corpus_df(spark, rows), 4, 200))
    assert np.ptp(check_and_measure_shards(assignments, 4)) <= 5
    assert len({row["shard"] for row in assignments if row["doc_id"] >= 1200}) == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_rows_are_assigned_slots_across_multiple_tasks(spark):
    duplicates_df = spark.range(4000, numPartitions=16).select(
        lit(7).alias("doc_id"), lit("same").alias("text")
    )
    assignments = rows_of(
        assign_shards(duplicates_df, 2).withColumn("task", spark_partition_id())
    )
    assert sorted(check_and_measure_shards(assignments, 2)) == [0, 5 * 4000]
    assert max(Counter(row["task"] for row in assignments).values()) < 3000


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    write_shards(create_corpus_df(spark, EDGE_CASE_ROWS), 3, str(tmp_path / "shards"))
    stored_rows = rows_of(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter((row["doc_id"], row["text"]) for row in stored_rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert check_and_measure_shards(stored_rows, 3).sum() == sum(
        len((text or "").encode()) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert len({(row["text"] or "", row["shard"]) for row in stored_rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )


def test_job_assigns_sample_to_balanced_shards(spark, sample):
    assignments = rows_of(balanced_shards(spark, sample.folder))
    encoded_texts = {row["doc_id"]: row["text"].encode() for row in sample["documents"]}
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    )
    assert len(
        {(encoded_texts[row["doc_id"]], row["shard"]) for row in assignments}
    ) == len(set(encoded_texts.values()))
    assert np.ptp(check_and_measure_shards(assignments, 8)) <= 10


def test_handles_empty_input(spark):
    assert assign_shards(create_corpus_df(spark, []), 8).isEmpty()
