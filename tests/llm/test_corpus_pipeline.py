"""End-to-end tests for the corpus pipeline, using synthetic documents with one test case per stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from flawmill.llm.queries import build_packing_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    create_corpus_df,
    generate_text,
    collect_row_counts,
)

ITEM = generate_text(1, 30)
PASSAGE = generate_text(2, 60)
CLEAN_ROWS = [(1, generate_text(3, 200)), (2, f"{PASSAGE}\n{generate_text(4, 90)}")]
DIRTY_ROWS = [
    (3, "buy now " * 60),
    (4, CLEAN_ROWS[0][1]),
    (5, replace_random_words(CLEAN_ROWS[0][1], 1, 2)),
    (6, f"{generate_text(5, 70)}\n{PASSAGE}"),
    (
        7,
        f"{generate_text(6, 70)} {replace_random_words(ITEM, 2, 3)} {generate_text(7, 9)}",
    ),
]


@pytest.fixture
def folder(spark, tmp_path):
    create_corpus_df(spark, [(1, ITEM)], ("item_id", "text")).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, folder):
    create_corpus_df(spark, CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS).write.parquet(
        f"{folder}/documents.parquet"
    )
    retained_rows = [
        *CLEAN_ROWS,
        (6, generate_text(5, 70)),
        *(EDGE_CASE_ROWS[n] for n in (3, 5, 7, 8, 11)),
    ]
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    expected = collect_row_counts(
        build_packing_plan(create_corpus_df(spark, retained_rows)), *columns
    )
    assert collect_row_counts(corpus_pipeline.run(spark, folder), *columns) == expected


def test_substring_dedup_updates_n_chars(spark, folder):
    docs_df = create_corpus_df(
        spark, [CLEAN_ROWS[1], DIRTY_ROWS[3], (8, None)]
    ).withColumn("n_chars", length("text").cast("bigint"))
    deduped_df = corpus_pipeline.substring_dedup(spark, docs_df, folder)
    assert deduped_df.dtypes == docs_df.dtypes
    assert dict(deduped_df.select("doc_id", "n_chars").collect()) == {
        2: len(CLEAN_ROWS[1][1]),
        6: len(generate_text(5, 70)),
        8: None,
    }


def test_stages_handle_empty_input_and_preserve_schema(spark, folder):
    empty_df = create_corpus_df(spark, [])
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
