"""Test prefix token counts against encoding every prefix with the reference tokenizer."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from flawmill.llm import tokenizing
from flawmill.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_totals
from flawmill.llm.token_counts import (
    PrefixTokenCounter,
    max_prefix_length,
    count_prefix_tokens,
    prefix_token_count,
)
from flawmill.llm.tokenizing import ChunkCache, load_tokenizer, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_edge_case_texts,
    create_corpus_df,
    generate_text,
    collect_row_counts,
)


def reference_token_counts(texts):
    tokenizer = load_tokenizer(get_tokenizer_path(COUNTING_TOKENIZER))
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_prefix_counts_truncation_and_token_budget_match_reference(spark):
    texts = generate_edge_case_texts(600)
    counts = iter(
        reference_token_counts(
            [text[:length] for text in texts for length in range(len(text) + 1)]
        )
    )
    expected_tables = [[next(counts) for _ in range(len(text) + 1)] for text in texts]
    prefix_col = col("prefix_tokens")
    counts_df = count_prefix_tokens(
        create_corpus_df(spark, list(enumerate(texts))),
        get_tokenizer_path(COUNTING_TOKENIZER),
    )
    actual_rows = (
        counts_df.orderBy("doc_id")
        .select(
            prefix_col,
            prefix_token_count(prefix_col, 20),
            max_prefix_length(prefix_col, 9),
        )
        .collect()
    )
    assert any(expected != sorted(expected) for expected in expected_tables)
    for text, expected, actual in zip(texts, expected_tables, actual_rows, strict=True):
        max_length = max(length for length, count in enumerate(expected) if count <= 9)
        assert tuple(actual) == (
            expected,
            expected[min(20, len(text))],
            max_length,
        ), repr(text)


def test_handles_edge_case_rows_and_empty_input(spark):
    counts_df = count_prefix_tokens(
        create_corpus_df(spark, EDGE_CASE_ROWS), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    ids = [row[0] for row in EDGE_CASE_ROWS]
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    expected = zip(
        ids,
        (len(text.encode()) for text in texts),
        reference_token_counts(texts),
        strict=True,
    )
    assert collect_row_counts(
        counts_df, "doc_id", "n_bytes", prefix_token_count(col("prefix_tokens"))
    ) == Counter(expected)
    assert count_prefix_tokens(
        create_corpus_df(spark, []), get_tokenizer_path(COUNTING_TOKENIZER)
    ).isEmpty()
    assert count_prefix_tokens(
        create_corpus_df(spark, [(1, None)]), get_tokenizer_path(COUNTING_TOKENIZER)
    ).first().prefix_tokens == [0]


def test_job_matches_reference_on_sample(spark, sample):
    docs = sample["documents"]
    docs_with_counts = zip(
        docs, reference_token_counts([row["text"] for row in docs]), strict=True
    )
    expected = Counter(
        (row["doc_id"], len(row["text"].encode()), n, n > 512)
        for row, n in docs_with_counts
    )
    assert collect_row_counts(token_totals(spark, sample.folder)) == expected


def test_full_cache_does_not_change_results(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 6_000)
    cache = ChunkCache(lambda chunk: list(map(ord, chunk)), pa.uint32())
    rng = random.Random(1)
    for _ in range(30):
        text = generate_text(rng.randrange(8), 60)
        assert "".join(map(chr, cache(pa.array([text]))[0])) == text


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixTokenCounter(get_tokenizer_path(PACKING_TOKENIZER))
