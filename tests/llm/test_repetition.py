"""Test the repetition rules against brute-force n-gram counting."""

import os
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from flawmill.llm.queries import repetition_verdicts
from flawmill.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    collect_row_counts,
    get_ngrams,
    split_words,
)
from tests.support import assert_same_rows

REPEATED_PHRASE = generate_text(1, 12)
ROWS = [
    (1, generate_text(2, 200)),
    (2, "spam " * 80),
    (3, f"{REPEATED_PHRASE}\n{generate_text(3, 100)}\n \n \n{REPEATED_PHRASE}"),
    (4, f"{generate_text(4, 24)} {generate_text(5, 52)} {generate_text(4, 24)}"),
    (5, f"{generate_text(6, 401)} {generate_text(7, 2000)} {generate_text(6, 401)}"),
    (6, generate_text(8, 49)),
    (7, generate_text(8, 50)),
    *EDGE_CASE_ROWS,
]


def find_repeated_positions(words, ngram_size):
    ngrams = get_ngrams(words, ngram_size)
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def verdict(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    longest, step = 0, 1
    while step:
        longest, step = (
            (longest + step, 2 * step)
            if find_repeated_positions(words, longest + step)
            else (longest, step // 2)
        )
    n_chars = sum(map(len, words))
    n_repeated = len(find_repeated_positions(words, 3))
    covered_fraction = sum(
        len(words[i]) for i in find_repeated_positions(words, 5)
    ) / max(n_chars, 1)
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": not base_failed and covered_fraction <= 0.45 and longest <= 400,
        "covered_fraction": covered_fraction,
        "longest_repeat": longest,
    }


@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_and_lcp_arrays_match_sorted_suffixes(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *suffixes], suffixes, strict=False)
    ]


def test_computes_edge_case_metrics_and_enforces_each_threshold(spark):
    verdicts_df = evaluate_repetition(create_corpus_df(spark, ROWS))
    assert_same_rows(verdicts_df.drop("spans"), [verdict(*row) for row in ROWS])
    assert set(
        collect_row_counts(
            verdicts_df.filter("doc_id BETWEEN 1 AND 7 AND kept"), "doc_id"
        )
    ) == {(1,), (3,), (7,)}
    assert [tuple(span) for span in verdicts_df.filter("doc_id = 3").first().spans] == [
        (0, 12),
        (112, 124),
    ]


def test_job_matches_reference_on_sample(spark, sample):
    expected = [verdict(row["doc_id"], row["text"]) for row in sample["documents"]]
    assert_same_rows(repetition_verdicts(spark, sample.folder), expected)


def test_filter_preserves_columns_and_applies_custom_rules_without_shuffle(
    spark, sample
):
    docs_df = create_corpus_df(spark, ROWS[:7])
    filtered_df = drop_repetitive(
        docs_df,
        RepetitionRules(min_words=10, max_covered_fraction=0.6, max_longest_repeat=401),
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs_df.filter("doc_id != 2")
    )
    query_execution = drop_repetitive(
        spark.read.parquet(f"{sample.folder}/documents.parquet")
    )._jdf.queryExecution()
    assert "Exchange" not in query_execution.executedPlan().toString()


def test_handles_empty_input(spark):
    assert evaluate_repetition(create_corpus_df(spark, [])).isEmpty()
