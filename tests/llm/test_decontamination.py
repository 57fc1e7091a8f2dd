"""Test pigeonhole matching against the full edit distance matrix for every benchmark item and document."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from flawmill.llm import decontamination
from flawmill.llm.decontamination import (
    MatchingConfig,
    find_closest_passage,
    drop_contaminated,
    find_contamination,
)
from flawmill.llm.queries import benchmark_leaks
from flawmill.llm.words import EncodedWords
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    create_corpus_df,
    generate_text,
    collect_row_counts,
)

ITEM_COLUMNS = ("item_id", "text")


def reference_alignment(item, text):
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        next_column = [0]
        for row, item_word in enumerate(item):
            next_column.append(
                min(
                    column[row] + (item_word != word),
                    column[row + 1] + 1,
                    next_column[-1] + 1,
                )
            )
        column = next_column
        best = min(best, (next_column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert find_closest_passage(item, text) == reference_alignment(item, text)


def test_finds_all_matches_within_max_edit_distance_regardless_of_block_size(spark):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=n_words) for n_words in (8, 9, 10, 14, 15, 23, 70)]
    texts = []
    for _ in range(120):
        passage = rng.choice(items).copy()
        for _ in range(rng.randint(0, len(passage) // 3)):
            position = rng.randrange(len(passage))
            passage[position : position + rng.randint(0, 1)] = rng.choices(
                "abcde", k=rng.randint(0, 1)
            )
        texts.append(
            [
                *rng.choices("abcde", k=rng.randint(0, 9)),
                *passage,
                *"e" * rng.randint(0, 2),
            ]
        )
    expected = Counter(
        (doc_id, item_id, len(item), *alignment)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (alignment := reference_alignment(item, text))[0] <= len(item) // 5
    )
    docs_df = create_corpus_df(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = create_corpus_df(
        spark, list(enumerate(map(" ".join, items))), ITEM_COLUMNS
    )
    assert len(expected) > 100
    assert collect_row_counts(find_contamination(docs_df, benchmark_df)) == expected
    assert (
        collect_row_counts(
            find_contamination(docs_df, benchmark_df, MatchingConfig(block_bytes=120))
        )
        == expected
    )


def find_candidate_items(items, texts):
    index = decontamination._PieceIndex(
        pa.table({"item_id": range(len(items)), "text": items}), MatchingConfig()
    )
    terms, offsets, _ = decontamination._hash_terms(EncodedWords.of(pa.array(texts)))
    return {item for item, _, _ in index.regions(terms, offsets)}


def test_common_phrase_does_not_produce_spurious_candidates():
    items = [
        f"which of the following is {generate_text(seed, 25)}" for seed in range(500)
    ]
    texts = [
        f"which of the following is {generate_text(seed, 40)}"
        for seed in range(500, 1000)
    ]
    assert find_candidate_items(
        items, [*texts, replace_random_words(items[7], 1, 6)]
    ) == {7}


def test_peak_memory_is_bounded_with_ten_million_index_hits():
    tracemalloc.start()
    try:
        assert find_candidate_items(["la " * 50] * 40, ["la " * 25_000]) == set(
            range(40)
        )
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_handles_normalization_edits_and_edge_cases(spark):
    item = f"{generate_text(1, 29)} straße"
    chinese = "这是一个用来测试的没有空格的句子"
    rows = [
        (1, f"{generate_text(2, 20_000)} {item}"),
        (2, item.upper().replace(" ", ",\n")),
        (3, replace_random_words(item, 1, 6)),
        (4, replace_random_words(item, 2, 7)),
        (5, " ".join(item.split()[:15])),
        (6, " ".join(item.split()[15:])),
        (7, f"前文{chinese}。后文"),
        (8, "the answer is yes"),
        (None, item),
        *EDGE_CASE_ROWS,
    ]
    items = [(1, item), (None, chinese), (2, "yes"), (3, None), (4, "")]
    docs_df = create_corpus_df(spark, rows, n_partitions=1)
    benchmark_df = create_corpus_df(spark, items, ITEM_COLUMNS)
    actual = collect_row_counts(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_id", "n_edits"
    )
    assert actual == Counter(
        [(1, 1, 0), (2, 1, 0), (3, 1, 6), (7, None, 0), (None, 1, 0)]
    )
    clean_df = create_corpus_df(
        spark, [rows[3], rows[4], rows[5], rows[7], *EDGE_CASE_ROWS]
    )
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_row_counts(clean_df)


def test_benchmark_leaks_finds_all_exact_matches_with_few_extras(spark, sample):
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for doc in sample["documents"]
        for item in sample["benchmark"]
        if item["text"] in doc["text"]
    }
    actual = set(
        collect_row_counts(benchmark_leaks(spark, sample.folder), "doc_id", "item_id")
    )
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        create_corpus_df(spark, []),
        create_corpus_df(spark, [(1, generate_text(1, 20))], ITEM_COLUMNS),
    ).isEmpty()
    assert find_contamination(
        create_corpus_df(spark, EDGE_CASE_ROWS),
        create_corpus_df(spark, [], ITEM_COLUMNS),
    ).isEmpty()
