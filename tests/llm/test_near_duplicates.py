"""Test BagMinHash against weighted Jaccard similarity, and clustering against an all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flawmill.llm.bag_minhash import ShingleBags
from flawmill.llm.near_duplicates import (
    SimilarityConfig,
    classify_near_duplicates,
    drop_near_duplicates,
)
from flawmill.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    create_corpus_df,
    generate_text,
    find_similarity_clusters,
    collect_row_counts,
)


def expected_clusters(rows):
    return Counter(
        (
            doc_id,
            min((rows[n][0] for n in members if rows[n][0] is not None), default=None),
            len(members),
        )
        for (doc_id, _), members in zip(
            rows, find_similarity_clusters(rows), strict=True
        )
    )


@pytest.mark.parametrize(
    "counts",
    [
        ((1, 1, 0), (0, 1, 1)),
        ((3, 0, 0), (5, 0, 0)),
        ((100, 7, 1), (77, 12, 0)),
        ((1000, 1, 1), (1, 1, 1)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(counts):
    texts = [
        "".join(f"{word} " * n for word, n in zip("abc", word_counts, strict=True))
        for word_counts in counts
    ]
    first, second = ShingleBags.of(pa.array(texts), 1).signatures(20_000)
    assert np.mean(first == second) == pytest.approx(
        np.min(counts, 0).sum() / np.max(counts, 0).sum(), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1, 300), "", generate_text(2, 7) * 40]
    batch_signatures = ShingleBags.of(pa.array(texts), 5).signatures(64)
    assert np.array_equal(
        batch_signatures,
        np.vstack(
            [ShingleBags.of(pa.array([text]), 5).signatures(64) for text in texts]
        ),
    )


def test_clusters_match_all_pairs_reference_with_small_tiles(spark):
    base_text = generate_text(1, 100)
    boilerplate = generate_text(2, 80)
    window_words = generate_text(3, 200).split()
    texts = [
        *(replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(60)),
        *(f"{boilerplate} {generate_text(100 + n, 1 + n // 2)}" for n in range(60)),
        *(" ".join(window_words[start : start + 94]) for start in range(0, 100, 10)),
        *[generate_text(4, 50)] * 70,
        *(generate_text(5, n_words) for n_words in (44, 54, 68)),
        *("tick tock " * n for n in (50, 55, 200)),
        generate_text(4, 50).upper().replace(" ", "\n"),
        "too short",
        "too  short",
        "too short too",
    ]
    rows = [
        *zip(range(len(texts), 0, -1), texts, strict=True),
        *EDGE_CASE_ROWS,
        (None, base_text),
    ]
    clusters_df = classify_near_duplicates(
        create_corpus_df(spark, rows), SimilarityConfig(tile_shingles=4_000)
    )
    assert collect_row_counts(clusters_df) == expected_clusters(rows)


def test_finds_pairs_that_do_not_match_bucket_representative(spark):
    """Nearly all documents share every LSH bucket, but each has exactly one near-duplicate."""
    shared_prefix = generate_text(1, 2_000)
    texts = [f"{shared_prefix} {generate_text(10 + n // 2, 30)} {n}" for n in range(40)]
    strict_config = SimilarityConfig(
        threshold=0.99, n_bands=2, band_rows=1, tile_shingles=30_000
    )
    clusters_df = classify_near_duplicates(
        create_corpus_df(spark, list(enumerate(texts))), strict_config
    )
    assert collect_row_counts(clusters_df) == Counter(
        (n, n - n % 2, 2) for n in range(40)
    )


def test_near_duplicate_classes_matches_reference_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample["documents"]]
    expected = Counter((*row, row[0] == row[1]) for row in expected_clusters(rows))
    assert collect_row_counts(near_duplicate_classes(spark, sample.folder)) == expected


def test_dedup_keeps_one_row_per_cluster_with_all_columns(spark):
    base_text = generate_text(1, 200)
    rows = [
        (3, base_text),
        (2, replace_random_words(base_text, 1, 1)),
        (None, base_text),
        *EDGE_CASE_ROWS,
    ]
    retained_rows = [
        rows[1],
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[3],
        EDGE_CASE_ROWS[5],
        *EDGE_CASE_ROWS[7:],
    ]
    assert collect_row_counts(
        drop_near_duplicates(create_corpus_df(spark, rows))
    ) == collect_row_counts(create_corpus_df(spark, retained_rows))


def test_handles_empty_input(spark):
    assert classify_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_dedup_shuffles_rows_once_after_partial_aggregation(spark, capsys):
    docs_df = create_corpus_df(
        spark, [(1, generate_text(1, 30))] * 3 + [(2, generate_text(1, 30))]
    ).select("doc_id", "text")
    deduped_df = drop_near_duplicates(docs_df)
    deduped_df.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert sum("first#" in node for node in shuffles) == 1 and not any(
        "row#" in node for node in shuffles
    )
    assert deduped_df.select("doc_id").collect() == [(1,)]
