"""Test the classifier's components against their mathematical definitions, and the full model on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from flawmill.llm.quality_classifier import (
    FourierFeatureMap,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
    extract_text_features,
)
from flawmill.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    collect_row_counts,
)

# Synthetic corpus in which every third document is low quality.
ROWS = [
    (
        n,
        (
            generate_text(n, 60 + n)
            if n % 3
            else generate_text(n, 60).replace(" ", "### ")
        ),
    )
    for n in range(90)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(60)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 3))
    features = FourierFeatureMap(np.zeros(3), rng.normal(size=(3, 20_000)))(points)
    assert features @ features.T == pytest.approx(
        np.exp(-np.square(points[:, None] - points).sum(axis=2) / 2), abs=0.03
    )


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(2)
    scores = np.arange(30.0)
    counts = rng.integers(1, 9, 30)
    positives = rng.binomial(counts, scores / 30)
    expected = [
        max(
            min(
                positives[start:end].sum() / counts[start:end].sum()
                for end in range(i + 1, 31)
            )
            for start in range(i + 1)
        )
        for i in range(30)
    ]
    assert np.interp(
        scores, *fit_isotonic_regression(scores, counts, positives)
    ) == pytest.approx(expected)


def test_fit_solves_ridge_normal_equations_with_edge_case_rows(spark):
    docs_df = create_corpus_df(spark, ROWS + EDGE_CASE_ROWS)
    model = fit_quality_model(
        docs_df,
        labels(spark, [*LABELS, LABELS[0], (None, 1), (61, None), (62, 7), (500, 0)]),
    )
    features = model.features(
        extract_text_features(pa.array([text for _, text in ROWS[:60]]))
    )
    targets = np.array([label for _, label in LABELS]) - 2 / 3
    assert (features.T @ features + 0.1 * np.eye(256)) @ model.weights == pytest.approx(
        features.T @ targets, abs=1e-8
    )
    scores = list(collect_row_counts(score_quality(docs_df, model)).elements())
    assert len(scores) == len(ROWS + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert (
        all((scores_by_id[n] >= 0.7) == (n % 3 > 0) for n in range(60, 90))
        and scores_by_id[9001] == scores_by_id[9002]
    )


def test_handles_single_class_missing_labels_and_empty_input(spark):
    docs_df = create_corpus_df(spark, ROWS[:9])
    empty_df = create_corpus_df(spark, [])
    assert set(
        collect_row_counts(
            score_quality(docs_df, fit_quality_model(docs_df, labels(spark, [(1, 1)]))),
            "score",
        )
    ) == {(1.0,)}
    empty_model = fit_quality_model(empty_df, labels(spark, []))
    assert set(collect_row_counts(score_quality(docs_df, empty_model), "score")) == {
        (0.5,)
    }
    assert score_quality(empty_df, empty_model).isEmpty()


def test_job_predicts_held_out_labels(spark, large):
    scored_by_id = {
        row.doc_id: row for row in quality_scores(spark, large.folder).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored_by_id.items()
    )
    for label in (0, 1):
        class_rows = [
            scored_by_id[row["doc_id"]]
            for row in large["labels"]
            if row["quality"] == label
        ]
        assert (
            np.mean([row.predicted == label for row in class_rows if row.held_out])
            > 0.96
        )
