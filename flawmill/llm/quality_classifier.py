"""Document quality classifier: kernel ridge regression on text features, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel, so fitting only needs fixed-size normal equations,
summed across partitions. Calibration is fitted on leave-one-out scores, which have a closed form for ridge
regression. Both steps therefore use every labelled row, with no sampling.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from flawmill.llm.arrays import mark_run_starts
from flawmill.llm.tasks import (
    Batches,
    select_documents,
    apply_text_udf,
    sum_over_partitions,
)
from flawmill.llm.words import (
    WHITESPACE,
    EncodedWords,
    count_bytes_by_class,
    count_lines_and_duplicates,
)
from flawmill.operators.frames import checkpoint_and_free

# Byte classes whose proportions are used as features: lowercase and non-ASCII, uppercase, digits, whitespace,
# sentence punctuation, and exclamation/question marks. All remaining bytes form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    WHITESPACE.encode(),
    b".,;:",
    b"!?",
)
N_TEXT_FEATURES = len(_BYTE_CLASSES) + 9
# Ridge scores are binned on this grid for calibration.
_CALIBRATION_GRID = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class FourierFeatureMap:
    """Standardises inputs and maps them to Fourier features whose inner products approximate a Gaussian kernel."""

    mean: np.ndarray
    frequencies: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        angles = (features - self.mean) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, a few kilobytes in size. ``levels`` holds P(label = 1) at each ridge score in ``knots``."""

    features: FourierFeatureMap
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self) -> Column:
        """Return the probability that a row's ``text`` has label 1. Null text is treated as empty."""

        def predict_proba(texts: pa.StringArray) -> pa.Array:
            ridge_scores = (
                self.base_rate
                + self.features(extract_text_features(texts)) @ self.weights
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.levels))

        return apply_text_udf(predict_proba, pa.float64())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on all documents in ``labels`` (``doc_id``, ``label`` 0 or 1), using text features only.

    ``bandwidth`` is the kernel width in feature standard deviations. Null IDs and labels other than 0 or 1
    are ignored. Multiple labels for one ID are averaged, and each duplicate document counts as an example.
    Null text is treated as empty, and other columns are ignored. If only one class is present, every score
    equals that class's label. With no labelled rows, every score is 0.5.
    """
    label = col("label").cast("double")
    targets_df = (
        labels.filter(label.isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
    )
    # Extracting features for all documents is cheaper than shuffling their text to join with the labels.
    features_col = apply_text_udf(_build_feature_array, pa.list_(pa.float64())).alias(
        "statistics"
    )
    features_df = select_documents(docs).select("doc_id", features_col)
    train_df = checkpoint_and_free(
        features_df.join(targets_df, "doc_id").select("statistics", "label")
    )

    n_rows, n_positive, *moments = sum_over_partitions(
        train_df, _compute_moments, 2 + 2 * N_TEXT_FEATURES
    )
    base_rate = n_positive / n_rows if n_rows else 0.5
    mean, mean_square = np.reshape(moments, (2, -1)) / max(n_rows, 1)
    std = np.sqrt(np.maximum(mean_square - mean**2, 1e-4))
    directions = np.random.default_rng(seed).standard_normal(
        (N_TEXT_FEATURES, n_frequencies)
    )
    feature_map = FourierFeatureMap(mean, directions / (bandwidth * std[:, None]))
    n_dims = 2 * n_frequencies

    def accumulate_normal_equations(batches: Batches) -> np.ndarray:
        total = np.zeros((n_dims, n_dims + 1))
        for inputs, targets in map(_get_features_and_labels, batches):
            mapped = feature_map(inputs)
            total += mapped.T @ np.column_stack([mapped, targets - base_rate])
        return total.ravel()

    equations = sum_over_partitions(
        train_df, accumulate_normal_equations, n_dims * (n_dims + 1)
    ).reshape(n_dims, -1)
    # Avoid LU decomposition: it can deadlock in OpenBLAS after a fork, and the process forks to launch the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def bin_leave_one_out_scores(batches: Batches) -> np.ndarray:
        total = np.zeros((2, len(_CALIBRATION_GRID)))
        for inputs, targets in map(_get_features_and_labels, batches):
            mapped = feature_map(inputs)
            leverage = np.sum(mapped @ inverse * mapped, axis=1)
            scores = targets - (targets - base_rate - mapped @ weights) / (1 - leverage)
            bins = np.searchsorted(_CALIBRATION_GRID[:-1], scores)
            total += [
                np.bincount(bins, None, len(_CALIBRATION_GRID)),
                np.bincount(bins, targets, len(_CALIBRATION_GRID)),
            ]
        return total.ravel()

    counts, positives = sum_over_partitions(
        train_df, bin_leave_one_out_scores, 2 * len(_CALIBRATION_GRID)
    ).reshape(2, -1)
    curve = (
        fit_isotonic_regression(_CALIBRATION_GRID, counts, positives)
        if n_rows
        else (np.zeros(1), np.full(1, base_rate))
    )
    return QualityModel(feature_map, base_rate, weights, *curve)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null IDs. Requires no shuffle."""
    return select_documents(docs).select("doc_id", model.score().alias("score"))


def fit_isotonic_regression(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to the positive rate at ascending ``scores`` and return its knots and values.

    Uses the pool adjacent violators algorithm (PAVA). The curve is constant within a pool and linear between pools.
    """
    pools: list[tuple[float, float, float, float]] = []
    for score, count, n_positive in zip(
        scores[counts > 0], counts[counts > 0], positives[counts > 0], strict=True
    ):
        low = score
        while pools and pools[-1][3] * count >= n_positive * pools[-1][2]:
            low, _, prev_count, prev_n_positive = pools.pop()
            count, n_positive = count + prev_count, n_positive + prev_n_positive
        pools.append((low, score, count, n_positive))
    rate_by_knot = {
        knot: n_positive / count
        for low, high, count, n_positive in pools
        for knot in (low, high)
    }
    return np.array(list(rate_by_knot)), np.array(list(rate_by_knot.values()))


def extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Return one feature row per text: text, word and line lengths, repetition ratios and byte class ratios."""
    words = EncodedWords.of(texts)
    byte_counts = count_bytes_by_class(texts, _BYTE_CLASSES)
    n_lines, n_dup_lines = count_lines_and_duplicates(texts)
    n_words = np.maximum(words.lengths, 1)
    n_bytes = byte_counts.sum(axis=0)
    vocab_size = len(words.distinct) + 1

    unigram_keys = words.owners * vocab_size + words.ids
    bigram_starts = words.window_starts(2)
    bigram_keys = (
        unigram_keys[bigram_starts] * vocab_size + words.ids[bigram_starts + 1]
    )
    # The text index is the most significant part of each key, so sorting keeps keys within their text's range.
    ratios = [
        words.total(at=~mark_run_starts(np.sort(unigram_keys))) / n_words,
        words.total(at=bigram_starts[~mark_run_starts(np.sort(bigram_keys))]) / n_words,
        words.total(at=~mark_run_starts(unigram_keys)) / n_words,
        n_dup_lines / np.maximum(n_lines, 1),
        *(byte_counts / np.maximum(n_bytes, 1)),
    ]
    sizes = [
        words.lengths,
        n_lines,
        n_bytes / n_words,
        words.lengths / np.maximum(n_lines, 1),
    ]
    return np.vstack([np.log1p(sizes), np.sqrt(ratios)]).T


def _build_feature_array(texts: pa.StringArray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        extract_text_features(texts).ravel(), N_TEXT_FEATURES
    )


def _get_features_and_labels(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        batch["statistics"].flatten().to_numpy().reshape(-1, N_TEXT_FEATURES),
        batch["label"].to_numpy(),
    )


def _compute_moments(batches: Batches) -> np.ndarray:
    batch_sums = (
        np.r_[len(y), y.sum(), x.sum(axis=0), np.square(x).sum(axis=0)]
        for x, y in map(_get_features_and_labels, batches)
    )
    return sum(batch_sums, np.zeros(2 + 2 * N_TEXT_FEATURES))
