"""Test the GRU against finite differences and a token-by-token reference, and the model on held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flawmill.llm.gru import (
    END_ID,
    GRUWeights,
    Trainer,
    compute_gradient,
    compute_log_likelihoods,
    unroll,
)
from flawmill.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from flawmill.llm.plain_sql import UNIGRAM_SCORES_SQL
from flawmill.llm.queries import language_model_scores
from flawmill.llm.tasks import sum_over_partitions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def make_random_network():
    network = GRUWeights.start(np.ones((3, 4)), 5, seed=1)
    return network.over(np.random.default_rng(1).normal(0, 0.6, len(network.flat())))


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def reference_log_probability(network, token_ids):
    """Compute the log probability of one sequence directly from the GRU equations."""
    state, log_prob = np.zeros(network.embedding.shape[1]), 0.0
    for previous_id, token_id in zip([END_ID, *token_ids], token_ids, strict=False):
        input_projection = (
            network.gates_from_input @ network.embedding[previous_id]
            + network.gate_bias[:, 0]
        )
        update, reset, candidate = np.split(input_projection, 3)
        w_update, w_reset, w_candidate = np.split(network.gates_from_state, 3)
        update, reset = (
            1 / (1 + np.exp(-gate))
            for gate in (update + w_update @ state, reset + w_reset @ state)
        )
        state = (1 - update) * state + update * np.tanh(
            candidate + w_candidate @ (reset * state)
        )
        class_id, member_id = divmod(token_id, network.member_bias.shape[1])
        log_prob += math.log(
            softmax(network.class_weights @ state + network.class_bias[:, 0])[class_id]
        )
        log_prob += math.log(
            softmax(
                network.member_weights[class_id] @ state
                + network.member_bias[class_id, :, 0]
            )[member_id]
        )
    return log_prob


def test_hidden_state_persists_within_and_resets_between_sequences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, 12, length), END_ID]
        for length in (0, 150, 3, 70, 0, 33, 90, 64, 31)
    ]
    actual = compute_log_likelihoods(
        network, np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_probability(network, sequence) for sequence in sequences]
    )


def test_backpropagation_matches_finite_differences():
    network = make_random_network()
    batch = np.array([[3, 7, END_ID, 5, 11, END_ID], [1, 1, 9, 4, 2, END_ID]])
    gradient = compute_gradient(
        network, unroll(network, np.roll(batch, 1, axis=1).T, np.zeros((5, 2))), batch.T
    ).flat()

    def loss(delta):
        return -compute_log_likelihoods(
            network.over(network.flat() + delta), batch.ravel(), np.array([3, 3, 6])
        ).sum()

    assert gradient == pytest.approx(
        [(loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(gradient))],
        abs=1e-6,
    )


def test_training_learns_long_range_dependencies():
    sequences = np.array([[1, 5, 5, 5, 2, END_ID], [3, 5, 5, 5, 4, END_ID]], np.uint16)
    initial_network = GRUWeights.start(np.ones((2, 3)), 8, seed=0)
    trainer = Trainer(initial_network, window=16, rate=0.03)
    for seed in range(6):
        trainer.learn(
            sequences[np.random.default_rng(seed).integers(0, 2, 1000)].ravel()
        )
    probabilities = np.exp(
        compute_log_likelihoods(
            initial_network.over(trainer.weights), sequences.ravel(), np.array([6, 6])
        )
    )
    assert probabilities.sum() > 0.9


def test_tree_aggregation_sums_vectors_across_partitions(spark):
    df = spark.range(1000, numPartitions=20)
    total = sum_over_partitions(
        df, lambda batches: np.array([1.0, sum(map(len, batches))]), 2
    )
    assert total.tolist() == [20, 1000]


def test_edge_case_scores_match_reference_when_most_counts_are_joined(spark):
    training_rows = [
        (n, generate_text(n, 80).title()) for n in range(40)
    ] + EDGE_CASE_ROWS
    rows = [
        (100, f"never seen {generate_text(3, 20)}"),
        *training_rows[:3],
        *EDGE_CASE_ROWS[:-1],
        (101, generate_text(9005, 3_000)),
    ]
    model = train_language_model(
        create_corpus_df(spark, training_rows),
        TrainingConfig(n_classes=4, class_size=5, max_common_words=60),
    )
    lexicon = model.lexicon.value
    vocab_words = lexicon.common_words.to_pylist()[: lexicon.n_own]
    suffixes = lexicon.endings.to_pylist()

    def tokenize(text):
        return [*(word.encode().lower().decode() for word in split_words(text)), ""]

    def get_token_id(token):
        if token in ("", *vocab_words):
            return ["", *vocab_words].index(token)
        return 1 + len(vocab_words) + [*suffixes, token[-2:]].index(token[-2:])

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    totals_by_id = Counter(
        range(1 + len(vocab_words), 2 + len(vocab_words) + len(suffixes))
    )
    for token, count in counts.items():
        totals_by_id[get_token_id(token)] += count + 1
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokenize(text)),
            "n_known": sum(token in counts for token in tokenize(text)),
            "base_score": sum(
                math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
                for t in tokenize(text)
            ),
        }
        for doc_id, text in rows
    ]
    expected_scores = [
        reference_log_probability(
            model.network, list(map(get_token_id, tokenize(text)))
        )
        / math.log(10)
        + sum(
            math.log10((counts[token] + 1) / totals_by_id[get_token_id(token)])
            for token in tokenize(text)
        )
        for _, text in rows
    ]
    scored_df = score_documents(create_corpus_df(spark, rows), model)
    assert 0 < len(lexicon.common_words) <= 60
    assert_same_rows(scored_df.drop("score"), expected)
    assert sorted(row.score for row in scored_df.collect()) == pytest.approx(
        sorted(expected_scores), rel=1e-4
    )


def test_scoring_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample
):
    scored_rows = rows_of(language_model_scores(spark, sample.folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2)
        for row in scored_rows
    )
    assert (
        np.mean(
            [row["score"] > row["base_score"] for row in scored_rows if row["held_out"]]
        )
        > 0.9
    )
    training_ids = pa.table(
        {"doc_id": [row["doc_id"] for row in scored_rows if not row["held_out"]]}
    )
    unigram_rows = [
        {name: row[name] for name in row.keys() - {"score", "held_out"}}
        for row in scored_rows
    ]
    assert_same_rows(
        unigram_rows, run_sql(sample.folder, UNIGRAM_SCORES_SQL, training=training_ids)
    )


def test_handles_empty_input(spark):
    model = train_language_model(create_corpus_df(spark, []))
    assert score_documents(create_corpus_df(spark, []), model).isEmpty()
    row = score_documents(create_corpus_df(spark, [(1, "a b")]), model).first()
    assert row[:4] == (1, 3, 0, 0.0) and row.score == pytest.approx(
        3 * math.log10(0.5), abs=0.1
    )
