"""Train a recurrent language model on a corpus and compute the total log likelihood of each document.

A document is tokenized into ASCII-lowercased words followed by an end token. The full vocabulary grows with the
corpus, so it stays in a DataFrame. The network predicts a fixed number of *units*: the end token, each of the
most frequent words, and two-character suffixes for all other words. Words that map to the same unit split its
probability by their smoothed counts:

    P(word | history) = P(unit | history) * (word count + 1) / (sum of (word count + 1) over the unit + 1)

The final 1 reserves probability mass for out-of-vocabulary words. Training runs for one epoch, split into rounds:
each partition trains its own replica of the network on the round's documents, and the weights are then averaged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    xxhash64,
    zeroifnull,
)

from flawmill.llm.arrays import list_array, lengths_to_offsets
from flawmill.llm.gru import END_ID, GRUWeights, Trainer, compute_log_likelihoods
from flawmill.llm.tasks import (
    Batches,
    select_documents,
    map_slices,
    slice_batches,
    sum_over_partitions,
)
from flawmill.llm.words import EncodedWords, hash_words
from flawmill.operators.frames import checkpoint_and_free, materialise_with_stats

# Words are never empty, so the empty string can represent the end token in the counts table.
END_TOKEN = ""
_SUFFIX_CHARS = 2
_MAX_COMMON_WORD_BYTES = 64
_SLOTS_PER_WORD = 16
# Larger slices improve pre-aggregation when counting and fill more lanes when scoring.
_COUNTING_BYTES = 16 << 20
_SCORING_BYTES = 32 << 20
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "n": pa.int64()})
_SCORES_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "n_tokens", "n_known"), pa.int64())
    | {
        "log_counts": pa.float64(),
        "log_units": pa.float64(),
        "rare_words": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training schedule. By default, training and scoring each take about two microseconds per token."""

    state_size: int = 16
    n_classes: int = 16
    class_size: int = 32
    window: int = 16
    # (cumulative fraction of documents, learning rate) for each round. Replicas diverge
    # fastest early in training, so the first rounds are short.
    rounds: tuple[tuple[float, float], ...] = (
        (1 / 16, 0.03),
        (1 / 4, 0.015),
        (1.0, 0.006),
    )
    # Maximum number of words whose counts are broadcast; the rest are joined. Does not affect the counts.
    max_common_words: int = 1 << 18
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class Vocabulary:
    """The bounded subset of the vocabulary that is broadcast to every task.

    Units are the end token, the first ``n_own`` common words, the suffixes in ``endings``, and a fallback unit.
    ``unit_totals`` holds the denominators of the formula in the module docstring.
    """

    common_words: pa.StringArray
    common_counts: np.ndarray
    n_own: int
    endings: pa.StringArray
    unit_totals: np.ndarray

    def units(self, words: EncodedWords) -> np.ndarray:
        """Encode the texts as unit ids, appending ``END_ID`` to each text."""
        word_idx = pc.index_in(
            words.distinct, value_set=self.common_words[: self.n_own]
        )
        suffix_idx = pc.index_in(
            pc.utf8_slice_codeunits(words.distinct, -_SUFFIX_CHARS),
            value_set=self.endings,
        )
        unit_ids = (
            pc.coalesce(
                word_idx, pc.add(suffix_idx.fill_null(len(self.endings)), self.n_own)
            ).to_numpy()
            + 1
        )
        return np.insert(
            unit_ids.astype(np.uint16)[words.ids], words.offsets[1:], END_ID
        )

    def counts(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's count, or 0 if it needs a join. Hash matches are verified by string comparison."""
        if not len(self.common_words):
            return np.zeros(len(words), np.int64)
        entries = self._entries.take(self._slots(words))
        return self.common_counts[entries] * np.asarray(
            pc.equal(self.common_words.take(entries), words)
        )

    @cached_property
    def _entries(self) -> np.ndarray:
        """Index of the most frequent word in each hash slot. Other colliding words fall back to the rare-word join."""
        slots, first_indices = np.unique(
            self._slots(self.common_words), return_index=True
        )
        entries = np.zeros(_SLOTS_PER_WORD * len(self.common_words), np.int32)
        entries[slots] = first_indices
        return entries

    def _slots(self, words: pa.StringArray) -> np.ndarray:
        return (
            hash_words(words) % np.uint64(_SLOTS_PER_WORD * len(self.common_words))
        ).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds each distinct training token (``word``) and its frequency (``n``)."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Broadcast[Vocabulary]
    network: GRUWeights


def train_language_model(
    docs: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageModel:
    """Count words and train on the full text of every row, including duplicates. Null text is treated as empty.

    Word counts are exact. As with any parameter averaging, the weights depend on how the rows are partitioned.
    Empty input yields a model with no known words that rates a word and the end token about equally likely.
    """
    if not 4 <= config.n_classes * config.class_size < 1 << 16:
        raise ValueError("The network needs from 4 to 65,535 units.")
    texts = select_documents(docs)
    partial_counts = map_slices(
        texts.select("text"), _count_words, _WORD_COUNTS_SCHEMA, _COUNTING_BYTES
    )
    # Each slice is already pre-aggregated, so repartition first to avoid a redundant map-side aggregation.
    partial_counts = partial_counts.repartition("word")
    counts = materialise_with_stats(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
        checkpoint_and_free,
        n=F.sum("n"),
    )
    n_tokens = counts.totals["n"] or 0
    lexicon = _build_vocabulary(counts.rows, n_tokens + counts.n_rows, config)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    unit_counts = np.zeros((config.n_classes, config.class_size))
    unit_counts.ravel()[: len(lexicon.unit_totals)] = lexicon.unit_totals
    network = GRUWeights.start(unit_counts, config.state_size, config.seed)
    sample_key = pmod(xxhash64("doc_id", octet_length("text")), lit(1 << 20)) / (
        1 << 20
    )
    lower_bound = 0.0
    for upper_bound, rate in config.rounds:
        round_texts = texts.filter(
            (sample_key >= lower_bound) & (sample_key < upper_bound)
        ).select("text")
        lower_bound = upper_bound
        train = partial(
            _train_partition, broadcast_lexicon, network, config.window, rate
        )
        weighted_sum = sum_over_partitions(round_texts, train, 1 + len(network.flat()))
        if weighted_sum[0]:
            network = network.over(
                (weighted_sum[1:] / weighted_sum[0]).astype(np.float32)
            )
    return LanguageModel(
        counts.rows, n_tokens, counts.n_rows, broadcast_lexicon, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each document.

    ``score`` is the model's log10 probability of the full text, including the end token. ``base_score`` is a
    baseline from an add-one smoothed unigram model with the same counts. Null or empty text is scored as just the
    end token. Duplicate rows and null ids are scored normally, other columns are ignored, and empty input yields
    empty output.

    Common words, which include all hot keys, are looked up map-side. Only rare words are shuffled.
    """
    scored = map_slices(
        select_documents(docs),
        partial(_score_batch, model.lexicon, model.network),
        _SCORES_SCHEMA,
        _SCORING_BYTES,
    )
    scored = checkpoint_and_free(
        scored.withColumn("row", monotonically_increasing_id())
    )
    rare_word_stats = (
        scored.select("row", explode("rare_words").alias("word"))
        .join(model.counts.hint("merge"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("n") + 1)).alias("rare_logs"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("rare_logs")
    return scored.join(rare_word_stats.hint("merge"), "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * log10(lit(model.n_tokens + model.n_distinct + 1))
        ).alias("base_score"),
        (log_counts + col("log_units")).alias("score"),
    )


def _count_words(batch: pa.RecordBatch) -> list:
    words = EncodedWords.of(pc.ascii_lower(batch["text"]))
    counts = np.bincount(words.ids, minlength=len(words.distinct))
    return [
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        np.append(counts, len(batch)),
    ]


def _build_vocabulary(
    counts: DataFrame, smoothed_total: int, config: TrainingConfig
) -> Vocabulary:
    n_units = config.n_classes * config.class_size
    max_words = config.max_common_words
    is_end = col("word") == END_TOKEN
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    # Derive a frequency cutoff from the histogram to avoid collecting every partition's top-k words on one node.
    histogram = (
        counts.filter(is_short)
        .groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(max_words + 1)
        .collect()
    )
    cumulative_counts = accumulate(row["count"] for row in histogram)
    cutoff = next(
        (
            row["n"]
            for row, total in zip(histogram, cumulative_counts, strict=True)
            if total > max_words
        ),
        0,
    )
    selected = counts.filter(is_end | (is_short & (col("n") > cutoff))).toArrow()
    n_end_tokens = sum(selected.filter(pc.field("word") == END_TOKEN)["n"].to_pylist())
    common = selected.filter(pc.field("word") != END_TOKEN).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    words = common["word"].cast(pa.string()).combine_chunks()
    word_counts = common["n"].to_numpy()

    n_word_units = min(len(words), n_units // 2 - 1)
    suffixes = (
        counts.filter(~col("word").isin(END_TOKEN, *words[:n_word_units].to_pylist()))
        .groupBy(substring("word", -_SUFFIX_CHARS, _SUFFIX_CHARS).alias("ending"))
        .agg((F.sum(col("n") + 1) + 1).alias("total"))
        .orderBy(desc("total"), "ending")
        .limit(n_units - n_word_units - 2)
        .toArrow()
    )
    totals = np.r_[
        n_end_tokens + 1, word_counts[:n_word_units] + 1, suffixes["total"].to_numpy()
    ]
    totals = np.append(
        totals, smoothed_total + len(suffixes) + 1 - totals.sum() + (n_end_tokens == 0)
    )
    return Vocabulary(
        words,
        word_counts,
        n_word_units,
        suffixes["ending"].cast(pa.string()).combine_chunks(),
        totals,
    )


def _train_partition(
    lexicon: Broadcast[Vocabulary],
    start: GRUWeights,
    window: int,
    rate: float,
    batches: Batches,
) -> np.ndarray:
    """Train on one partition and return its token count, followed by the learned weights scaled by that count."""
    trainer = Trainer(start, window, rate)
    n_tokens = 0
    for batch in slice_batches(batches):
        units = lexicon.value.units(EncodedWords.of(pc.ascii_lower(batch["text"])))
        trainer.learn(units)
        n_tokens += len(units)
    return n_tokens * np.r_[1.0, trainer.weights.astype(np.float64)]


def _score_batch(
    shared: Broadcast[Vocabulary], network: GRUWeights, batch: pa.RecordBatch
) -> list:
    *numeric_arrays, rare_words = zip(
        *(
            _look_up_tokens(shared.value, chunk["text"])
            for chunk in slice_batches([batch])
        ),
        strict=True,
    )
    units, n_tokens, n_known, log_counts, log_totals = map(
        np.concatenate, numeric_arrays
    )
    log_units = (
        compute_log_likelihoods(network, units, n_tokens) / np.log(10) - log_totals
    )
    return [
        batch["doc_id"],
        n_tokens,
        n_known,
        log_counts,
        log_units,
        pa.concat_arrays(rare_words),
    ]


def _look_up_tokens(lexicon: Vocabulary, texts: pa.StringArray) -> tuple:
    """Return the unit ids, per-text token statistics, and the words that have no count in ``lexicon``."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    units = lexicon.units(words)
    n_tokens = words.lengths + 1
    counts = lexicon.counts(words.distinct)
    log_totals = np.add.reduceat(
        np.log10(lexicon.unit_totals).take(units), lengths_to_offsets(n_tokens)[:-1]
    )
    log_counts = words.total(np.log10(counts + 1).take(words.ids)) + np.log10(
        lexicon.unit_totals[END_ID]
    )
    rare_indices = np.flatnonzero((counts == 0).take(words.ids))
    rare_offsets = np.searchsorted(rare_indices, words.offsets)
    n_known = words.lengths - np.diff(rare_offsets) + (lexicon.unit_totals[END_ID] > 1)
    rare_words = list_array(rare_offsets, words.distinct.take(words.ids[rare_indices]))
    return units, n_tokens, n_known, log_counts, log_totals, rare_words
