"""Quality rules that filter out repetitive documents, using a word-level suffix array to detect repeats.

Documents are evaluated within their input partition, with no shuffle. Memory is proportional to the batch size
times the logarithm of the batch's longest repeat.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from flawmill.llm.arrays import (
    is_singleton_run,
    merge_overlapping_spans,
    lengths_to_offsets,
    mark_run_starts,
)
from flawmill.llm.tasks import select_documents, apply_text_udf
from flawmill.llm.words import (
    SPANS_TYPE,
    EncodedWords,
    count_bytes_by_class,
    count_lines_and_duplicates,
)

# Characters typical of markup, tables and spam.
SYMBOLS = b"#*$%&|<>"
# Minimum length, in words, of the repeats counted by the base rule.
SHORT_REPEAT_WORDS = 3

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = pa.struct(
    dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | {"base_failed": pa.bool_(), "kept": pa.bool_()}
    | {
        "covered_fraction": pa.float64(),
        "longest_repeat": pa.int64(),
        "spans": SPANS_TYPE,
    }
)


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds. A document exactly at a threshold is kept. The first two fields are the base rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Shorter phrases recur in ordinary prose, so they do not count towards coverage.
    min_repeat_words: int = 5
    # A header repeated as a footer can cover up to roughly this fraction of a short, valid document.
    max_covered_fraction: float = 0.45
    max_longest_repeat: int = 400


DEFAULT_RULES = RepetitionRules()


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per document with its ``doc_id``, repetition metrics and filter result.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` and ``n_dup_lines`` (non-blank lines
      that duplicate an earlier line);
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence;
    - ``base_failed``: the document has too few words, or too many of them are in repeated trigrams;
    - ``spans``: the union of maximal repeats of at least ``min_repeat_words`` words, as word positions;
      ``covered_fraction``: the fraction of ``word_chars`` in those spans; ``longest_repeat``: length in words.
      Occurrences may overlap;
    - ``kept``: the document passes all rules.

    Null or empty text has all-zero metrics and fails the base rules. Duplicate rows and null IDs are
    evaluated like any other row. Other columns are ignored, and empty input produces empty output.
    """
    return (
        select_documents(docs)
        .select("doc_id", _build_metrics_column(rules).alias("profile"))
        .select("doc_id", "profile.*")
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to the rows that ``evaluate_repetition`` marks as ``kept``, preserving all columns."""
    return docs.filter(_build_metrics_column(rules)["kept"])


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with its predecessor.

    The last symbol must be unique. Uses prefix doubling, re-sorting only the suffixes that are still tied in
    each round. LCP lengths are then derived from the saved ranks, one bit per round.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    ranks = []
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][key_order]
        is_run_start = mark_run_starts(keys[key_order])
        rank = ranks[-1].copy() if ranks else np.empty(size, np.int32)
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~is_singleton_run(is_run_start)]
        keys = (
            rank[suffix_array[tied]] * np.int64(size)
            + rank[suffix_array[tied] + (1 << len(ranks))]
        )
        ranks.append(rank)

    lcp = np.zeros(size, np.int64)
    match_indices = np.flatnonzero(~mark_run_starts(symbols[suffix_array]))
    left = suffix_array[match_indices - 1]
    right = suffix_array[match_indices]
    for power, rank in reversed(list(enumerate(ranks))):
        step = (rank[left] == rank[right]) * (1 << power)
        left, right = left + step, right + step
    lcp[match_indices] = right - suffix_array[match_indices]
    return suffix_array, lcp


def find_longest_repeats(words: EncodedWords) -> np.ndarray:
    """Return the length of the longest word sequence starting at each position that is repeated in the same text.

    This is the depth of the innermost LCP interval containing that position's suffix. Each text gets its own
    symbol range and end sentinel, so a single suffix array covers the whole batch.
    """
    vocab_size = len(words.distinct) + 1
    positions = np.arange(len(words.ids)) + words.owners
    symbols = np.repeat(np.arange(len(words.lengths)) * vocab_size, words.lengths + 1)
    symbols[positions] += words.ids + 1
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return repeat_lengths[positions]


def _build_metrics_column(rules: RepetitionRules) -> Column:
    return apply_text_udf(partial(_compute_metrics, rules), _METRICS_TYPE)


def _compute_metrics(rules: RepetitionRules, texts: pa.StringArray) -> pa.StructArray:
    words = EncodedWords.of(texts)
    repeat_lengths = find_longest_repeats(words)
    # A repeat is maximal unless it is a suffix of the repeat starting one word earlier.
    maximal_starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )

    def merge_repeat_spans(min_words: int) -> tuple[np.ndarray, np.ndarray]:
        span_starts = maximal_starts[repeat_lengths[maximal_starts] >= min_words]
        return merge_overlapping_spans(
            span_starts, span_starts + repeat_lengths[span_starts]
        )

    starts, ends = merge_repeat_spans(SHORT_REPEAT_WORDS)
    n_repeat_words = words.total(ends - starts, starts).astype(np.int64)
    base_failed = (words.lengths < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.lengths
    )

    starts, ends = merge_repeat_spans(rules.min_repeat_words)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.distinct).to_numpy()[words.ids]
    )
    word_chars = np.diff(char_offsets[words.offsets])
    coverage = words.total(
        char_offsets[ends] - char_offsets[starts], starts
    ) / np.maximum(word_chars, 1)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, words.owners[maximal_starts], repeat_lengths[maximal_starts]
    )
    passes_rules = (
        ~base_failed
        & (coverage <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_longest_repeat)
    )

    counts = [
        words.lengths,
        word_chars,
        count_bytes_by_class(texts, [SYMBOLS])[0],
        count_lines_and_duplicates(texts)[1],
        n_repeat_words,
    ]
    columns = [
        *counts,
        base_failed,
        passes_rules,
        coverage,
        longest_repeat,
        words.spans(starts, ends),
    ]
    return pa.StructArray.from_arrays(columns, _METRICS_TYPE.names)
