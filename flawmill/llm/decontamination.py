"""Detect benchmark contamination in documents using approximate matching.

An item of m words may differ from a passage by k = floor(m * error rate) word insertions, deletions or
substitutions. If it is split into k + 1 pieces, at least one is unchanged, so exact hits on pieces find every such
passage. Myers' bit-parallel edit distance then verifies the words around each hit.

The benchmark is broadcast in bounded-size blocks, so documents are never shuffled. A common phrase may be a piece
of many items and occur in many documents, so a lossless prefilter keeps only the items that share enough word
trigrams with the current batch of documents. Their hits are then enumerated in bounded-size batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, size, xxhash64

from flawmill.llm.arrays import (
    merge_overlapping_spans,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    hash_windows,
)
from flawmill.llm.tasks import select_documents, apply_text_udf, text_column
from flawmill.llm.words import EncodedWords

_MATCHES_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(("item_id", "item_words", "n_edits", "end_word"), pa.int64())
    )
)
# Anything but letters, digits and combining marks separates terms, and each Chinese character is a term.
_TERM_DELIMITER_PATTERN = r"[^\pL\pN\pM]+|(\p{Han})"
# N-gram length in terms, which is also the most n-grams that a single edit can affect.
_NGRAM_TERMS = 3
_HITS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class MatchingConfig:
    """Matching parameters. ``block_bytes`` limits the benchmark text per broadcast and does not affect results."""

    error_rate: float = 0.2
    # Shorter items, such as bare answers, are skipped because they occur in clean text by chance.
    min_item_words: int = 8
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_item_words < 1:
            raise ValueError(
                "The error rate must lie in [0, 1), and an item needs at least one word."
            )


DEFAULT_MATCHING_CONFIG = MatchingConfig()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = DEFAULT_MATCHING_CONFIG,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``item_id``, ``item_words``, ``n_edits`` (the minimum edit distance to a passage)
    and ``end_word`` (the word offset of the end of the first such passage). Case, punctuation and line breaks
    are ignored. Null and empty texts in either input never match, and duplicate rows produce duplicate matches.
    Null ids are preserved, other columns are ignored, and the result is empty if either input is empty.
    """
    texts_df = select_documents(docs)
    match_dfs = (
        texts_df.select("doc_id", inline(matches))
        for matches in _iter_block_matches(benchmark, config)
    )
    return reduce(DataFrame.unionByName, match_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = DEFAULT_MATCHING_CONFIG,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    for matches in _iter_block_matches(benchmark, config):
        docs = docs.filter(size(matches) == 0)
    return docs


def find_closest_passage(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the item's minimum edit distance to any passage of the text, and the first such passage's end offset.

    Each column of the distance matrix is encoded as two bitmasks: its positive and negative vertical deltas.
    """
    match_masks: dict[int, int] = {}
    for row, term in enumerate(item):
        match_masks[term] = match_masks.get(term, 0) | 1 << row
    all_rows_mask = (1 << len(item)) - 1
    last_row_mask = 1 << (len(item) - 1)
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(item)
    best = (distance, 0)
    for end, term in enumerate(text, 1):
        match_mask = match_masks.get(term, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & all_rows_mask
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & all_rows_mask
        best = min(best, (distance, end))
    return best


class _PieceIndex:
    """A hash index over the pieces of one block of benchmark items."""

    def __init__(self, items: pa.Table, config: MatchingConfig) -> None:
        self.item_ids = items["item_id"].to_pylist()
        self.terms, self.offsets, _ = _hash_terms(
            EncodedWords.of(items["text"].cast(pa.string()).combine_chunks())
        )
        self.lengths = np.diff(self.offsets)
        self.budgets = (self.lengths * config.error_rate + 1e-9).astype(np.int64)

        n_pieces = np.where(self.lengths >= config.min_item_words, self.budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        start, end = (
            self.lengths[item_idx] * boundary // n_pieces[item_idx]
            for boundary in (piece_idx, piece_idx + 1)
        )
        self.widths = np.unique(end - start).tolist()
        hashes = np.empty(len(item_idx), np.uint64)
        for width in self.widths:
            has_width = end - start == width
            hashes[has_width] = hash_windows(self.terms, width)[
                self.offsets[item_idx[has_width]] + start[has_width]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = item_idx[order]
        self.places = start[order]
        self.sieve = _HashPrefilter(hashes)

    def regions(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, start, end) for the candidate term ranges around piece hits."""
        stride = len(terms) + 1
        for piece_idx, hit_positions in self._hits(terms):
            item_idx = self.items[piece_idx]
            text_idx = np.searchsorted(offsets, hit_positions, "right") - 1
            aligned_starts = hit_positions - self.places[piece_idx]
            max_edits = self.budgets[item_idx]
            starts = item_idx * stride + np.maximum(
                aligned_starts - max_edits, offsets[text_idx]
            )
            ends = item_idx * stride + np.minimum(
                aligned_starts + self.lengths[item_idx] + max_edits,
                offsets[text_idx + 1],
            )
            order = np.argsort(starts)
            starts, ends = merge_overlapping_spans(starts[order], ends[order])
            yield from zip(
                *(
                    array.tolist()
                    for array in (*np.divmod(starts, stride), ends % stride)
                ),
                strict=True,
            )

    def _hits(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield piece indices and their hit positions in bounded-size batches, ordered by item."""
        hashes, positions = self._likely_windows(terms)
        distinct_hashes = hashes[mark_run_starts(hashes)]
        pieces = concat_ranges(*_find_equal_ranges(self.hashes, distinct_hashes))
        pieces = pieces[np.argsort(self.items[pieces])]
        items, n_pieces = np.unique(self.items[pieces], return_counts=True)
        pieces = pieces[np.repeat(self._could_match(items, terms), n_pieces)]
        first_hit, n_hits = _find_equal_ranges(hashes, self.hashes[pieces])
        split_points = np.flatnonzero(
            mark_run_starts(lengths_to_offsets(n_hits)[:-1] // _HITS_PER_BATCH)
        )[1:]
        for batch in np.split(np.arange(len(pieces)), split_points):
            yield np.repeat(pieces[batch], n_hits[batch]), positions[
                concat_ranges(first_hit[batch], n_hits[batch])
            ]

    def _likely_windows(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and positions of the windows that pass the prefilter, sorted by hash."""
        hashes = np.empty(0, np.uint64)
        positions = np.empty(0, np.int64)
        for width in self.widths:
            windows = hash_windows(terms, width)
            candidates = np.flatnonzero(self.sieve.may_hold(windows))
            hashes = np.append(hashes, windows[candidates])
            positions = np.append(positions, candidates)
        order = np.argsort(hashes)
        return hashes[order], positions[order]

    def _could_match(self, items: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return a mask of items whose edit budget could account for their n-grams missing from ``terms``."""
        lengths = self.lengths[items]
        n_ngrams = np.maximum(lengths - _NGRAM_TERMS + 1, 0)
        ngrams = hash_windows(
            self.terms[concat_ranges(self.offsets[items], lengths)], _NGRAM_TERMS
        )
        is_missing = ~_HashPrefilter(hash_windows(terms, _NGRAM_TERMS)).may_hold(
            ngrams[concat_ranges(lengths_to_offsets(lengths)[:-1], n_ngrams)]
        )
        return (
            np.diff(lengths_to_offsets(is_missing)[lengths_to_offsets(n_ngrams)])
            <= _NGRAM_TERMS * self.budgets[items]
        )


class _HashPrefilter:
    """A membership filter on the low bits of hashes, with no false negatives and a false positive rate below 1/16."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._mask = (1 << (16 * len(hashes)).bit_length()) - 1
        self._taken = np.zeros(self._mask + 1, bool)
        self._taken[hashes.view(np.int64) & self._mask] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._taken[hashes.view(np.int64) & self._mask]


def _find_equal_ranges(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each key in ``sorted_values``."""
    starts = np.searchsorted(sorted_values, keys)
    return starts, np.searchsorted(sorted_values, keys, "right") - starts


def _iter_block_matches(
    benchmark: DataFrame, config: MatchingConfig
) -> Iterator[Column]:
    items_df = benchmark.select(
        col("item_id").cast("bigint").alias("item_id"), text_column().alias("text")
    )
    n_bytes = items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / config.block_bytes)
    for block_idx in range(n_blocks):
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        )
        index = benchmark.sparkSession.sparkContext.broadcast(
            _PieceIndex(block_df.toArrow(), config)
        )
        yield apply_text_udf(partial(_match_texts, index), _MATCHES_TYPE)


def _hash_terms(words: EncodedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the case-folded terms, and the term offsets of each text and each word."""
    case_folded = pc.replace_substring(pc.utf8_lower(words.distinct), "ß", "ss")
    terms = EncodedWords.of(
        pc.replace_substring_regex(case_folded, _TERM_DELIMITER_PATTERN, r" \1 ")
    )
    term_counts = terms.lengths[words.ids]
    word_term_offsets = lengths_to_offsets(term_counts)
    return (
        terms.hashes()[concat_ranges(terms.offsets[words.ids], term_counts)],
        word_term_offsets[words.offsets],
        word_term_offsets,
    )


def _match_texts(shared: Broadcast[_PieceIndex], texts: pa.StringArray) -> pa.ListArray:
    index = shared.value
    words = EncodedWords.of(texts)
    terms, offsets, word_term_offsets = _hash_terms(words)
    matches_by_text: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
    for item_idx, start, end in index.regions(terms, offsets):
        item_terms = index.terms[
            index.offsets[item_idx] : index.offsets[item_idx + 1]
        ].tolist()
        region = terms[start:end].tolist()
        # Most hits are common phrases, so skip regions that are missing too many of the item's terms.
        if len(set(item_terms).difference(region)) > index.budgets[item_idx]:
            continue
        n_edits, passage_end = find_closest_passage(item_terms, region)
        text_idx = np.searchsorted(offsets, start, "right") - 1
        if n_edits <= index.budgets[item_idx]:
            end_word = (
                np.searchsorted(word_term_offsets, start + passage_end)
                - words.offsets[text_idx]
            )
            match = (index.item_ids[item_idx], len(item_terms), n_edits, end_word)
            matches_by_text[text_idx][item_idx] = min(
                matches_by_text[text_idx].get(item_idx, match), match
            )
    return pa.array(
        [list(matches.values()) for matches in matches_by_text], _MATCHES_TYPE
    )
