"""Flat array representation of the words in a batch of texts, so that operators avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from flawmill.llm.arrays import list_array, lengths_to_offsets, concat_ranges, to_bytes

# Word delimiters: space and the control characters from tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
# Half-open ranges of word positions within one text.
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` consists of ``distinct[ids[offsets[i]:offsets[i + 1]]]``. A *position* is an index into ``ids``.
    """

    distinct: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> EncodedWords:
        """Split texts on whitespace and dictionary-encode the words. Texts must not be null."""
        word_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
        encoded = word_lists.values.filter(is_non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of the text containing each position."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the word at each position. Unlike ``ids``, hashes are stable across batches."""
        return hash_words(self.distinct)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all windows of ``width`` words that fit within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))

    def total(
        self, values: np.ndarray | None = None, at: np.ndarray | slice = np.s_[:]
    ) -> np.ndarray:
        """Sum ``values``, one for each position in ``at``, per text. Count the positions if ``values`` is omitted."""
        return np.bincount(self.owners[at], values, len(self.lengths))

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Join the words in each position range with single spaces."""
        selected_words = self.distinct.take(self.ids[concat_ranges(starts, lengths)])
        return pc.binary_join(
            list_array(lengths_to_offsets(lengths), selected_words), " "
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted position ranges to one ``SPANS_TYPE`` list per text."""
        text_starts = self.offsets[self.owners[starts]]
        pairs = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return list_array(np.searchsorted(starts, self.offsets), pairs)


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))


def count_bytes_by_class(
    texts: pa.StringArray, byte_classes: Sequence[Iterable[int]]
) -> np.ndarray:
    """Count each text's bytes by disjoint byte class. Return one row per class and a final row for all other bytes."""
    class_lookup = np.full(256, len(byte_classes), np.uint8)
    for class_index, members in enumerate(byte_classes):
        class_lookup[list(members)] = class_index
    data, offsets = to_bytes(texts)
    class_ids_per_text = np.split(class_lookup[data], offsets[1:-1])
    return np.stack(
        [
            np.bincount(class_ids, minlength=len(byte_classes) + 1)
            for class_ids in class_ids_per_text
        ],
        axis=1,
    )


def count_lines_and_duplicates(texts: pa.StringArray) -> np.ndarray:
    """Return two rows of per-text counts: non-blank lines, and those that duplicate an earlier line."""
    non_blank_lines = (
        [line for line in text.split("\n") if line.strip(WHITESPACE)]
        for text in texts.to_pylist()
    )
    return np.array(
        [(len(lines), len(lines) - len(set(lines))) for lines in non_blank_lines],
        np.int64,
    ).T
