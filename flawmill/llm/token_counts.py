"""Exact token counts for every prefix of every text, for byte-level BPE tokenizers.

Truncating a text changes the merges at its end, so a prefix's token count cannot be derived from the tokens of the
full text. However, a token sequence is a valid BPE encoding if and only if every adjacent pair is. So of the tokens
ending at byte i, exactly one can follow the last token of the preceding prefix, and
count[i] = count[i - len(token)] + 1.

Persist the counts once; truncation and token budget queries then become lookups.
"""

from __future__ import annotations

import re
from functools import lru_cache, partial
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    get,
    least,
    lit,
    reverse,
    size,
    transform,
    when,
)
from tokenizers.pre_tokenizers import ByteLevel

from flawmill.functions.columns import evaluate_once
from flawmill.llm.arrays import list_array
from flawmill.llm.tasks import select_documents, map_slices
from flawmill.llm.tokenizing import ChunkCache, load_tokenizer, build_probe_text

_OUTPUT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_bytes": pa.int64(), "prefix_tokens": pa.list_(pa.int32())}
)
# Pre-tokens that the byte-level pattern splits in two when their last letter is truncated.
_CONTRACTIONS = frozenset(("'re", "'ve", "'ll"))
_MAX_CACHE_ENTRIES = 1 << 18
_SLICE_BYTES = 4 << 20


def count_prefix_tokens(docs_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for each document.

    ``prefix_tokens[n]`` is the number of tokens that ``tokenizers`` produces for the first n characters alone,
    without added BOS or EOS tokens; each special token in the text counts as one. The count can decrease as n grows.
    Null or empty text gives [0]. Duplicate rows and null ids are processed like any other row, other columns
    are ignored, and empty input gives empty output. No shuffle is required.
    """
    return map_slices(
        select_documents(docs_df),
        partial(_count_batch_prefix_tokens, tokenizer_file),
        _OUTPUT_SCHEMA,
        _SLICE_BYTES,
    )


def prefix_token_count(
    prefix_tokens: Column, n_chars: Column | int | None = None
) -> Column:
    """Return the token count of the text truncated to ``n_chars`` characters, or of the full text by default."""
    last_index = size(prefix_tokens) - 1
    return get(
        prefix_tokens,
        last_index if n_chars is None else least(lit(n_chars), last_index),
    ).cast("bigint")


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens. The budget must be non-negative."""

    def find_last_true_index(within_budget: Column) -> Column:
        return size(within_budget) - array_position(reverse(within_budget), True)

    truncated_length = evaluate_once(
        transform(prefix_tokens, lambda count: count <= budget), find_last_true_index
    )
    return when(
        prefix_token_count(prefix_tokens) <= budget, size(prefix_tokens) - 1
    ).otherwise(truncated_length)


class PrefixTokenCounter:
    """Computes prefix token counts for one tokenizer using dynamic programming."""

    def __init__(self, tokenizer_file: str) -> None:
        tokenizer = load_tokenizer(tokenizer_file)
        unsupported_error = ValueError(
            f"{tokenizer_file} is no plain byte-level BPE tokenizer."
        )
        if tokenizer.normalizer is not None or not isinstance(
            tokenizer.pre_tokenizer, ByteLevel
        ):
            raise unsupported_error
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._tokens = set(tokenizer.get_vocab(with_added_tokens=False))
        self._stems = {
            token[:length] for token in self._tokens for length in range(len(token) + 1)
        }
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._advance = lru_cache(_MAX_CACHE_ENTRIES)(self._find_endings)
        self._fits = lru_cache(_MAX_CACHE_ENTRIES)(self._is_encoding)
        probe = build_probe_text(tokenizer)
        if self.counts(probe)[-1] != len(
            tokenizer.encode(probe, add_special_tokens=False)
        ):
            raise unsupported_error

    def counts(self, text: str) -> list[int]:
        """Return the token counts of the first 0, 1, 2, ... characters."""
        special_match = self._specials.search(text)
        if special_match is None:
            return self._plain_counts(text)
        counts, start = [0], 0
        while special_match is not None:
            # An incomplete special token is tokenized as ordinary text.
            base_count, plain_counts = counts.pop(), self._plain_counts(
                text[start : special_match.end() - 1]
            )
            counts += [
                base_count + count
                for count in (
                    *plain_counts,
                    plain_counts[special_match.start() - start] + 1,
                )
            ]
            start = special_match.end()
            special_match = self._specials.search(text, start)
        return counts[:-1] + [
            counts[-1] + count for count in self._plain_counts(text[start:])
        ]

    def _plain_counts(self, text: str) -> list[int]:
        counts, count_overrides = [0], {}
        for pre_token, (start, end) in self._split(text):
            # The last character of a whitespace run attaches to the next word, unless the text ends at that character.
            if (
                end < len(text)
                and text[end].isspace()
                and len(run := self._split(text[start : end + 1])) == 1
            ):
                count_overrides[len(counts) - 1 + len(run[0][0])] = self._extend(
                    [counts[-1]], run[0][0]
                )[-1]
            self._extend(counts, pre_token)
            if pre_token in _CONTRACTIONS:
                counts[-2] = counts[-3] + 1
        for n_bytes, count in count_overrides.items():
            counts[n_bytes] = count
        if text.isascii():
            return counts
        return [
            counts[n_bytes]
            for n_bytes in accumulate(map(len, map(str.encode, text)), initial=0)
        ]

    def _extend(self, counts: list[int], pre_token: str) -> list[int]:
        """Append the token count after each byte of ``pre_token``, which is encoded as one character per byte."""
        advance, is_valid_pair = self._advance, self._fits
        token_prefix, last_tokens = "", [""]
        for byte in pre_token:
            token_prefix, candidate_tokens = advance(token_prefix + byte)
            for token in candidate_tokens:
                if is_valid_pair(last_tokens[-len(token)], token):
                    counts.append(counts[-len(token)] + 1)
                    last_tokens.append(token)
                    break
            else:
                raise ValueError(
                    "The tokenizer's merges are not in the order in which they build on each other."
                )
        return counts

    def _find_endings(self, tail: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a token prefix, and all suffixes that are tokens, longest first."""
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        return next(filter(self._stems.__contains__, suffixes)), tuple(
            filter(self._tokens.__contains__, suffixes)
        )

    def _is_encoding(self, left: str, right: str) -> bool:
        return [token.value for token in self._merge(left + right)] == (
            [left, right] if left else [right]
        )


@lru_cache(1)
def _get_token_delta_cache(tokenizer_file: str) -> ChunkCache:
    """Return a chunk cache of per-character token count deltas."""
    counter = PrefixTokenCounter(tokenizer_file)

    def compute_deltas(chunk: str) -> list[int]:
        counts = counter.counts(chunk)
        return list(map(sub, counts[1:], counts))

    return ChunkCache(compute_deltas, pa.int16())


def _count_batch_prefix_tokens(tokenizer_file: str, batch: pa.RecordBatch) -> list:
    deltas, offsets = _get_token_delta_cache(tokenizer_file)(batch["text"])
    starts = offsets + np.arange(len(offsets))
    counts = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
    counts -= np.repeat(counts[starts[:-1]], np.diff(starts))
    return [
        batch["doc_id"],
        pc.binary_length(batch["text"]).cast(pa.int64()),
        list_array(starts, counts),
    ]
