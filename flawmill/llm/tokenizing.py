"""Exact tokenization with caching, so that each distinct word is encoded once per worker.

A BPE tokenizer never merges across pre-tokens. Texts are split into *chunks* only at guaranteed pre-token
boundaries, so the result for a text is the concatenation of the results for its chunks.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flawmill.llm.arrays import from_bytes, to_bytes
from flawmill.llm.words import WHITESPACE

# Synthetic text covering the boundary cases where tokenization could depend on the surrounding context.
_PROBE_TEXT = "We're  here, it's 12.50!\n\n \tÉa   naïve.　 東京 ''ll  x; "
_CACHE_BYTES = 48 << 20
_CHUNK_BATCH_SIZE = 512


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_SPACE = _build_byte_mask(WHITESPACE.encode())
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_MAY_START_CHUNK = _build_byte_mask(f"{WHITESPACE}.,;:!?".encode())
# UTF-8 lead bytes of all two-byte and three-byte whitespace characters.
_SPACE_LEAD_BYTE_MASKS = {
    2: _build_byte_mask(b"\xc2"),
    3: _build_byte_mask(b"\xe1\xe2\xe3"),
}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder`` (default: ``$TOKENIZER_DIR``), which every executor must have."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file without truncation or padding. Default to one thread to match the task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_probe_text(tokenizer: Tokenizer) -> str:
    """Build a text for validating a fast path against the tokenizer's own output before using it."""
    return (
        _PROBE_TEXT
        + " a ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        + " z"
    )


class ChunkCache:
    """A size-bounded cache around a function that maps a text chunk to a list of integers."""

    def __init__(self, compute: Callable[[str], list[int]], kind: pa.DataType) -> None:
        self._compute = compute
        self._kind = pa.list_(kind)
        self._chunks, self._results = pa.array([], pa.string()), pa.array(
            [], self._kind
        )

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for all texts, and each text's offset into them."""
        chunks, text_offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        results = self._results_for(encoded.dictionary).take(encoded.indices)
        return results.values.to_numpy(), results.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def _results_for(self, requested_chunks: pa.StringArray) -> pa.ListArray:
        request_indices = (
            pc.index_in(self._chunks, value_set=requested_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(requested_chunks), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        cache_misses = requested_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )
        batches = np.array_split(
            cache_misses.to_numpy(zero_copy_only=False),
            1 + len(cache_misses) // _CHUNK_BATCH_SIZE,
        )
        computed = [
            pa.array(list(map(self._compute, batch)), self._kind) for batch in batches
        ]
        chunks = pa.concat_arrays([self._chunks, cache_misses])
        results = pa.concat_arrays([self._results, *computed])
        # Frequent chunks tend to appear early, so a full cache keeps its older half and evicts the rest.
        n_retained = (
            len(chunks)
            if chunks.nbytes + results.nbytes <= _CACHE_BYTES
            else len(self._chunks) // 2
        )
        self._chunks, self._results = chunks[:n_retained], results[:n_retained]
        return results.take(cache_indices)


def _split_into_chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split before each whitespace run, and between an ASCII letter and sentence punctuation."""
    data, offsets = to_bytes(texts)
    candidate_offsets = np.flatnonzero(_MAY_START_CHUNK[data])
    previous_bytes = data[candidate_offsets - 1]
    after_space = _IS_SPACE[previous_bytes]
    for length, lead_byte_mask in _SPACE_LEAD_BYTE_MASKS.items():
        after_space |= lead_byte_mask[
            data.take(candidate_offsets - length, mode="clip")
        ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidate_offsets] = np.where(
        _IS_SPACE[data[candidate_offsets]], ~after_space, _IS_LETTER[previous_bytes]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )
