"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

Two signatures match in each component with probability equal to the weighted Jaccard similarity of the bags:
the sum of the per-shingle minimum counts divided by the sum of the maximum counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flawmill.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    hash_windows,
)
from flawmill.llm.words import EncodedWords


@dataclass(frozen=True)
class ShingleBags:
    """Each text's total shingle count, plus the text index, hash and count of each of its distinct shingles."""

    sizes: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, width: int) -> ShingleBags:
        """Build bags of ``width``-word shingles. A shorter or empty text produces a single shingle."""
        words = EncodedWords.of(texts)
        padded_offsets = lengths_to_offsets(np.maximum(words.lengths, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.lengths)] = words.hashes()
        sizes = np.diff(padded_offsets) - width + 1
        shingles = hash_windows(padded, width)[
            concat_ranges(padded_offsets[:-1], sizes)
        ]
        for text_shingles in np.split(shingles, np.cumsum(sizes)[:-1]):
            text_shingles.sort()
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        run_starts = np.flatnonzero(mark_run_starts(text_indices, shingles))
        return cls(
            sizes,
            text_indices[run_starts],
            shingles[run_starts],
            np.diff(run_starts, append=len(shingles)),
        )

    def as_sets(self) -> pa.ListArray:
        """Convert each bag to a set by numbering duplicates, which preserves intersection sizes."""
        numbered = np.repeat(self.shingles, self.counts).view(np.int64) + concat_ranges(
            0, self.counts
        )
        return list_array(lengths_to_offsets(self.sizes), numbered)

    def signatures(self, n_components: int) -> np.ndarray:
        """Return one signature row per bag, holding the earliest arrival time for each component.

        Every shingle has a Poisson process of rate 1 for each weight level 1, 2, 3, ..., and a bag includes the levels
        up to its count. Levels are not sampled individually. They form a binary hierarchy with the branches (0, 1],
        (1, 2], (2, 4], (4, 8], ...; a branch is one process whose rate is its width, and each of its points is assigned
        to a level uniformly at random. Draws are seeded only by shingle and branch, so all bags share the same points.
        A process stops once its time passes the bag's largest component, usually at its first point.
        """
        n_branches = np.frexp(self.counts - 1)[1] + 1
        branch = concat_ranges(0, n_branches).astype(np.uint64)
        bag_idx, seed = np.repeat(self.owners, n_branches), mix64(
            np.repeat(self.shingles, n_branches) + branch
        )
        lower_bound = (np.uint64(1) << branch) >> 1
        width, n_included = (
            np.maximum(lower_bound, 1),
            np.repeat(self.counts, n_branches).astype(np.uint64) - lower_bound,
        )

        min_times = np.full((len(self.sizes), n_components), np.inf)
        time, n_drawn = np.zeros(len(seed)), 0
        while len(seed):
            draw_indices = np.arange(n_drawn + 1, n_drawn * 3 // 2 + 2, dtype=np.uint64)
            bits = mix64(seed + GOLDEN_RATIO_64 * draw_indices[:, None])
            times = (
                time + np.cumsum(-np.log(((bits >> 11) + 1) * 2.0**-53), axis=0) / width
            )
            bits = mix64(bits)
            flat_indices = bag_idx * n_components + (
                ((bits >> 32) * n_components) >> 32
            ).view(np.int64)
            is_included = (bits & (width - 1)) < n_included
            np.minimum.at(
                min_times.ravel(),
                flat_indices.ravel(),
                np.where(is_included, times, np.inf).ravel(),
            )
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_idx])
            bag_idx, seed, width, n_included, time = (
                array[active] for array in (bag_idx, seed, width, n_included, times[-1])
            )
            n_drawn += len(draw_indices)
        return min_times
