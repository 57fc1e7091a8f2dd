"""Word-level suffix tree of a corpus, partitioned by variable-length prefixes into subtrees that fit in memory.

A heavy prefix (one shared by too many suffixes) is extended one word at a time until it is light; light prefixes
are then hash-partitioned into groups. All suffixes under a node stay together, so each group's subtrees are built
independently. Subtrees are built only down to the minimum match length. A longer match is a chain of nodes at
that depth, each offset by one word, so suffixes can be truncated to that length before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from flawmill.llm.arrays import (
    GOLDEN_RATIO_64,
    is_singleton_run,
    mix64,
    mark_run_starts,
)
from flawmill.llm.tasks import map_slices
from flawmill.llm.words import EncodedWords

# Minimum number of prefixes per group, to keep group sizes balanced.
_PREFIXES_PER_GROUP = 8
# Regardless of the group count, prefixes this many times smaller than a group's capacity are not worth counting.
_FINEST_SPLIT = 32
# Approximate cap on heavy prefixes per prefix length, which bounds the broadcast size.
_MAX_HEAVY_PREFIXES = 1 << 18
# Prefix frequencies are estimated from a sample in which a prefix at the heavy threshold occurs this many times.
_SAMPLED_PER_HEAVY_PREFIX = 32
_PREFIX_COUNTS_SCHEMA = pa.schema({"prefix": pa.int64(), "n": pa.int64()})


@dataclass(frozen=True)
class PrefixPartitioner:
    """Assigns each suffix to the group that builds its subtree. This affects work distribution, never results.

    ``heavy`` holds the sorted hashes of the prefixes to extend. If the cap on their number leaves a light prefix
    with too many suffixes, its nodes at ``depth`` are salted across ``n_parts`` groups.
    """

    depth: int
    n_groups: int
    heavy: np.ndarray
    n_parts: int

    @classmethod
    def of(
        cls,
        texts_df: DataFrame,
        n_suffixes: int,
        depth: int,
        n_groups: int,
        capacity: int,
    ) -> PrefixPartitioner:
        """Build a partitioner for the ``n_suffixes`` suffixes of at least ``depth`` words in the ``text`` column.

        ``capacity`` is the number of suffixes that a group may hold.
        """
        target_size = math.ceil(max(n_suffixes, 1) / (n_groups * _PREFIXES_PER_GROUP))
        heavy_threshold = max(
            target_size,
            capacity // _FINEST_SPLIT,
            n_suffixes // _MAX_HEAVY_PREFIXES,
            _SAMPLED_PER_HEAVY_PREFIX,
        )
        seeded_df = texts_df.select("text", xxhash64(*texts_df.columns).alias("seed"))
        counts_df = map_slices(
            seeded_df,
            partial(
                _sample_prefix_counts,
                depth,
                heavy_threshold // _SAMPLED_PER_HEAVY_PREFIX,
            ),
            _PREFIX_COUNTS_SCHEMA,
        )
        heavy_df = (
            counts_df.groupBy("prefix")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") >= _SAMPLED_PER_HEAVY_PREFIX)
        )
        hashes = (
            heavy_df.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
        )
        return cls(
            depth, n_groups, np.sort(hashes), math.ceil(heavy_threshold / target_size)
        )

    def groups(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the group id of each suffix, based on its shortest prefix that is not heavy."""
        partition_keys = np.zeros(len(starts), np.uint64)
        pending_indices = np.arange(len(starts))
        for prefixes in _iter_prefix_hashes(hashes, starts, self.depth):
            partition_keys[pending_indices] = pending_hashes = prefixes[pending_indices]
            pending_indices = pending_indices[
                np.searchsorted(self.heavy, pending_hashes)
                < np.searchsorted(self.heavy, pending_hashes, "right")
            ]
        return (
            mix64(partition_keys + prefixes % np.uint64(self.n_parts))
            % np.uint64(self.n_groups)
        ).view(np.int64)


def group_suffixes_at_depth(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix tree top-down and find the suffixes under internal nodes at ``depth``.

    Return their indices in ``starts``, grouped by node, and a mask marking the first suffix of each node. At each
    level, a node's suffixes are sorted by their next symbol to form its children. A child with one suffix is a
    leaf and is not expanded; a node with a single child just extends its edge.
    """
    suffix_indices = np.arange(len(starts))
    is_node_start = np.zeros(len(starts), bool)
    alphabet_size = np.int64(symbols.max(initial=0)) + 1
    for level in range(depth):
        child_keys = (
            np.cumsum(is_node_start) * alphabet_size
            + symbols[starts[suffix_indices] + level]
        )
        order = np.argsort(child_keys, kind="stable")
        is_node_start = mark_run_starts(child_keys[order])
        is_internal = ~is_singleton_run(is_node_start)
        suffix_indices = suffix_indices[order][is_internal]
        is_node_start = is_node_start[is_internal]
    return suffix_indices, is_node_start


def _iter_prefix_hashes(
    hashes: np.ndarray, starts: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    prefixes = np.zeros(len(starts), np.uint64)
    for level in range(depth):
        prefixes = mix64(prefixes * GOLDEN_RATIO_64 + hashes[starts + level])
        yield prefixes


def _sample_prefix_counts(depth: int, stride: int, batch: pa.RecordBatch) -> list:
    words = EncodedWords.of(batch["text"])
    starts = words.window_starts(depth)
    row_indices = words.owners[starts]
    sampling_hashes = mix64(
        batch["seed"].to_numpy()[row_indices] + starts - words.offsets[row_indices]
    )
    prefixes = np.concatenate(
        list(
            _iter_prefix_hashes(
                words.hashes(), starts[sampling_hashes % np.uint64(stride) == 0], depth
            )
        )
    )
    return list(np.unique(prefixes.view(np.int64), return_counts=True))
