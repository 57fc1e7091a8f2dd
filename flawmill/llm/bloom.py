"""A fixed-size blocked Bloom filter built with a Spark aggregation.

Each key hashes to one block of eight 64-bit lanes, the size of a cache line, and sets one bit in each lane.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

_LANES = 8
_BLOCK_BYTES = 8 * _LANES


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as broadcast blocks. Lookups may return false positives but never false negatives."""

    blocks: Broadcast[np.ndarray]
    n_blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, n_bytes: float) -> BlockedBloomFilter:
        """Build a filter of ``n_bytes``, rounded up to whole blocks.

        Two bytes per key give a false positive rate of about 0.1%.
        """
        n_blocks = max(1, math.ceil(n_bytes / _BLOCK_BYTES))
        block_idx, lane_hash = _hash_to_block(key, n_blocks)
        hashed_df = df.select(block_idx.alias("block"), lane_hash.alias("choices"))
        lane_aggs = (
            expr(f"bit_or(shiftleft(1L, int(shiftright(choices, {6 * lane}) & 63)))")
            for lane in range(_LANES)
        )
        block_indices, *lane_masks = (
            hashed_df.groupBy("block").agg(*lane_aggs).toArrow().columns
        )
        blocks = np.zeros((n_blocks, _LANES), np.int64)
        for lane, bits in enumerate(lane_masks):
            blocks[block_indices.to_numpy(), lane] = bits.to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(blocks), n_blocks)

    def might_contain(self, key: Column) -> Column:
        """Test key membership, with possible false positives. Only two hashes per row are sent from the JVM."""
        blocks = self.blocks
        shifts = 6 * np.arange(_LANES)

        def probe(block_indices: pa.Array, lane_hashes: pa.Array) -> pa.Array:
            bit_positions = (lane_hashes.to_numpy()[:, None] >> shifts) & 63
            return pa.array(
                ((blocks.value[block_indices.to_numpy()] >> bit_positions) & 1).all(
                    axis=1
                )
            )

        return arrow_udf(probe, "boolean")(*_hash_to_block(key, self.n_blocks))


def _hash_to_block(key: Column, n_blocks: int) -> tuple[Column, Column]:
    """Return the key's block index and an independent hash whose 6-bit fields select one bit per lane."""
    return pmod(xxhash64(key), lit(n_blocks)), xxhash64(lit("lanes"), key)
