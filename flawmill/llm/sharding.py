"""Balance shards by byte size using Karmarkar-Karp differencing, keeping identical texts in the same shard.

Differencing is sequential, so it runs on blocks of groups, in the order the algorithm would process them anyway:

1. The few groups heavy enough to skew a block are assigned first, by applying this procedure recursively.
2. All blocks but one run in parallel. Each starts from a proportional share of the current loads and balances it.
3. The last block starts from the actual loads and corrects the remaining imbalance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from flawmill.functions.columns import struct_of
from flawmill.llm.tasks import map_groups, text_column, text_digest
from flawmill.operators.frames import checkpoint_and_free, materialise_with_stats
from flawmill.operators.joins import salted_join
from flawmill.operators.ordered import with_range_chunks, global_row_number

BLOCK_GROUPS = 16_384
_ASSIGNMENTS_SCHEMA = pa.schema(
    {"digest": pa.binary(), "weight": pa.int64(), "shard": pa.int32()}
)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    block_size: int = BLOCK_GROUPS,
    /,
    **extra_cols: Column,
) -> DataFrame:
    """Assign each document to a shard, returning ``doc_id``, ``size``, ``shard``, ``slot`` and ``extra_cols``.

    ``extra_cols`` are evaluated against the input row. ``size`` is the text's UTF-8 byte length plus one for
    a separator. ``slot`` is the zero-based row number within a shard, ordered by ID with nulls first.
    Identical texts share a shard, so a group larger than the target shard size produces an oversized shard.
    Null and empty texts form one group, with size 1 each. Duplicate rows each get their own slot. Weight ties are
    broken by text digest, so the result does not depend on partitioning. Other columns are ignored, and empty
    input produces empty output. Each task holds about ``block_size`` groups at a time.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashed_df = checkpoint_and_free(
        docs.select(
            col("doc_id").cast("bigint").alias("doc_id"),
            (octet_length(text_column()).cast("bigint") + 1).alias("size"),
            text_digest().alias("digest"),
            struct_of(**extra_cols).alias("carried"),
            # The source partition ID spreads even exact duplicates across join salts and row-numbering chunks.
            spark_partition_id().alias("origin"),
        )
    )
    assignments_df, _ = _assign_groups_to_shards(
        hashed_df.groupBy("digest").agg(F.sum("size").alias("weight")),
        n_shards,
        block_size,
    )
    sort_keys = ["shard", "doc_id", "digest", "origin"]
    chunked_df = with_range_chunks(
        salted_join(hashed_df, assignments_df.drop("weight"), ["digest"], "inner"),
        sort_keys,
    )
    counts = _aggregate_by_shard(chunked_df, count("*"), n_shards)
    slot = (
        global_row_number(chunked_df, sort_keys)
        - 1
        - lit(np.cumsum(counts) - counts)[col("shard")]
    )
    return chunked_df.select("doc_id", "size", "shard", slot.alias("slot"), "carried.*")


def write_shards(docs: DataFrame, n_shards: int, output_dir: str) -> None:
    """Write the documents to ``output_dir/shard=N`` as Parquet. Each file holds a sorted range of slots."""
    sharded_df = assign_shards(docs, n_shards, text=col("text"))
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def difference(weights: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Assign each weight to a shard using Karmarkar-Karp differencing, given the current shard ``loads``.

    Each weight starts as its own partial partition, and the loads form one more. The two partitions with the
    largest spread are merged, pairing the heaviest subset of one with the lightest of the other, until one remains.
    A partition lists its non-empty subsets as (sum, smallest member ID), heaviest first. IDs below n are shards.
    """
    n = len(loads)
    parents = list(range(n + len(weights)))

    def make_heap_entry(subsets: list[tuple[float, int]]) -> tuple[float, list]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == n else 0) - subsets[0][0], subsets

    heap = [
        make_heap_entry([(weight, member)]) for member, weight in enumerate(weights, n)
    ]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        subsets = left[: n - len(right)] + right[: n - len(left)]
        for i in range(n - len(right), len(left)):
            (left_sum, left_root), (right_sum, right_root) = left[i], right[n - 1 - i]
            parents[max(left_root, right_root)] = min(left_root, right_root)
            subsets.append((left_sum + right_sum, min(left_root, right_root)))
        heapq.heappush(heap, make_heap_entry(subsets))
    for member in range(n, len(parents)):
        parents[member] = parents[parents[member]]
    return parents[n:]


def _assign_groups_to_shards(
    groups_df: DataFrame, n_shards: int, block_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the groups with their assigned ``shard``, and the total load of each shard."""
    materialised = materialise_with_stats(
        groups_df, checkpoint_and_free, weight=F.sum("weight")
    )
    groups_df = materialised.rows
    total_weight = materialised.totals["weight"]
    if materialised.n_rows <= block_size:
        return _assign_blocks_by_differencing(
            groups_df.withColumn("block", lit(0)),
            lambda _: np.zeros(n_shards),
            n_shards,
        )

    # Fewer than half of the groups can exceed twice the mean weight, so the recursion terminates.
    is_heavy = col("weight") > total_weight / materialised.n_rows * max(
        2, block_size / (8 * n_shards)
    )
    heavy_df, loads = _assign_groups_to_shards(
        groups_df.filter(is_heavy), n_shards, block_size
    )
    n_blocks = math.ceil(materialised.n_rows / block_size)
    light_df = groups_df.filter(~is_heavy).withColumn(
        "block", pmod(xxhash64("digest"), lit(n_blocks))
    )
    loads_per_byte = loads / (total_weight - loads.sum())
    bulk_df, bulk_loads = _assign_blocks_by_differencing(
        light_df.filter("block > 0"), lambda weight: loads_per_byte * weight, n_shards
    )
    last_df, last_loads = _assign_blocks_by_differencing(
        light_df.filter("block = 0"), lambda _: loads + bulk_loads, n_shards
    )
    return (
        heavy_df.unionByName(bulk_df).unionByName(last_df),
        loads + bulk_loads + last_loads,
    )


def _assign_blocks_by_differencing(
    groups_df: DataFrame, get_initial_loads: Callable[[int], np.ndarray], n_shards: int
) -> tuple[DataFrame, np.ndarray]:
    def assign_block(block: pa.Table) -> list:
        block = block.sort_by("digest")
        weights = block["weight"].to_pylist()
        return [
            block["digest"],
            block["weight"],
            difference(weights, get_initial_loads(sum(weights)).tolist()),
        ]

    assignments_df = checkpoint_and_free(
        map_groups(groups_df, ["block"], assign_block, _ASSIGNMENTS_SCHEMA)
    )
    return assignments_df, _aggregate_by_shard(
        assignments_df, F.sum("weight"), n_shards
    )


def _aggregate_by_shard(df: DataFrame, agg_expr: Column, n_shards: int) -> np.ndarray:
    values_by_shard = dict(df.groupBy("shard").agg(agg_expr).collect())
    return np.array(
        [values_by_shard.get(shard, 0) for shard in range(n_shards)], np.int64
    )
