"""Cluster near-duplicate documents using BagMinHash locality-sensitive hashing (LSH) and exact multiset overlap.

Two texts *match* if their bags of lowercased word shingles have a weighted Jaccard similarity at or above the
threshold. Clusters are the connected components of the match graph. Buckets are never capped or expanded into pairs:

1. Exact duplicates collapse into one node, which is assigned to one bucket per signature band.
2. Each member is compared with its bucket's *hub*, the node with the lowest id. This takes linear time and merges
   groups of true duplicates.
3. Members that share a hub but are still in different clusters may match each other. Those that share too few
   shingles with other clusters to reach the threshold are pruned, which eliminates buckets caused by boilerplate.
   The rest are compared in tiles of bounded size, skipping pairs within the hub's largest cluster.

Every step is lossless, so a match is missed only if the two texts have no band in common.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from flawmill.functions.columns import struct_of
from flawmill.llm.arrays import list_array, mix64
from flawmill.llm.bag_minhash import ShingleBags
from flawmill.llm.tasks import select_documents, map_groups, map_slices, text_digest
from flawmill.operators.frames import checkpoint_and_free
from flawmill.operators.graph import with_connected_components

_SIGNATURES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "buckets": pa.list_(pa.int64()),
    }
)
_BAGS_SCHEMA = pa.schema({"node": pa.int64(), "bag": pa.list_(pa.int64())})
_EDGES_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
# Fixed cost added to each member's shingle count, so that the tile size also bounds the number of members.
_MEMBER_OVERHEAD_SHINGLES = 500
# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching parameters. At a similarity of 0.8, the default bands have a false negative rate of three per million."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 5
    # Approximate number of shingles on each side of a tile. Does not affect results.
    tile_shingles: int = 100_000


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def classify_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (its cluster's lowest id) and ``class_size`` (rows in the cluster).

    A text shorter than one shingle matches only texts with the same words; null, empty and blank texts form one
    cluster. The threshold is inclusive. Duplicate rows are preserved and count towards the size. ``class_id`` is
    null only if the cluster has no non-null id. Other columns are ignored, and empty input yields empty output.
    """
    doc_digests = select_documents(docs).select("doc_id", text_digest().alias("digest"))
    return _join_many_to_one(
        doc_digests, _find_duplicate_texts(docs, similarity), "digest", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, with all its columns. If ids tie, only one row is kept.

    Rows are shuffled once, by id and text. This spreads copies of a text across partitions and lets duplicate
    rows be dropped map-side.
    """
    clusters = _summarize_clusters(_cluster_texts(docs, similarity))
    canonical_keys = checkpoint_and_free(
        clusters.select(_build_join_key(col("first.doc_id"), col("first.digest")))
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        _build_join_key(col("doc_id").cast("bigint"), text_digest()),
    )
    return _join_many_to_one(
        keyed_docs.dropDuplicates(["identity"]), canonical_keys, "identity"
    ).select("row.*")


def _build_join_key(doc_id: Column, digest: Column) -> Column:
    """Combine an id and digest into a non-nullable key, so joins infer no null filter that would rehash the text."""
    parts = (
        coalesce(part, lit(b""))
        for part in (digest, doc_id.cast("string").cast("binary"))
    )
    return concat(*parts).alias("identity")


def _find_duplicate_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``class_id`` and ``class_size`` for each ``digest`` in a cluster with more than one row."""
    texts = _cluster_texts(docs, similarity)
    members = _join_many_to_one(
        texts,
        checkpoint_and_free(_summarize_clusters(texts).filter("class_size > 1")),
        "component",
    )
    return checkpoint_and_free(
        members.select("digest", col("first.doc_id").alias("class_id"), "class_size")
    )


def _summarize_clusters(texts: DataFrame) -> DataFrame:
    """Return the canonical row's id and digest (``first``) and the ``class_size`` for each ``component``."""
    canonical = F.min(
        struct_of(
            no_id=col("doc_id").isNull(), doc_id=col("doc_id"), digest=col("digest")
        )
    )
    return texts.groupBy("component").agg(
        canonical.alias("first"), F.sum("n_rows").alias("class_size")
    )


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the lowest ``doc_id``, ``n_rows`` and the connected ``component`` for each ``digest``."""
    keyed_docs = select_documents(docs).withColumn("digest", text_digest())
    texts = checkpoint_and_free(
        map_slices(
            keyed_docs, partial(_compute_signatures, similarity), _SIGNATURES_SCHEMA
        )
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_rows"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    candidate_edges = _build_candidate_edges(texts)
    bags = _build_shingle_bags(keyed_docs, texts, candidate_edges, similarity)

    hub_edges = _find_similarity_edges(
        _build_hub_tiles(candidate_edges, similarity), bags, similarity
    )
    nodes = with_connected_components(
        texts.drop("buckets"), "node", hub_edges
    ).withColumnRenamed("component", "label")
    nodes = checkpoint_and_free(nodes)
    unresolved = _find_unresolved_members(
        _join_many_to_one(candidate_edges, nodes.select("node", "label"), "node"),
        bags,
        similarity,
    )
    return with_connected_components(
        nodes,
        "label",
        _find_similarity_edges(
            _build_cross_tiles(unresolved, similarity), bags, similarity
        ),
    )


def _build_candidate_edges(texts: DataFrame) -> DataFrame:
    """Return distinct (``hub``, ``node``, ``size``) edges from each node to its buckets' hubs, excluding self-loops."""
    members = texts.select("node", "size", explode("buckets").alias("bucket"))
    hubs = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("hub"), count("*").alias("n"))
        .filter("n > 1")
    )
    edges = _join_many_to_one(
        members, checkpoint_and_free(hubs.drop("n")), "bucket"
    ).filter("node != hub")
    return checkpoint_and_free(edges.select("hub", "node", "size").distinct())


def _build_shingle_bags(
    keyed_docs: DataFrame,
    texts: DataFrame,
    candidate_edges: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute the shingle ``bag`` for each ``node`` that shares a bucket with another node."""
    endpoints = candidate_edges.select(
        explode(array("hub", "node")).alias("node")
    ).distinct()
    candidate_digests = _join_many_to_one(
        texts.select("node", "digest"), endpoints, "node"
    )
    candidate_texts = (
        _join_many_to_one(keyed_docs, candidate_digests, "digest")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return checkpoint_and_free(
        map_slices(candidate_texts, partial(_shingle_batch, similarity), _BAGS_SCHEMA)
    )


def _build_hub_tiles(
    candidate_edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that each pair a hub with one block of its members."""
    blocks = checkpoint_and_free(
        candidate_edges.groupBy("hub").agg(
            _count_blocks(_sum_shingle_load(), similarity).alias("n_blocks")
        )
    )
    members = _join_many_to_one(candidate_edges, blocks, "hub").select(
        "hub", _assign_block("n_blocks").alias("tile"), "node"
    )
    hubs = blocks.select(
        "hub",
        explode(_all_block_ids("n_blocks")).alias("tile"),
        col("hub").alias("node"),
    )
    role_columns = {"label": col("node"), "asks": col("node") == col("hub")}
    return members.unionByName(hubs).withColumns(role_columns)


def _find_unresolved_members(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match a member with the same hub but a different ``label``."""
    has_mixed_labels = (F.min("label") != F.max("label")).alias("mixed")
    members = checkpoint_and_free(members)
    mixed_hubs = (
        members.groupBy("hub").agg(has_mixed_labels).filter("mixed").select("hub")
    )
    members = checkpoint_and_free(
        _join_many_to_one(members, checkpoint_and_free(mixed_hubs), "hub")
    )

    labelled_bags = checkpoint_and_free(
        _join_many_to_one(bags, members.select("node", "label").distinct(), "node")
    )
    shingles = labelled_bags.select("node", "label", explode("bag").alias("shingle"))
    cross_cluster_shingles = (
        shingles.groupBy("shingle")
        .agg(has_mixed_labels)
        .filter("mixed")
        .select("shingle")
    )
    overlap_counts = (
        _join_many_to_one(
            shingles, checkpoint_and_free(cross_cluster_shingles), "shingle"
        )
        .groupBy("node")
        .count()
    )
    could_match = col("count") >= (similarity.threshold - _TOLERANCE) * col("size")
    return checkpoint_and_free(
        _join_many_to_one(members, overlap_counts, "node")
        .filter(could_match)
        .drop("count")
    )


def _build_cross_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that pair each block of members outside a hub's largest cluster with each block of all its members."""
    clusters = members.groupBy("hub", "label").agg(_sum_shingle_load().alias("load"))
    grids = clusters.groupBy("hub").agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        _count_blocks(F.sum("load") - F.max("load"), similarity).alias("n_rows"),
        _count_blocks(F.sum("load"), similarity).alias("n_columns"),
    )
    grid_members = checkpoint_and_free(
        _join_many_to_one(
            members, checkpoint_and_free(grids.filter("n_rows > 0")), "hub"
        )
    )
    queries = grid_members.filter("label != largest").withColumns(
        {"row": _assign_block("n_rows"), "asks": lit(True)}
    )
    candidates = grid_members.withColumns(
        {"column": _assign_block("n_columns"), "asks": lit(False)}
    )
    queries = queries.withColumn("column", explode(_all_block_ids("n_columns")))
    candidates = candidates.withColumn("row", explode(_all_block_ids("n_rows")))
    tile = (col("row") * col("n_columns") + col("column")).alias("tile")
    return queries.unionByName(candidates).select("hub", tile, "node", "label", "asks")


def _find_similarity_edges(
    tiles: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tiles_with_bags = _join_many_to_one(tiles, bags, "node").drop("node")
    return map_groups(
        tiles_with_bags,
        ["hub", "tile"],
        partial(_compare_tile, similarity.threshold),
        _EDGES_SCHEMA,
    )


def _join_many_to_one(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join to ``right``, which has one row per key. Both sides grow with the corpus, so neither is broadcast.

    If the key can be skewed, pass a checkpointed ``right``: Spark then shuffles both sides specifically for this
    join, which lets adaptive query execution split the skewed partition.
    """
    return left.join(right.hint("merge"), key, how)


def _sum_shingle_load() -> Column:
    return F.sum(col("size") + _MEMBER_OVERHEAD_SHINGLES)


def _count_blocks(load: Column, similarity: SimilarityConfig) -> Column:
    return ceil(load / similarity.tile_shingles)


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


def _compute_signatures(similarity: SimilarityConfig, batch: pa.RecordBatch) -> list:
    bags = ShingleBags.of(pc.utf8_lower(batch["text"]), similarity.shingle_words)
    # Round to float32 because the last bit of the logarithm can differ between processors.
    signatures = (
        bags.signatures(similarity.n_bands * similarity.band_rows)
        .astype(np.float32)
        .view(np.uint32)
    )
    buckets = np.arange(similarity.n_bands, dtype=np.uint64) << 32
    for band_row in np.split(signatures, similarity.band_rows, axis=1):
        buckets = mix64(buckets ^ band_row)
    bucket_lists = list_array(
        np.arange(len(batch) + 1) * similarity.n_bands, buckets.view(np.int64).ravel()
    )
    return [batch["doc_id"], batch["digest"], bags.sizes, bucket_lists]


def _shingle_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> list:
    return [
        batch["node"],
        ShingleBags.of(
            pc.utf8_lower(batch["text"]), similarity.shingle_words
        ).as_sets(),
    ]


def _compare_tile(threshold: float, tile: pa.Table) -> list:
    """Compare each query bag (``asks``) with the others by exact similarity. Return only edges that merge two labels."""
    bags = tile["bag"].combine_chunks()
    is_query = tile["asks"].to_numpy()
    encoded = bags.flatten().dictionary_encode()
    sizes = pc.list_value_length(bags).to_numpy()
    shingles = encoded.indices.to_numpy()
    starts = np.cumsum(sizes) - sizes
    labels = tile["label"].to_numpy().copy()
    edges = ([], [])
    for query_idx in np.flatnonzero(is_query):
        in_query = np.zeros(len(encoded.dictionary), np.int32)
        in_query[shingles[starts[query_idx] : starts[query_idx] + sizes[query_idx]]] = 1
        overlap = np.add.reduceat(in_query[shingles], starts)
        is_match = overlap >= (threshold - _TOLERANCE) * (
            sizes + sizes[query_idx] - overlap
        )
        matched_labels = np.unique(labels[is_match & (labels != labels[query_idx])])
        edges[0].extend([labels[query_idx]] * len(matched_labels))
        edges[1].extend(matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[query_idx]
    return list(edges)
