"""Connected components and pointer chain resolution. Both take O(log n) iterations for a longest path of length n."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from flawmill.functions.columns import struct_of
from flawmill.operators.frames import (
    MaterialisedFrame,
    materialise_with_stats,
    write_and_reread,
)
from flawmill.operators.joins import join_dimension


def node_priority(node: Column, seed: int = 0) -> Column:
    """Return a struct that orders nodes pseudo-randomly, so that sorted chains contract as fast as any other."""
    return struct_of(hash=xxhash64(node, lit(seed)), node=node)


def with_connected_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add ``component``, a label shared by nodes connected directly or transitively by ``edges_df`` (a, b).

    Each iteration merges every node into the minimum of its neighbourhood by a reseeded ``node_priority``,
    contracting the graph until no edges remain. The label mappings are then composed in reverse, smallest first.
    """
    label_mappings = []
    edges = _deduplicate_edges(edges_df)
    while edges.n_rows:
        min_priority = least(
            *(
                node_priority(col(endpoint), seed=len(label_mappings))
                for endpoint in ("a", "b")
            )
        )
        endpoints_df = edges.rows.select(
            explode(array("a", "b")).alias("node"), min_priority.alias("first")
        )
        label_mappings.append(
            materialise_with_stats(
                endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("label"))
            )
        )
        edges = _deduplicate_edges(
            _relabel(
                _relabel(edges.rows, "a", label_mappings[-1]), "b", label_mappings[-1]
            )
        )

    labelled_df = nodes_df.withColumn("component", col(node_col))
    if not label_mappings:
        return labelled_df
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        composed_df = _relabel(
            mapping.rows.toDF("member", "component"), "component", labels
        )
        labels = materialise_with_stats(composed_df.toDF("node", "label"))
    return _relabel(labelled_df, "component", labels)


def resolve_pointer_chains(pointers_df: DataFrame) -> DataFrame:
    """Resolve each (node, target) to its final ``target`` and the ``hops`` to it. Both are null if the chain cycles.

    Uses pointer jumping, which doubles the distance covered per iteration. An unfinished acyclic chain resolves
    at least one node per iteration, so once an iteration makes no progress, all unresolved nodes lead to a cycle.
    """
    is_resolved = col("arrived")
    initial_df = pointers_df.select(
        "node",
        "target",
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("arrived"),
    )
    paths = materialise_with_stats(initial_df, n_arrived=count_if(is_resolved))
    prev_n_resolved = None
    while paths.totals["n_arrived"] not in (prev_n_resolved, paths.n_rows):
        next_paths = paths.renamed("target", "next_target", "next_hops", "next_arrived")
        extended_df = join_dimension(paths.rows, next_paths, ["target"], "left").select(
            "node",
            coalesce("next_target", "target").alias("target"),
            (col("hops") + zeroifnull("next_hops")).alias("hops"),
            coalesce("next_arrived", lit(True)).alias("arrived"),
        )
        prev_n_resolved = paths.totals["n_arrived"]
        paths = materialise_with_stats(
            extended_df, write_and_reread, n_arrived=count_if(is_resolved)
        )
    return paths.rows.select(
        "node",
        *(when(is_resolved, col(name)).alias(name) for name in ("target", "hops")),
    )


def _deduplicate_edges(edges_df: DataFrame) -> MaterialisedFrame:
    canonical_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialise_with_stats(
        canonical_df.filter(col("a") != col("b")).distinct(), write_and_reread
    )


def _relabel(df: DataFrame, node_col: str, labels: MaterialisedFrame) -> DataFrame:
    joined_df = join_dimension(
        df, labels.renamed(node_col, "merged_into"), [node_col], "left"
    )
    return joined_df.withColumn(node_col, coalesce("merged_into", node_col)).select(
        df.columns
    )
