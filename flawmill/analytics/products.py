"""Reports on products affected by the same advisories, which can indicate shared code, editions or rebrands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, explode, transform

from flawmill.operators.baskets import (
    Baskets,
    count_neighbours,
    page_rank,
    recurring_pairs,
    find_similar_items,
)
from flawmill.operators.current import current_advisories
from flawmill.operators.frames import checkpoint, materialise_with_stats
from flawmill.operators.graph import node_priority, with_connected_components
from flawmill.operators.joins import join_dimension
from flawmill.sources.tables import read_table

# Products with fewer advisories are too often similar by chance.
MIN_ADVISORIES = 3

_PRODUCT_COLUMN_MAPPING = {
    "item": "product_key",
    "item_a": "product_a",
    "item_b": "product_b",
}


def find_frequent_pairs(records: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two advisories, with their lift."""
    baskets = _build_baskets(records)
    lift = (
        col("n_both").cast("double")
        * baskets.n_lists
        / (col("n_a").cast("double") * col("n_b"))
    )
    return (
        recurring_pairs(baskets)
        .withColumn("lift", lift)
        .withColumnsRenamed(_PRODUCT_COLUMN_MAPPING)
    )


def find_similar_pairs(records: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return product pairs whose advisory sets have Jaccard similarity >= ``min_similarity``, with no false negatives."""
    return find_similar_items(
        _build_baskets(records), min_similarity, MIN_ADVISORIES
    ).withColumnsRenamed(_PRODUCT_COLUMN_MAPPING)


def find_product_families(records: DataFrame) -> DataFrame:
    """Assign each product a family: its connected component over shared advisories, labelled by the smallest key.

    Each advisory links its products to one hub product, which yields the same components as linking all pairs.
    """
    edges = checkpoint(
        current_advisories(records, "product_keys")
        .withColumn(
            "b",
            array_min(transform("product_keys", lambda key: node_priority(key)))[
                "node"
            ],
        )
        .select(explode("product_keys").alias("a"), "b")
        .distinct()
    )
    products = with_connected_components(
        edges.select(col("a").alias("product_key")).distinct(), "product_key", edges
    )
    families = products.groupBy("component").agg(
        F.min("product_key").alias("family"), count("*").alias("family_size")
    )
    return join_dimension(
        products, materialise_with_stats(families), ["component"]
    ).drop("component")


def compute_centrality(records: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's degree and PageRank in the graph of shared advisories."""
    baskets = _build_baskets(records)
    return (
        count_neighbours(baskets)
        .join(page_rank(baskets, iterations), "item")
        .withColumnsRenamed(_PRODUCT_COLUMN_MAPPING)
    )


def product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that repeatedly co-occur in advisories, a sign of shared code."""
    return find_frequent_pairs(read_table(spark, data_dir, "year_records"))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products affected by nearly the same advisories, such as editions and rebrands."""
    return find_similar_pairs(read_table(spark, data_dir, "year_records"))


def product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families that are linked, directly or transitively, by shared advisories."""
    return find_product_families(read_table(spark, data_dir, "year_records"))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the graph of shared advisories, to find those whose vulnerabilities propagate."""
    return compute_centrality(read_table(spark, data_dir, "year_records"))


def _build_baskets(records: DataFrame) -> Baskets:
    return Baskets.of(current_advisories(records, "product_keys"), "product_keys")
