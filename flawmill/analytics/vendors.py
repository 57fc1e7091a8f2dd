"""Vendor reports. One vendor may have a third of all advisories, so each report pre-aggregates to limit skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    left,
    length,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    stack,
    struct,
    substr,
    to_date,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from flawmill.functions.columns import struct_of
from flawmill.functions.names import name_key, vendor_stem
from flawmill.functions.times import MICROS_PER_DAY
from flawmill.operators.current import current_advisories
from flawmill.operators.frames import checkpoint, materialise_with_stats
from flawmill.operators.graph import node_priority, with_connected_components
from flawmill.operators.joins import join_dimension
from flawmill.operators.spans import merge_spans, aggregate_spans_by_slot
from flawmill.sources.tables import read_table

# Shorter names produce too many false matches at edit distance 1.
MIN_FUZZY_LENGTH = 8


def get_vendor_advisories(records: DataFrame, *columns: str) -> DataFrame:
    """Return the ``current_advisories`` rows that have a vendor, including ``vendor_key``."""
    return current_advisories(records, "vendor_key", *columns).dropna(
        subset="vendor_key"
    )


def summarize_vendor_risk(records: DataFrame) -> DataFrame:
    """Compute total, critical and exploited advisory counts, distinct product count and mean score per vendor."""
    advisories = get_vendor_advisories(
        records, "product_keys", "score", "cisa_kev", "ssvc_decision", "published_date"
    )
    advisory_products = advisories.select(
        "*", posexplode_outer("product_keys").alias("position", "product_key")
    )
    is_first = zeroifnull("position") == 0
    return advisory_products.groupBy("vendor_key").agg(
        count_if(is_first).alias("n_advisories"),
        count_if(is_first & (col("score") >= 9)).alias("n_critical"),
        count_if(is_first & col("cisa_kev")).alias("n_kev"),
        count_if(is_first & (col("ssvc_decision") == "Act")).alias("n_act"),
        count_distinct("product_key").alias("n_products"),
        avg(when(is_first, col("score"))).alias("mean_score"),
        F.max("published_date").alias("last_published"),
    )


def get_top_products(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each vendor's top products by advisory count. Tasks keep only their top N before the final shuffle."""
    rank_window = Window.partitionBy("vendor_key").orderBy(
        desc("n_advisories"), desc("n_kev"), "product_key"
    )
    return (
        get_vendor_advisories(records, "product_keys", "score", "cisa_kev")
        .withColumn("product_key", explode("product_keys"))
        .groupBy("vendor_key", "product_key")
        .agg(
            count("*").alias("n_advisories"),
            count_if("cisa_kev").alias("n_kev"),
            F.max("score").alias("max_score"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "vendor_key", "place", "product_key", "n_advisories", "n_kev", "max_score"
        )
    )


def find_publication_bursts(
    records: DataFrame, gap_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Sessionize each vendor's advisories into bursts of two or more, with gaps of at most ``gap_micros``."""
    advisories = get_vendor_advisories(
        records, "published_date", "score", "cisa_kev"
    ).dropna(subset="published_date")
    slot_aggs = {
        "n_advisories": count("*"),
        "n_kev": count_if("cisa_kev"),
        "max_score": F.max("score"),
    }
    burst_aggs = {
        "n_advisories": F.sum("n_advisories"),
        "n_kev": F.sum("n_kev"),
        "max_score": F.max("max_score"),
    }
    slots = aggregate_spans_by_slot(
        advisories, "vendor_key", "published_date", gap_micros, **slot_aggs
    )
    return (
        merge_spans(slots, "vendor_key", gap_micros, **burst_aggs)
        .filter(col("n_advisories") >= 2)
        .withColumnsRenamed({"span_start": "burst_start", "span_end": "burst_end"})
    )


def count_prior_kev_listings(records: DataFrame) -> DataFrame:
    """Count the vendor's other KEV listings before each advisory's publication date, without leaking future data.

    Running counts are computed on a timeline with one row per vendor and day. An advisory that was
    listed before its publication date is then subtracted from its own counts.
    """
    advisories = checkpoint(
        get_vendor_advisories(
            records, "published_date", "cisa_kev", "cisa_kev_date"
        ).select(
            "cve_id",
            "vendor_key",
            to_date("published_date").alias("day"),
            when(col("cisa_kev"), col("cisa_kev_date")).alias("listed_on"),
        )
    )
    days_since_listing = zeroifnull(datediff("day", "listed_on"))
    latest = col("latest")
    is_only_latest_listing = (latest["day"] == col("listed_on")) & (
        latest["n_listed"] == 1
    )
    return join_dimension(
        advisories,
        materialise_with_stats(_build_kev_timeline(advisories)),
        ["vendor_key", "day"],
    ).select(
        "cve_id",
        "vendor_key",
        (col("n_ever") - (days_since_listing > 0).cast("int")).alias("n_prior"),
        (col("n_recent") - days_since_listing.between(1, 365).cast("int")).alias(
            "n_prior_365"
        ),
        when(is_only_latest_listing, latest["previous"])
        .otherwise(latest["day"])
        .alias("last_kev_date"),
    )


def cluster_vendor_names(records: DataFrame) -> DataFrame:
    """Cluster near-duplicate vendor names and map each to the most frequent spelling in its cluster."""
    spellings = checkpoint(
        current_advisories(records, "impacted_vendor")
        .groupBy(col("impacted_vendor").alias("spelling"))
        .agg(count("*").alias("n_advisories"))
        .withColumn("stem", vendor_stem(name_key(col("spelling"))))
        .dropna(subset="stem")
    )
    clustered = with_connected_components(
        spellings, "stem", build_one_edit_edges(spellings.select("stem").distinct())
    )
    most_frequent = F.min(struct(-col("n_advisories"), "spelling"))["spelling"]
    clusters = materialise_with_stats(
        clustered.groupBy("component").agg(
            most_frequent.alias("canonical"), count("*").alias("size")
        )
    )
    return join_dimension(clustered, clusters, ["component"]).select(
        "spelling", "canonical", "n_advisories", col("size").alias("cluster_size")
    )


def build_one_edit_edges(stems: DataFrame) -> DataFrame:
    """Build edges (a, b) connecting stems at edit distance 1, skipping those shorter than ``MIN_FUZZY_LENGTH``.

    Each stem is split into (head, tail) blocking keys around every character and at every character boundary.
    Stems that share a key are one edit apart, so they are linked to one representative without pairwise comparison.
    """
    stem = col("stem")

    def build_blocking_keys(width: int) -> Column:
        positions = sequence(lit(0), length(stem) - width)
        return transform(
            positions,
            lambda pos: struct_of(
                head=left(stem, pos), tail=substr(stem, pos + width + 1)
            ),
        )

    representative = F.min(node_priority(stem)).over(
        Window.partitionBy("head", "tail")
    )["node"]
    return (
        stems.filter(length(stem) >= MIN_FUZZY_LENGTH)
        .select(
            stem,
            inline(concat(build_blocking_keys(width=1), build_blocking_keys(width=0))),
        )
        .select(stem.alias("a"), representative.alias("b"))
    )


def vendor_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vendor's advisory count, severity, known exploitation and product count."""
    return summarize_vendor_risk(read_table(spark, data_dir, "year_records"))


def top_products_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's five products with the most advisories."""
    return get_top_products(read_table(spark, data_dir, "year_records"))


def vendor_release_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patch days and mass disclosures, where a vendor's advisories are published at most 24 hours apart."""
    return find_publication_bursts(read_table(spark, data_dir, "year_records"))


def prior_exploitation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the vendor's point-in-time KEV history before each advisory's publication."""
    return count_prior_kev_listings(read_table(spark, data_dir, "year_records"))


def vendor_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map vendor aliases to a canonical name so that typos and legal suffixes do not split risk metrics."""
    return cluster_vendor_names(read_table(spark, data_dir, "year_records"))


def _build_kev_timeline(advisories: DataFrame) -> DataFrame:
    """Compute prior KEV counts and the ``latest`` prior listing day per vendor and publication or listing day."""
    vendor_window = Window.partitionBy("vendor_key").orderBy("day_no")
    history_window = vendor_window.rangeBetween(Window.unboundedPreceding, -1)
    past_year_window = vendor_window.rangeBetween(-365, -1)
    events = stack(lit(2), "day", lit(0), "listed_on", lit(1)).alias("day", "listed")
    has_listings = col("n_listed") > 0
    return (
        advisories.select("vendor_key", events)
        .dropna(subset="day")
        .groupBy("vendor_key", "day", unix_date("day").alias("day_no"))
        .agg(F.sum("listed").alias("n_listed"))
        .withColumn("n_recent", zeroifnull(F.sum("n_listed").over(past_year_window)))
        .withColumn("n_ever", zeroifnull(F.sum("n_listed").over(history_window)))
        .withColumn(
            "previous", F.max(when(has_listings, col("day"))).over(history_window)
        )
        .withColumn(
            "latest",
            F.max(when(has_listings, struct("day", "n_listed", "previous"))).over(
                history_window
            ),
        )
    )
