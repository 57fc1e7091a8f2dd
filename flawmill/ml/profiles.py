"""Cluster vendors by risk profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr, lit

from flawmill.analytics.vendors import get_vendor_advisories
from flawmill.functions.columns import alias_columns
from flawmill.operators.frames import materialise_with_stats
from flawmill.sources.tables import read_table
from flawmill.sources.warehouse import Workspace

# Each feature is the share of a vendor's advisories that meet the condition.
PROFILE_FEATURES = {
    "network_share": "attack_vector = 'NETWORK'",
    "no_privilege_share": "privileges_required = 'NONE'",
    "severe_share": "score >= 7",
    "kev_share": "cisa_kev",
}
MIN_ADVISORIES = 5


def build_vendor_profiles(records: DataFrame) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for each vendor with at least ``MIN_ADVISORIES`` advisories."""
    shares = {
        name: count_if(expr(condition)) / count("*")
        for name, condition in PROFILE_FEATURES.items()
    }
    return (
        get_vendor_advisories(
            records, "attack_vector", "privileges_required", "score", "cisa_kev"
        )
        .groupBy("vendor_key")
        .agg(*alias_columns(shares), count("*").alias("n_advisories"))
        .filter(col("n_advisories") >= MIN_ADVISORIES)
        .drop("n_advisories")
    )


def cluster_vendors(
    records: DataFrame, workspace: Workspace, n_clusters: int = 5
) -> DataFrame:
    """Return vendor profiles with their k-means ``cluster``, and write each cluster's mean profile to a table."""
    features = array(*PROFILE_FEATURES)
    profiles = materialise_with_stats(
        build_vendor_profiles(records), varied=F.min(features) != F.max(features)
    )
    # K-means needs at least two distinct points.
    if profiles.totals["varied"]:
        features_df = profiles.rows.withColumn("features", array_to_vector(features))
        model = KMeans(k=n_clusters, predictionCol="cluster", maxIter=50, seed=0).fit(
            features_df
        )
        clustered = model.transform(features_df).drop("features")
    else:
        clustered = profiles.rows.withColumn("cluster", lit(0))
    cluster_stats = {"n_vendors": count("*")} | {
        name: avg(name) for name in PROFILE_FEATURES
    }
    workspace.table("final", "vendor_groups").replace(
        clustered.groupBy("cluster").agg(*alias_columns(cluster_stats))
    )
    return clustered


def cluster_vendor_profiles(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Group vendors into clusters with similar risk profiles."""
    return cluster_vendors(
        read_table(spark, data_dir, "year_records"),
        workspace or Workspace.scratch(spark),
    )
