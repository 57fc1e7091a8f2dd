"""Reports on exploitation patterns and advisory triage priority."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    trim,
    try_divide,
    unix_micros,
    upper,
    when,
)

from flawmill.functions.columns import alias_columns, map_lookup
from flawmill.functions.ssvc import DECISIONS_BY_URGENCY
from flawmill.operators.current import current_advisories
from flawmill.operators.frames import materialise_with_stats
from flawmill.operators.ordered import (
    RunningAggregate,
    with_range_chunks,
    global_row_number,
    with_running_aggregates,
)
from flawmill.schemas import IMPACT_COLUMNS
from flawmill.sources.tables import read_table

ATTACK_SURFACE_COLUMNS = ("attack_vector", "privileges_required", "user_interaction")
FEATURE_COLUMNS = (
    *ATTACK_SURFACE_COLUMNS,
    "attack_complexity",
    "scope",
    *IMPACT_COLUMNS,
    "cwe_number",
)
# Features rolled up per step; each step multiplies the row count by at most 2 ** FEATURES_PER_STEP.
FEATURES_PER_STEP = 3


def build_attack_surface_cube(records: DataFrame) -> DataFrame:
    """Cube advisory count, KEV count and mean score over ``ATTACK_SURFACE_COLUMNS``, labelling subtotals 'all'."""
    normalized = {
        name: when(trim(name) != "", upper(trim(name))).otherwise("UNKNOWN")
        for name in ATTACK_SURFACE_COLUMNS
    }
    base_aggregates = (
        current_advisories(records, *ATTACK_SURFACE_COLUMNS, "cisa_kev", "score")
        .withColumns(normalized)
        # CVSS 4.0 renamed this attack vector.
        .replace("ADJACENT", "ADJACENT_NETWORK", subset="attack_vector")
        .groupBy(*ATTACK_SURFACE_COLUMNS)
        .agg(
            count("*").alias("n_advisories"),
            count_if("cisa_kev").alias("n_kev"),
            count("score").alias("n_scored"),
            F.sum("score").alias("total_score"),
        )
    )
    return (
        base_aggregates.cube(*ATTACK_SURFACE_COLUMNS)
        .agg(
            F.sum("n_advisories").alias("n_advisories"),
            F.sum("n_kev").alias("n_kev"),
            (F.sum("n_kev") / F.sum("n_advisories")).alias("kev_share"),
            try_divide(F.sum("total_score"), F.sum("n_scored")).alias("mean_score"),
        )
        .fillna("all")
    )


def mine_frequent_itemsets(records: DataFrame, min_support_pct: int = 2) -> DataFrame:
    """Return the feature itemsets found in at least ``min_support_pct`` percent of advisories, with their KEV lift.

    Advisories are pre-aggregated by feature combination. At most 100 / ``min_support_pct`` values per column can be
    frequent, so those are collected and index-encoded, and all others become 0. Subset counts are then
    computed by masking a few columns at a time and re-aggregating after each step.
    """
    item_columns = {
        name: when(~col(name).isin("", "N/A"), concat(lit(f"{name}="), name))
        for name in FEATURE_COLUMNS
    }
    counts = {"n_advisories": F.sum("n_advisories"), "n_kev": F.sum("n_kev")}
    combinations = materialise_with_stats(
        current_advisories(records, *FEATURE_COLUMNS, "cisa_kev")
        .groupBy(*FEATURE_COLUMNS)
        .agg(count("*").alias("n_advisories"), count_if("cisa_kev").alias("n_kev"))
        .withColumns(item_columns),
        **counts,
    )
    total_advisories, total_kev = (combinations.totals[name] or 0 for name in counts)
    is_frequent = 100 * col("n_advisories") >= min_support_pct * total_advisories

    item_counts = (
        combinations.rows.withColumn("trait", explode(array(*FEATURE_COLUMNS)))
        .groupBy("trait")
        .agg(*alias_columns(counts))
    )
    frequent_items = lit(
        sorted(row.trait for row in item_counts.filter(is_frequent).dropna().collect())
    ).cast("array<string>")
    itemsets = combinations.rows.withColumns(
        {name: array_position(frequent_items, col(name)) for name in FEATURE_COLUMNS}
    ).fillna(0)
    for feature_batch in batched(FEATURE_COLUMNS, FEATURES_PER_STEP):
        for name in feature_batch:
            rollup_values = when(col(name) > 0, array(name, lit(0))).otherwise(
                array(name)
            )
            itemsets = itemsets.withColumn(name, explode(rollup_values))
        itemsets = itemsets.groupBy(*FEATURE_COLUMNS).agg(*alias_columns(counts))

    item_ids = sort_array(array_remove(array(*FEATURE_COLUMNS), 0))
    baseline_kev_rate = lit(total_kev / total_advisories if total_advisories else 0.0)
    return itemsets.filter(is_frequent & (size(item_ids) > 0)).select(
        array_join(
            transform(item_ids, lambda item_id: frequent_items[item_id - 1]), "|"
        ).alias("traits"),
        *counts,
        try_divide(col("n_kev") / col("n_advisories"), baseline_kev_rate).alias("lift"),
    )


def rank_by_urgency(records: DataFrame) -> DataFrame:
    """Rank advisories globally and per vendor, avoiding a single-partition sort for either ranking.

    Order by known exploitation, then triage decision, highest score and most recent publication date.
    """
    decision_ranks = {
        decision: rank for rank, decision in enumerate(DECISIONS_BY_URGENCY)
    }
    sort_keys = {
        "unlisted": ~col("cisa_kev"),
        "decision": coalesce(
            map_lookup(col("ssvc_decision"), decision_ranks), lit(len(decision_ranks))
        ),
        "mildness": -coalesce("score", lit(-1)),
        "undated": isnull("published_date"),
        "age": -unix_micros("published_date"),
    }
    order_by = [*sort_keys, "cve_id"]
    advisories = current_advisories(
        records, "vendor_key", "cisa_kev", "ssvc_decision", "score", "published_date"
    )
    chunked = with_range_chunks(
        advisories.select("cve_id", "vendor_key", *alias_columns(sort_keys)), order_by
    )
    return with_running_aggregates(
        chunked, ["vendor_key"], order_by, n_earlier=RunningAggregate(F.sum, lit(1))
    ).select(
        "cve_id",
        global_row_number(chunked, order_by).alias("place"),
        "vendor_key",
        when(isnotnull("vendor_key"), col("n_earlier") + 1).alias("vendor_place"),
    )


def attack_surface_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break advisories and their exploitation down by attack vector, privileges and user interaction."""
    return build_attack_surface_cube(read_table(spark, data_dir, "year_records"))


def exploitation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent combinations of advisory features and show how often each co-occurs with known exploitation."""
    return mine_frequent_itemsets(read_table(spark, data_dir, "year_records"))


def triage_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all advisories by urgency, globally and per vendor."""
    return rank_by_urgency(read_table(spark, data_dir, "year_records"))
