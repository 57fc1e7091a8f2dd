"""Approximate aggregations using mergeable sketches, whose size does not grow with the row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    sequence,
    to_date,
    when,
    xxhash64,
    year,
)

from flawmill.functions.columns import alias_columns, coalesce_array
from flawmill.functions.names import name_key, name_keys
from flawmill.functions.times import MICROS_PER_HOUR, micros_between
from flawmill.sources.tables import read_table
from flawmill.sources.warehouse import Workspace

# HyperLogLog with 2^14 registers: a standard error of 0.8%, and practically exact for small sets.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def build_distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the distinct count from an HLL sketch. The self-union makes the result independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_vendor_counts(records: DataFrame) -> DataFrame:
    """Count rows and estimate distinct advisories, products and versions per vendor in a single shuffle."""
    array_columns = {
        "advisories": array("cve_id"),
        "products": name_keys(col("impacted_products")),
        "versions": coalesce_array(col("vulnerable_versions")),
    }
    estimates = {
        f"approx_{name}": estimate_distinct_count(build_distinct_sketch(name))
        for name in array_columns
    }
    return (
        records.select(
            name_key(col("impacted_vendor")).alias("vendor_key"),
            *alias_columns(array_columns),
        )
        .dropna(subset="vendor_key")
        .select("vendor_key", inline(arrays_zip(*array_columns)))
        .groupBy("vendor_key")
        .agg(count("advisories").alias("n_rows"), *alias_columns(estimates))
    )


def build_daily_sketches(revisions: DataFrame) -> DataFrame:
    """Build one HLL ``sketch`` of changed advisories per commit ``day``. Sketches can be merged over any date range."""
    return revisions.groupBy(to_date("committed_at").alias("day")).agg(
        build_distinct_sketch("cve_id").alias("sketch")
    )


def estimate_rolling_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct changed advisories per calendar day and trailing 30-day window from ``build_daily_sketches``."""
    day = col("day")
    estimates = (
        sketches.withColumn("commit_day", explode(sequence(day, date_add(day, 29))))
        .groupBy("commit_day")
        .agg(
            F.max(
                when(day == col("commit_day"), estimate_distinct_count("sketch"))
            ).alias("approx_day"),
            estimate_distinct_count(hll_union_agg("sketch")).alias("approx_30_days"),
        )
    )
    date_spine = sketches.select(
        explode(sequence(F.min(day), F.max(day))).alias("commit_day")
    )
    return date_spine.join(estimates, "commit_day", "left").fillna(0)


def estimate_triage_lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the ``LAG_QUANTILES`` of the hours from publication to triage, per publication year."""
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        records.withColumn(
            "lag", micros_between("published_date", "ssvc_timestamp") / MICROS_PER_HOUR
        )
        .dropna(subset="lag")
        .groupBy(year("published_date").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def approx_vendor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct advisories, products and versions per vendor."""
    return estimate_vendor_counts(read_table(spark, data_dir, "year_records"))


def approx_rolling_changed_advisories(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write daily sketches of the change feed and use them to estimate rolling 30-day counts of changed advisories."""
    table = (workspace or Workspace.scratch(spark)).table(
        "final", "changed_advisory_sketches"
    )
    return estimate_rolling_counts(
        table.replace(
            build_daily_sketches(read_table(spark, data_dir, "advisory_revisions"))
        )
    )


def approx_triage_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag between advisory publication and triage, by year."""
    return estimate_triage_lag_quantiles(read_table(spark, data_dir, "year_records"))
