"""CWE and severity trends. Windows run on aggregates whose size is bounded by the date range or number of CWEs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    rank,
    sequence,
    trunc,
    when,
    year,
)

from flawmill.functions import cvss
from flawmill.operators.current import current_advisories
from flawmill.sources.tables import read_table

UNSCORED = "UNSCORED"


def rank_weaknesses(records: DataFrame) -> DataFrame:
    """Rank CWEs by advisory count per year, including their share of the total and previous year's rank."""
    year_window = Window.partitionBy("year")
    previous_year_window = (
        Window.partitionBy("cwe_number").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        current_advisories(records, "published_date", "cwe_number", "score")
        .filter(isnotnull("published_date") & (col("cwe_number") != ""))
        .groupBy(year("published_date").alias("year"), "cwe_number")
        .agg(F.count("*").alias("n_advisories"), avg("score").alias("mean_score"))
        .select(
            "year",
            "cwe_number",
            "n_advisories",
            (col("n_advisories") / F.sum("n_advisories").over(year_window)).alias(
                "share"
            ),
            "mean_score",
            rank().over(year_window.orderBy(desc("n_advisories"))).alias("place"),
        )
        .withColumn("previous_place", F.max("place").over(previous_year_window))
    )


def count_monthly_by_severity(records: DataFrame) -> DataFrame:
    """Count new advisories per month and severity band, zero-filling gaps, with rolling and cumulative totals."""
    bands = [UNSCORED, *cvss.SEVERITY_BANDS]
    band = coalesce(cvss.band(col("score")), lit(UNSCORED))
    monthly_counts = (
        current_advisories(records, "published_date", "score")
        .dropna(subset="published_date")
        .select(trunc("published_date", "month").alias("month"), band.alias("band"))
        .groupBy("month")
        .agg(*(count_if(col("band") == name).alias(name) for name in bands))
        .unpivot("month", bands, "band", "count")
    )
    # Fill gaps by expanding each month with data to cover the missing months that follow it.
    next_month = lead("month").over(Window.partitionBy("band").orderBy("month"))
    filled_count = when(col("month_start") == col("month"), col("count")).otherwise(0)
    band_window = Window.partitionBy("band").orderBy("month_start")
    return (
        monthly_counts.withColumn(
            "until", coalesce(add_months(next_month, -1), "month")
        )
        .withColumn(
            "month_start", explode(sequence("month", "until", expr("INTERVAL 1 MONTH")))
        )
        .select("month_start", "band", filled_count.alias("n_advisories"))
        .withColumn(
            "n_trailing_12", F.sum("n_advisories").over(band_window.rowsBetween(-11, 0))
        )
        .withColumn("n_cumulative", F.sum("n_advisories").over(band_window))
    )


def compute_kev_listing_lags(records: DataFrame) -> DataFrame:
    """Summarize days from publication to KEV listing per CWE, computing exact quantiles from a histogram."""
    lag_days, count, cumulative_count, total_count = map(
        col, ("wait", "count", "n_up_to", "n_all")
    )
    cwe_window = Window.partitionBy("cwe_number")
    return (
        current_advisories(
            records, "cisa_kev", "cisa_kev_date", "published_date", "cwe_number"
        )
        .withColumn("wait", datediff("cisa_kev_date", "published_date"))
        .filter(col("cisa_kev") & lag_days.isNotNull())
        .fillna("", "cwe_number")
        .groupBy("cwe_number", lag_days)
        .count()
        .withColumns(
            {
                "n_up_to": F.sum(count).over(cwe_window.orderBy(lag_days)),
                "n_all": F.sum(count).over(cwe_window),
            }
        )
        .groupBy("cwe_number")
        .agg(
            F.sum(count).alias("n_listed"),
            F.sum(when(lag_days <= 0, count).otherwise(0)).alias("n_by_publication"),
            F.sum(when(lag_days <= 30, count).otherwise(0)).alias("n_within_30"),
            F.min(when(2 * cumulative_count >= total_count, lag_days)).alias(
                "median_days"
            ),
            F.min(when(10 * cumulative_count >= 9 * total_count, lag_days)).alias(
                "p90_days"
            ),
        )
    )


def weakness_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank CWEs per year and compare with the previous year's ranking."""
    return rank_weaknesses(read_table(spark, data_dir, "year_records"))


def severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the monthly number of new advisories by severity."""
    return count_monthly_by_severity(read_table(spark, data_dir, "year_records"))


def time_to_kev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from advisory publication to KEV listing for each CWE."""
    return compute_kev_listing_lags(read_table(spark, data_dir, "year_records"))
