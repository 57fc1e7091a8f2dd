"""Transform stage: build the typed final table and the wider year table from bronze records."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    spark_partition_id,
    struct,
    when,
)

from flawmill.functions.columns import any_of, first_matching_label, struct_of
from flawmill.operators import typed
from flawmill.operators.frames import (
    cached,
    materialise_with_stats,
    attach_observation,
    with_struct_fields,
)
from flawmill.operators.joins import broadcast_if_small
from flawmill.operators.quality import DataQualityError
from flawmill.schemas import BRONZE_SCHEMA, FINAL_SCHEMA, MISSING_ID, REQUIRED_COLUMNS
from flawmill.sources.builds import rebalance_by
from flawmill.sources.tables import read_for_parsing, register_table
from flawmill.sources.warehouse import Workspace

log = logging.getLogger(__name__)

PUBLISHED = "published"
# Within these bounds the final table gets one file per core.
MIN_ROWS_PER_FILE = 200
MAX_ROWS_PER_FILE = 2_000_000


def transform(
    bronze: DataFrame, workspace: Workspace, strict: bool = False
) -> DataFrame:
    """Rebuild the final table from bronze, clustered by ``updated_date``, and return it.

    Malformed KEV dates are set to null and logged. In strict mode they fail the build instead,
    leaving the existing table unchanged.
    """
    typed_df = typed.with_final_columns(
        typed.parse_records(_range_partition_by_update_time(bronze))
    )
    typed_df, observation = attach_observation(
        typed_df, n_bad=count_if(typed.has_invalid_kev_date())
    )
    build = workspace.final.stage(
        typed_df.select(*FINAL_SCHEMA).sortWithinPartitions("updated_date")
    )
    if n_malformed := observation.get["n_bad"]:
        if strict:
            raise DataQualityError(
                f"{n_malformed} records have a malformed KEV date; {workspace.final.name} is unchanged"
            )
        log.warning("%d records have a malformed KEV date", n_malformed)
    workspace.final.publish(build)
    return workspace.final.read()


def transform_by_year(bronze: DataFrame, workspace: Workspace) -> DataFrame:
    """Rebuild the year table from bronze and return it. Rows with a null in a required column are quarantined."""
    columns = typed.build_year_columns()
    is_incomplete = any_of(map(isnull, REQUIRED_COLUMNS))
    typed_df = with_struct_fields(
        typed.parse_records(bronze, typed.YEAR_FIELDS), struct_of(**columns)
    )
    with cached(
        typed_df.select(
            "year",
            *columns,
            when(is_incomplete, struct(*BRONZE_SCHEMA)).alias("rejected"),
        )
    ) as flagged_df:
        workspace.quarantine("year_rows").replace(
            rebalance_by(flagged_df.filter(is_incomplete).select("rejected.*"))
        )
        return workspace.typed.replace(
            rebalance_by(flagged_df.filter(~is_incomplete).drop("rejected"), "year"),
            ["year"],
        )


def audit_and_publish(bronze: DataFrame, workspace: Workspace) -> DataFrame:
    """Stage the final table, quarantine rows that fail a quality check, and publish the rest (write-audit-publish).

    Returns every row with its bronze ``year`` and its ``outcome``: 'published' or the first failed check.
    """
    duplicate_ids_df = materialise_with_stats(
        bronze.groupBy("cveid").count().filter(col("count") > 1)
    )
    typed_df = typed.with_final_columns(
        typed.parse_records(
            bronze.join(broadcast_if_small(duplicate_ids_df), "cveid", "left")
        )
    )
    checks = {
        "no_record": isnull("record"),
        "no_id": col("cve_id").isin(MISSING_ID, ""),
        "repeated_id": isnotnull("count"),
        "no_kev_flag": isnull("cisa_kev"),
        "bad_kev_date": typed.has_invalid_kev_date(),
        "bad_score": ~col("base_score").between(0, 10),
        "updated_before_published": col("updated_date") < col("published_date"),
    }
    final_table = workspace.final
    is_valid = col("outcome") == PUBLISHED
    audited_df = final_table.rows_of(
        final_table.stage(
            typed_df.select(
                "year",
                *FINAL_SCHEMA,
                first_matching_label(checks, PUBLISHED).alias("outcome"),
            )
        )
    )
    workspace.quarantine("final_rows").replace(
        rebalance_by(audited_df.filter(~is_valid))
    )
    partitioned_df = (
        audited_df.filter(is_valid)
        .select(*FINAL_SCHEMA)
        .repartitionByRange("updated_date", "cve_id")
    )
    final_table.replace(partitioned_df.sortWithinPartitions("updated_date"))
    return audited_df


def filter_updated_between(final: DataFrame, start: str, end: str) -> DataFrame:
    """Return rows updated from ``start`` (inclusive) to ``end`` (exclusive). Both predicates are pushed down."""
    updated_date = col("updated_date")
    return final.filter(
        (updated_date >= lit(start).cast("timestamp"))
        & (updated_date < lit(end).cast("timestamp"))
    )


def transform_final_table(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and store the typed, 24-column final table from the given bronze table."""
    bronze = spark.table(register_table(spark, data_dir, "bronze_records"))
    return transform(bronze, workspace or Workspace.scratch(spark), strict)


def recently_updated_advisories(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    start: str = "2025-09-01",
    end: str = "2025-10-01",
) -> DataFrame:
    """Build the final table and query a range of update times, the access pattern it is clustered for."""
    recent_df = filter_updated_between(
        transform_final_table(spark, data_dir, workspace), start, end
    )
    return recent_df.select(
        "cve_id",
        "updated_date",
        "base_score",
        "cisa_kev",
        "ssvc_decision",
        "impacted_products",
    )


def build_year_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the wide typed table partitioned by year, keeping the severity, vendor and impacts the final table loses."""
    return transform_by_year(
        read_for_parsing(spark, data_dir, "bronze_records"),
        workspace or Workspace.scratch(spark),
    )


def final_audit_and_publish(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Audit and publish the final table, and return row counts by bronze year and outcome."""
    bronze = read_for_parsing(spark, data_dir, "bronze_records")
    audited_df = audit_and_publish(bronze, workspace or Workspace.scratch(spark))
    return audited_df.groupBy("year", "outcome").agg(count("*").alias("n_rows"))


def _range_partition_by_update_time(bronze: DataFrame) -> DataFrame:
    """Repartition into evenly sized ranges on the raw timestamp string, so that sampling avoids parsing records.

    The input partition id is the last key, acting as a salt that spreads even exact duplicates across tasks.
    """
    n_rows = bronze.count()
    n_cores = bronze.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_rows / MAX_ROWS_PER_FILE),
        min(n_cores, n_rows // MIN_ROWS_PER_FILE),
        1,
    )
    raw_updated_date = regexp_extract(
        "extracted_cve_record", r'"updated_date"\s*:\s*"([^"]*)', 1
    )
    salted_df = bronze.withColumn("origin", spark_partition_id())
    return salted_df.repartitionByRange(
        n_partitions, raw_updated_date, "cveid", "origin"
    )
