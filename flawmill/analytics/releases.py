"""Reports on affected versions: version statements, normalized ranges and exposure per release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, lit, stack, when

from flawmill.functions import versions
from flawmill.functions.columns import struct_of
from flawmill.functions.names import name_key
from flawmill.operators.affected import explode_affected_versions
from flawmill.operators.documents import ISSUER, parse_published_documents
from flawmill.operators.frames import with_struct_fields
from flawmill.operators.ordered import (
    RunningAggregate,
    with_range_chunks,
    with_running_aggregates,
)
from flawmill.sources.tables import read_for_parsing
from flawmill.sources.warehouse import Workspace

_PRODUCT_KEYS = ("vendor_key", "product_key")


def normalize_version_ranges(files: DataFrame) -> DataFrame:
    """Parse every version statement into a range, including free text such as '2.1 and older'.

    ``lower_key`` and ``upper_key`` compare lexicographically with ``versions.sort_key`` of an installed version.
    They are null for unbounded ends and for commit hashes, which have no order.
    """
    statements = explode_affected_versions(parse_published_documents(files)).filter(
        col("version_no") > 0
    )
    parsed_range = versions.parse_version_range(
        *map(col, ("version", "range_end", "end_included", "version_type"))
    )
    is_sortable = col("range_kind") != "commits"
    sort_keys = {
        f"{side}_key": when(is_sortable, versions.sort_key(col(f"{side}_bound")))
        for side in ("lower", "upper")
    }
    return (
        with_struct_fields(statements, parsed_range)
        .drop("end_included", "version_type")
        .withColumns(sort_keys)
    )


def compute_release_exposure(files: DataFrame) -> DataFrame:
    """Count the advisories whose ranges cover each numeric release mentioned by an issuer."""
    end = coalesce("range_end", "version")
    start = _build_sweep_point(versions.parse_release(col("version")), lit(False))
    stop = _build_sweep_point(
        versions.parse_release(end), coalesce("end_included", lit(True))
    )
    release_counts = _count_covering_advisories(
        _build_range_events(
            explode_affected_versions(parse_published_documents(files), [ISSUER]),
            start,
            stop,
        )
    )
    return release_counts.select(
        *_PRODUCT_KEYS, array_join("release", ".").alias("release"), "n_advisories"
    )


def find_upgrade_targets(files: DataFrame) -> DataFrame:
    """For each affected release, find the next known release that no advisory covers (``safe_release``, null if none).

    Known releases are the plain numeric bounds from ``normalize_version_ranges``. They are checked against every
    affected range from the issuer or enricher, including free-text, unbounded and all-version ranges.
    """
    ranges = normalize_version_ranges(files).filter(
        col("range_kind").isin("exact", "range", "all")
    )
    start = _build_sweep_point(
        coalesce("lower_key", lit(versions.BEFORE_ALL)),
        col("lower_included").eqNullSafe(False),
    )
    stop = _build_sweep_point(
        coalesce("upper_key", lit(versions.AFTER_ALL)),
        col("upper_included").eqNullSafe(True),
    )
    events = _build_range_events(
        ranges.withColumn("cve_id", coalesce("cve_id", "file_path")), start, stop
    )
    known_releases = (
        _count_covering_advisories(events)
        .withColumn("release", versions.release_from_sort_key(col("release")))
        .dropna(subset="release")
    )
    n_advisories = col("n_advisories")
    next_safe_release = RunningAggregate(
        F.min, when(n_advisories == 0, col("release")), ahead=True
    )
    return (
        with_running_aggregates(
            known_releases, _PRODUCT_KEYS, ["release"], safe_release=next_safe_release
        )
        .filter(n_advisories > 0)
        .withColumns(
            {name: array_join(name, ".") for name in ("release", "safe_release")}
        )
        .select(*_PRODUCT_KEYS, "release", "n_advisories", "safe_release")
    )


def affected_versions_flat(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write one row per version statement, preserving the vendor and product associations that the flat record loses."""
    statements = explode_affected_versions(
        parse_published_documents(read_for_parsing(spark, data_dir, "advisory_files"))
    )
    table = (workspace or Workspace.scratch(spark)).table("final", "affected_versions")
    return table.replace(statements.drop("cve_id", "version_type"))


def free_text_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize free-text version statements, release candidates and commit ranges into comparable ranges."""
    return normalize_version_ranges(read_for_parsing(spark, data_dir, "advisory_files"))


def version_range_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the advisories that cover each known release of a product, taking version ranges into account."""
    return compute_release_exposure(read_for_parsing(spark, data_dir, "advisory_files"))


def nearest_safe_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vulnerable release, find the smallest upgrade that no known advisory affects."""
    return find_upgrade_targets(read_for_parsing(spark, data_dir, "advisory_files"))


def _count_covering_advisories(events: DataFrame) -> DataFrame:
    """Return each product's releases, split into range chunks, with the number of covering advisories (``n_advisories``).

    A sweep line over each product's releases avoids a range join: it adds one where an advisory's
    coverage starts and subtracts one where it stops, so the work is linear in the number of statements.
    """
    # Count an advisory's overlapping ranges once by keeping only transitions of its overlap depth to or from zero.
    depth = F.sum("step").over(
        Window.partitionBy(*_PRODUCT_KEYS, "cve_id").orderBy("release", "past")
    )
    release_deltas = (
        events.withColumn(
            "change", (depth > 0).cast("int") - (depth > col("step")).cast("int")
        )
        .groupBy(*_PRODUCT_KEYS, "release")
        .agg(
            F.sum(when(col("past"), 0).otherwise(col("change"))).alias("at"),
            F.sum("change").alias("step"),
        )
    )
    chunked = with_range_chunks(release_deltas, [*_PRODUCT_KEYS, "release"])
    running_totals = with_running_aggregates(
        chunked, _PRODUCT_KEYS, ["release"], n_open=RunningAggregate(F.sum, "step")
    )
    return running_totals.withColumn("n_advisories", col("n_open") + col("at"))


def _build_sweep_point(release: Column, past: Column) -> Column:
    return struct_of(release=release, past=past)


def _build_range_events(
    statements: DataFrame, start: Column, stop: Column
) -> DataFrame:
    """Return the net change (``step``) in covering ranges per product and advisory, at or just ``past`` each ``release``."""
    keys = {
        "vendor_key": name_key(col("vendor")),
        "product_key": name_key(col("product")),
    }
    bounds = struct_of(**keys, start=start, stop=stop)
    delta = (col("status").eqNullSafe("affected") & (col("start") < col("stop"))).cast(
        "int"
    )
    return (
        with_struct_fields(statements, bounds)
        .dropna(subset=["cve_id", *_PRODUCT_KEYS, "start.release", "stop.release"])
        .select(
            *_PRODUCT_KEYS,
            "cve_id",
            stack(lit(2), "start", delta, "stop", -delta).alias("point", "step"),
        )
        .groupBy(*_PRODUCT_KEYS, "cve_id", "point.release", "point.past")
        .agg(F.sum("step").alias("step"))
    )
