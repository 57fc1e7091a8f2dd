"""Spark session settings that the jobs depend on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that affect the data read and written.
REQUIRED_SETTINGS = {
    # Advisory timestamps have no time zone and are implicitly UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key; by default the whole document would be rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default INT96 timestamps have no statistics, which prevents data skipping on time range filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Tuning settings, applied only to sessions created here so that a caller's own session keeps its configuration.
STARTUP_SETTINGS = {
    # The JVM's own case mapping suffices, and loading ICU's tables takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and streams cycle through more than the default of 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Clean up this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session. Every reader in ``sources`` calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("flawmill").config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
