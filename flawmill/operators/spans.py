"""Sessionise events using an inactivity gap.

Events are first pre-aggregated to one span per time slot. Each slot is as wide as the gap, so it cannot
contain a session boundary. The window that merges spans then processes at most one row per slot,
regardless of how many events a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, pmod, unix_micros

from flawmill.functions.columns import alias_columns
from flawmill.functions.times import micros_between


def aggregate_spans_by_slot(
    events_df: DataFrame, key: str, time: str, gap_micros: int, /, **aggregates: Column
) -> DataFrame:
    """Aggregate events into one row (key, span_start, span_end, aggregates) per key and non-empty time slot."""
    slot = unix_micros(time) - pmod(unix_micros(time), lit(gap_micros))
    return (
        events_df.groupBy(key, slot.alias("slot"))
        .agg(
            F.min(time).alias("span_start"),
            F.max(time).alias("span_end"),
            *alias_columns(aggregates),
        )
        .drop("slot")
    )


def merge_spans(
    spans: DataFrame, key: str, gap_micros: int, /, **aggregates: Column
) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``gap_micros`` apart."""
    window = Window.partitionBy(key).orderBy("span_start")
    prev_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_break", micros_between(prev_max_end, "span_start") > gap_micros
        )
        .withColumn("session", count_if("after_break").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *alias_columns(aggregates),
        )
        .drop("session")
    )
