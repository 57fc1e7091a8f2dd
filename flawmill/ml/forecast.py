"""Forecast monthly advisory counts per CWE class."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    inline,
    isnotnull,
    lit,
    months_between,
    trunc,
    when,
)

from flawmill.functions.columns import struct_of
from flawmill.ml.training import Experiment
from flawmill.operators.current import current_advisories
from flawmill.operators.frames import checkpoint, materialise_with_stats
from flawmill.sources.tables import read_table
from flawmill.sources.warehouse import Workspace

# Monthly exponential decay factors. Total volume changes quickly, while the class distribution changes slowly.
TOTAL_DECAY = 0.7
SHARE_DECAY = 0.95


def forecast_monthly_volume(
    records: DataFrame, workspace: Workspace, first_month: date, horizon_months: int = 3
) -> DataFrame:
    """Return forecast and actual monthly advisory counts per CWE class, fitted on all months before ``first_month``.

    Most classes are too sparse for a per-class trend. Instead, the monthly totals (one value per month)
    are collected to the driver, extrapolated, and allocated to the classes by their recent shares.
    """
    start = lit(first_month.replace(day=1))
    month = col("month")
    count = col("count")
    monthly_counts = checkpoint(
        current_advisories(records, "published_date", "cwe_number")
        .filter(isnotnull("published_date") & (col("cwe_number") != ""))
        .groupBy(
            "cwe_number",
            months_between(trunc("published_date", "month"), start)
            .cast("int")
            .alias("month"),
        )
        .count()
    )
    history = dict(
        monthly_counts.filter(month < 0).groupBy(month).sum("count").collect()
    )
    latest_month = max(history, default=0)
    total_weight = (
        sum(
            n * SHARE_DECAY ** (latest_month - past_month)
            for past_month, n in sorted(history.items())
        )
        or 1.0
    )
    share = (
        F.sum(when(month < 0, count * F.pow(SHARE_DECAY, latest_month - month)))
        / total_weight
    )

    def build_forecast(offset: int, total: float) -> Column:
        n_actual = F.sum(when(month == offset, count).otherwise(0))
        return struct_of(
            month_start=add_months(start, offset),
            n_actual=n_actual,
            forecast=share * total,
        )

    forecast_structs = array(
        *(
            build_forecast(offset, total)
            for offset, total in enumerate(extrapolate(history, horizon_months))
        )
    )
    forecasts = materialise_with_stats(
        monthly_counts.groupBy("cwe_number")
        .agg(inline(forecast_structs))
        .dropna(subset="forecast"),
        absolute_error=F.sum(F.abs(col("forecast") - col("n_actual"))),
    )
    Experiment(workspace, "weakness_volume").report(**forecasts.totals)
    return forecasts.rows


def extrapolate(history: Mapping[int, int], horizon_months: int) -> list[float]:
    """Forecast totals for month offsets 0, 1, ... from negative offsets using a recency-weighted linear fit."""
    past_months = np.arange(min(history, default=-1), 0)
    totals = [history.get(month, 0) for month in past_months]
    coefficients = np.polyfit(
        past_months,
        totals,
        deg=1 if len(past_months) > 2 else 0,
        w=np.sqrt(TOTAL_DECAY) ** -past_months,
    )
    return np.polyval(coefficients, np.arange(horizon_months)).clip(min=0).tolist()


def forecast_weakness_volume(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    first_month: date = date(2025, 7, 1),
) -> DataFrame:
    """Forecast one quarter of monthly advisory counts per CWE class for triage planning."""
    records = read_table(spark, data_dir, "year_records")
    return forecast_monthly_volume(
        records, workspace or Workspace.scratch(spark), first_month
    )
