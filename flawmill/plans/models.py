"""Warehouse models: derived tables, built in dependency order and tested after each build."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flawmill.operators.frames import union_with_label
from flawmill.operators.quality import check_key_column
from flawmill.sources.tables import read_table
from flawmill.sources.warehouse import Workspace


@dataclass(frozen=True)
class Model:
    """A derived table. ``define`` takes one DataFrame per name in ``inputs``, each a source or another model."""

    inputs: Sequence[str]
    define: Callable[..., DataFrame]
    key: str = "cve_id"


def build_models(
    models: Mapping[str, Model],
    sources: Mapping[str, DataFrame],
    workspace: Workspace,
    select: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Rebuild the selected models (all by default) and return their tables. Unselected inputs are read as stored.

    Null and duplicate keys are reported but do not fail the build.
    """
    selected = set(models if select is None else select)
    if unknown := selected - set(models):
        raise ValueError(f"Unknown models: {sorted(unknown)}")
    tables = dict(sources)
    for name in TopologicalSorter(
        {name: model.inputs for name, model in models.items()}
    ).static_order():
        if name in selected:
            model, table = models[name], workspace.table("models", name)
            inputs = (
                tables[dep] if dep in tables else workspace.table("models", dep).read()
                for dep in model.inputs
            )
            tables[name] = table.replace(model.define(*inputs))
            check_key_column(tables[name], model.key, table.name)
    return {name: tables[name] for name in models if name in selected}


def define_watchlist_models(watched_id: str) -> dict[str, Model]:
    """Define the ``all_ids`` model (every id occurrence in the warehouse) and ``watched_id`` (filtered to one id).

    ``all_ids`` also includes the watched id and a null as canary rows: the first must always appear in
    ``watched_id``, and the second must always fail the not-null test.
    """

    def build_all_ids(bronze: DataFrame, typed: DataFrame) -> DataFrame:
        canaries = bronze.sparkSession.tvf.explode(lit([watched_id, None]))
        sources = {
            "bronze": bronze.select("cveid"),
            "typed": typed.select("cve_id"),
            "literal": canaries,
        }
        return union_with_label(
            {origin: ids.toDF("cve_id") for origin, ids in sources.items()}, "origin"
        )

    return {
        "all_ids": Model(("bronze_records", "year_records"), build_all_ids),
        "watched_id": Model(
            ("all_ids",), lambda ids: ids.filter(col("cve_id") == watched_id)
        ),
    }


def dependent_model_build(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    select: Collection[str] | None = None,
    watched_id: str = "CVE-2024-10000001",
) -> DataFrame:
    """Build the watchlist models in dependency order and return the rows of their stored tables."""
    sources = {
        name: read_table(spark, data_dir, name)
        for name in ("bronze_records", "year_records")
    }
    model_tables = build_models(
        define_watchlist_models(watched_id),
        sources,
        workspace or Workspace.scratch(spark),
        select,
    )
    return union_with_label(model_tables, "model")
