"""Job registry: every public function whose first parameters are ``(spark, data_dir)``, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flawmill.analytics import (
    assessors,
    exposure,
    inventory,
    products,
    providers,
    releases,
    replacements,
    sketches,
    trends,
    vendors,
)
from flawmill.ml import descriptions, exploitation, forecast, profiles
from flawmill.plans import (
    archive,
    daily,
    dictionary,
    document_audits,
    extract,
    fields,
    history,
    incremental,
    listing,
    load,
    migration,
    models,
    publish,
    recovery,
    table_audits,
    transform,
    upkeep,
)
from flawmill.sources.warehouse import Workspace
from flawmill.streaming import activity, alerts, ingest, tickets

_MODULES = (
    *(
        daily,
        listing,
        extract,
        fields,
        load,
        transform,
        incremental,
        upkeep,
        models,
        archive,
        publish,
        migration,
    ),
    *(document_audits, table_audits, history, recovery, dictionary),
    *(
        vendors,
        products,
        releases,
        exposure,
        trends,
        assessors,
        providers,
        replacements,
        sketches,
        inventory,
    ),
    *(ingest, alerts, activity, tickets),
    *(exploitation, descriptions, profiles, forecast),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def run_job(
    name: str, spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run a job by name, passing the workspace if the job accepts one."""
    job = JOBS[name]
    accepts_workspace = "workspace" in inspect.signature(job).parameters
    return (
        job(spark, data_dir, workspace) if accepts_workspace else job(spark, data_dir)
    )
