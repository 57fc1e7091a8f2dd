"""From raw security advisories to typed tables and risk reports."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from flawmill import jobs
from flawmill.operators.documents import TITLE_SETTING
from flawmill.operators.normalise import NormalisationRules
from flawmill.plans import daily, extract, load
from flawmill.session import build_session, overridden
from flawmill.sources import storage
from flawmill.sources.lake import read_delivered_lines
from flawmill.sources.tree import read_listed_files, read_tree
from flawmill.sources.warehouse import Workspace

_WORKSPACE_HELP = "folder for the lake, the CSV files and the warehouse"
_TITLE_HELP = (
    f"title of the enricher's container; by default that of the setting {TITLE_SETTING}"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a non-zero status on failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flawmill").setLevel(logging.INFO)
    arguments.command(arguments)


def _run_task_command(arguments: Namespace) -> None:
    if arguments.task in ("extract", "all") and not (
        arguments.tree or arguments.tables
    ):
        raise SystemExit(f"'{arguments.task}' needs --tree or --tables")
    if arguments.show and arguments.task != "extract":
        raise SystemExit("--show belongs to the extract task")
    spark = build_session()
    rules = NormalisationRules(
        arguments.enrichment_title, arguments.legacy, arguments.prefer_enricher
    )
    if arguments.show:
        _print_record(
            _read_source_files(
                spark, arguments, [extract.parse_cve_year(arguments.show)]
            ),
            arguments.show,
            rules,
        )
        return
    options = daily.RunOptions(
        arguments.years, arguments.output, rules, arguments.strict
    )
    workspace = _create_workspace(spark, arguments)
    daily.run(
        arguments.task,
        lambda: _read_source_files(spark, arguments, options.years),
        workspace,
        options,
        arguments.run_id,
    )


def _print_record(files: DataFrame, cve_id: str, rules: NormalisationRules) -> None:
    record_json = to_json(struct("*"), {"ignoreNullFields": "false", "pretty": "true"})
    row = extract.find_record(files, cve_id, rules).select(record_json).first()
    if not row:
        raise SystemExit(f"{cve_id} has no record")
    print(row[0])


def _merge(arguments: Namespace) -> None:
    spark = build_session()
    delivered_lines = read_delivered_lines(spark, arguments.delivery)
    workspace = _create_workspace(spark, arguments)
    if arguments.years:
        load.reload_years(delivered_lines, workspace, arguments.years)
    else:
        load.upsert(delivered_lines, workspace)


def _run_job_command(arguments: Namespace) -> None:
    spark = build_session()
    workspace = _create_workspace(spark, arguments) if arguments.workspace else None
    with overridden(
        spark,
        (
            {}
            if arguments.enrichment_title is None
            else {TITLE_SETTING: arguments.enrichment_title}
        ),
    ):
        result = jobs.run_job(arguments.name, spark, arguments.tables, workspace)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


def _list_jobs(_: Namespace) -> None:
    for name in jobs.JOBS:
        print(f"{name}: {jobs.get_job_description(name)}")


def _read_source_files(
    spark: SparkSession, arguments: Namespace, years: Sequence[int] | None
) -> DataFrame:
    return (
        read_tree(spark, arguments.tree, years)
        if arguments.tree
        else read_listed_files(spark, arguments.tables)
    )


def _create_workspace(spark: SparkSession, arguments: Namespace) -> Workspace:
    return Workspace(
        spark, storage.qualify_path(spark, arguments.workspace), arguments.prefix
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="flawmill", description=__doc__)
    parser.add_argument(
        "--prefix",
        default="advisories",
        help="prefix of the warehouse's database names",
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="run one stage of the daily refresh, or all three"
    )
    run.set_defaults(command=_run_task_command)
    run.add_argument("task", choices=(*daily.STAGES, "all"))
    source = run.add_mutually_exclusive_group()
    source.add_argument(
        "--tree", help="folder of documents laid out as YEAR/FOLDER/CVE-*.json"
    )
    source.add_argument(
        "--tables",
        help="folder with the tables root_entries, tree_entries and advisory_files",
    )
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument("--workspace", help=_WORKSPACE_HELP)
    target.add_argument(
        "--show",
        metavar="CVE_ID",
        help="with extract: print this advisory's record, write nothing",
    )
    run.add_argument(
        "--years",
        type=extract.parse_years,
        help="comma-separated years; bronze keeps only these",
    )
    run.add_argument(
        "--output",
        choices=extract.OUTPUT_FORMATS,
        default="lake",
        help="where the extract stage writes",
    )
    run.add_argument("--enrichment-title", help=_TITLE_HELP)
    run.add_argument(
        "--prefer-enricher",
        action="store_true",
        help="let the enricher's CVSS override the issuer's",
    )
    run.add_argument(
        "--legacy", action="store_true", help="reproduce the defects of older tables"
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail the transform stage on a malformed KEV date",
    )
    run.add_argument(
        "--run-id", help="name of the run; give the same one again to resume it"
    )

    merge = subparsers.add_parser(
        "merge", help="upsert another producer's lake files into bronze"
    )
    merge.set_defaults(command=_merge)
    merge.add_argument("delivery", help="folder that holds NDjson_files/YEAR/*.ndjson")
    merge.add_argument("--workspace", required=True, help=_WORKSPACE_HELP)
    merge.add_argument(
        "--years",
        type=extract.parse_years,
        help="replace these years instead of merging by id",
    )

    job = subparsers.add_parser(
        "job", help="run an audit, report, stream or model on a folder of tables"
    )
    job.set_defaults(command=_run_job_command)
    job.add_argument("name", choices=jobs.JOBS, metavar="NAME")
    job.add_argument("--tables", required=True, help="folder of input tables")
    job.add_argument(
        "--workspace", help=f"{_WORKSPACE_HELP}; a scratch folder by default"
    )
    job.add_argument("--enrichment-title", help=_TITLE_HELP)
    job.add_argument(
        "--save",
        help="new folder for the result as Parquet; by default its first rows are printed",
    )

    subparsers.add_parser(
        "jobs", help="list the jobs and what each is for"
    ).set_defaults(command=_list_jobs)
    return parser
