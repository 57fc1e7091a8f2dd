"""Publish records for external consumers as NDJSON lake lines and CSV, each at one stable path per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, nullif, substring_index

from flawmill.operators import formats
from flawmill.operators.documents import filter_advisory_files
from flawmill.operators.frames import cached
from flawmill.operators.lake_lines import RECORD_FIELD, filter_lake_lines
from flawmill.operators.normalise import STANDARD, NormalisationRules, is_ok, normalise
from flawmill.schemas import RECORD_SCHEMA, to_ddl
from flawmill.session import overridden
from flawmill.sources.builds import rebalance_by
from flawmill.sources.public import CSV_LAYOUT, NDJSON_LAYOUT, PublicFolder
from flawmill.sources.tables import read_for_parsing, read_table
from flawmill.sources.warehouse import Workspace

PUBLIC_FOLDER = "public"
# Without this, AQE cannot coalesce or split the partitions of a cached DataFrame, so a whole year would be one task.
ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_OUTPUT_FORMATS = (NDJSON_LAYOUT, CSV_LAYOUT)
_REPORTED_FIELDS = ("cve_id", "updated_date", "base_score", "impacted_vendor")


def build_public_records(
    files: DataFrame, rules: NormalisationRules = STANDARD
) -> DataFrame:
    """Return the ``year``, lake line (``line_text``) and CSV cells for each file that yields a valid record.

    Records are repartitioned by year before formatting, so both formats share a single shuffle.
    To reuse the result across writes, cache it with ``ADAPTIVE_CACHE_CONF`` set.
    """
    partitioned = rebalance_by(
        normalise(filter_advisory_files(files), rules).filter(is_ok()), "year"
    ).sortWithinPartitions("year")
    records = partitioned.withColumn("line_text", formats.lake_line())
    return records.withColumns(formats.format_csv_cells()).select(
        "year", "line_text", *RECORD_SCHEMA
    )


def publish_records(records: DataFrame, public_folder: PublicFolder) -> None:
    """Overwrite all public paths with ``build_public_records`` output, staging both formats before publishing either."""
    for layout in _OUTPUT_FORMATS:
        public_folder.check_free(layout)
    staged = [public_folder.stage(layout, records) for layout in _OUTPUT_FORMATS]
    for layout, folders in zip(_OUTPUT_FORMATS, staged, strict=True):
        public_folder.publish(layout, folders)


def publish_delivery(incoming_lines: DataFrame, public_folder: PublicFolder) -> None:
    """Publish the incoming lines that belong to lake files, unchanged and at their original paths."""
    path_columns = {
        "year": col("lake_year"),
        "file_name": substring_index("file_path", "/", -1),
    }
    public_folder.publish(
        NDJSON_LAYOUT,
        public_folder.stage_named(
            NDJSON_LAYOUT, filter_lake_lines(incoming_lines).withColumns(path_columns)
        ),
    )


def read_published_records(public_folder: PublicFolder) -> DataFrame:
    """Read the ``address`` and reported fields of every published NDJSON and CSV record. Empty strings become null."""
    schema = (
        f"{RECORD_FIELD} struct<{to_ddl(dict.fromkeys(_REPORTED_FIELDS, 'string'))}>"
    )
    record = from_json("line_text", schema)[RECORD_FIELD].alias("record")
    json_records = (
        public_folder.read(NDJSON_LAYOUT)
        .select("address", record)
        .select("address", "record.*")
    )
    raw_records = json_records.unionByName(
        public_folder.read(CSV_LAYOUT).select("address", *_REPORTED_FIELDS)
    )
    typed_fields = (
        nullif(name, lit("")).try_cast(RECORD_SCHEMA[name]).alias(name)
        for name in _REPORTED_FIELDS
    )
    return raw_records.select("address", *typed_fields)


def publish_year_files(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish every record to its year's NDJSON and CSV paths, and read back the published records.

    The public folder is seeded with the incoming lake files. Publishing runs twice and creates no duplicates.
    """
    public_folder = PublicFolder(
        spark, (workspace or Workspace.scratch(spark)).path(PUBLIC_FOLDER)
    )
    publish_delivery(read_table(spark, data_dir, "lake_lines"), public_folder)
    with (
        overridden(spark, ADAPTIVE_CACHE_CONF),
        cached(
            build_public_records(read_for_parsing(spark, data_dir, "advisory_files"))
        ) as records,
    ):
        publish_records(records, public_folder)
        publish_records(records, public_folder)
    return read_published_records(public_folder)
