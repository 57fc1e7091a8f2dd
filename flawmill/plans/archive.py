"""Archive and export jobs: compact the raw documents into an archive and export the typed table to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, sha2

from flawmill.functions.names import id_year
from flawmill.operators.documents import filter_advisory_files
from flawmill.operators.formats import format_list_columns
from flawmill.schemas import TYPED_SCHEMA
from flawmill.sources.builds import VersionedDataset, rebalance_by
from flawmill.sources.tables import read_table
from flawmill.sources.warehouse import Workspace

EXPORT_FOLDER = "typed_csv"


def archive_files(files_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the archive with the successfully fetched advisories, byte for byte, in a few large files per year."""
    fetched_df = filter_advisory_files(files_df).filter(
        (col("http_status") == 200) & isnotnull("body")
    )
    return workspace.table("raw", "archive").replace(
        rebalance_by(fetched_df, "year"), ["year"]
    )


def export_csv(records_df: DataFrame, target: VersionedDataset) -> None:
    """Overwrite a CSV dataset with typed records, partitioned by CVE ID year, with arrays joined into strings."""
    csv_df = records_df.select(
        id_year(col("cve_id")).alias("id_year"), *TYPED_SCHEMA
    ).withColumns(format_list_columns())
    target.publish(target.stage(rebalance_by(csv_df, "id_year"), ["id_year"]))


def compact_small_files(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compact the small raw files into the archive and return the SHA-256 digest of each stored body."""
    archive_df = archive_files(
        read_table(spark, data_dir, "advisory_files"),
        workspace or Workspace.scratch(spark),
    )
    return archive_df.select(
        "file_path", "year", sha2("body", 256).alias("body_sha256")
    )


def export_year_csv(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Export the typed table to CSV for external consumers and read it back as a typed DataFrame."""
    target = (workspace or Workspace.scratch(spark)).csv(EXPORT_FOLDER)
    export_csv(read_table(spark, data_dir, "year_records"), target)
    return target.read()
