"""Build a data dictionary for analysts from catalog metadata."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit

from flawmill.functions.columns import struct_of
from flawmill.operators.frames import union_with_label
from flawmill.operators.lake_lines import RECORD_FIELD
from flawmill.plans.load import seed_bronze
from flawmill.plans.transform import transform, transform_by_year
from flawmill.schemas import REQUIRED_COLUMNS
from flawmill.sources.tables import read_table
from flawmill.sources.warehouse import Table, Workspace


def describe_columns(table: Table, required: Collection[str] = ()) -> DataFrame:
    """Return one row per column with its catalog type and description, total row count and non-null count."""
    df = table.read()
    column_profiles = (
        struct_of(
            column_name=lit(column.name.lower()),
            data_type=lit("json" if column.name == RECORD_FIELD else column.dataType),
            is_required=lit(column.name in required),
            description=lit(column.description).cast("string"),
            n_rows=count("*"),
            n_filled=count(column.name),
        )
        for column in table.spark.catalog.listColumns(table.name)
    )
    return df.agg(array(*column_profiles).alias("entries")).select(inline("entries"))


def build_data_dictionary(workspace: Workspace) -> DataFrame:
    """Union the ``describe_columns`` output for the bronze, final and year tables, labelled by ``table_name``."""
    profiles_by_table = {
        "bronze": describe_columns(workspace.bronze, ("cveid", RECORD_FIELD)),
        "final": describe_columns(workspace.final),
        "year": describe_columns(workspace.typed, REQUIRED_COLUMNS),
    }
    return union_with_label(profiles_by_table, "table_name")


def warehouse_data_dictionary(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build the warehouse from the input bronze table and list each column's description, type and non-null count."""
    workspace = workspace or Workspace.scratch(spark)
    seed_bronze(read_table(spark, data_dir, "bronze_records"), workspace)
    transform(workspace.bronze.read(), workspace)
    transform_by_year(workspace.bronze.read(), workspace)
    return build_data_dictionary(workspace)
