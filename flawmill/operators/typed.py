"""Convert bronze JSON records to typed columns. Values that cannot be converted become null."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnull, lit, when

from flawmill.functions import variants
from flawmill.functions.columns import last_element, alias_columns, reused, struct_of
from flawmill.functions.times import parse_record_date, parse_record_timestamp
from flawmill.operators.frames import with_struct_fields
from flawmill.schemas import (
    FINAL_SCHEMA,
    IMPACT_COLUMNS,
    STRING_ARRAY,
    TYPED_SCHEMA,
    to_ddl,
)

_TYPE_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "string": variants.scalar_text,
    "double": variants.decimal,
    "boolean": variants.flag,
    "timestamp": lambda value: parse_record_timestamp(variants.text(value)),
    "date": lambda value: parse_record_date(variants.text(value)),
    STRING_ARRAY: variants.scalar_texts,
}

# Columns of the final and year tables that are read from the JSON record. The CVE ID comes from the bronze row.
FINAL_FIELDS = {
    name: data_type for name, data_type in FINAL_SCHEMA.items() if name != "cve_id"
}
YEAR_FIELDS = {
    name: data_type for name, data_type in TYPED_SCHEMA.items() if name != "cve_id"
} | {"attack_requirements": "string"}


def build_record_schema(fields: Iterable[str] = FINAL_FIELDS) -> str:
    """Return the DDL schema of the ``record`` column that this module's functions read."""
    return f"struct<{to_ddl(dict.fromkeys(fields, 'variant'))}>"


def parse_records(
    bronze_df: DataFrame, fields: Iterable[str] = FINAL_FIELDS
) -> DataFrame:
    """Parse the given fields into a ``record`` column, which is null unless the input is a single JSON object."""
    parsed = variants.parse_object(col("extracted_cve_record"))
    return with_struct_fields(
        bronze_df,
        struct_of(record=variants.read(parsed, "", build_record_schema(fields))),
    )


@reused
def typed_field(name: str, kind: str) -> Column:
    """Convert a ``record`` field to the given data type."""
    return _TYPE_CONVERTERS[kind](col(f"record.{name}"))


def cast_final_fields(fields: Iterable[str] = FINAL_FIELDS) -> dict[str, Column]:
    """Cast the given ``record`` fields to their types in the final table."""
    return {name: typed_field(name, FINAL_SCHEMA[name]) for name in fields}


def with_final_columns(records_df: DataFrame) -> DataFrame:
    """Append the 24 columns of the final table to a DataFrame with ``cveid`` and ``record``."""
    return with_struct_fields(
        records_df, struct_of(cve_id=col("cveid"), **cast_final_fields())
    )


def has_invalid_kev_date() -> Column:
    """Check whether a typed row's ``record`` has a KEV date that failed to parse."""
    return variants.has_value(col("record.cisa_kev_date")) & isnull("cisa_kev_date")


def build_year_columns() -> dict[str, Column]:
    """Build the columns of the year table, which retains data that the final table drops.

    This covers severity, complexity, attack requirements, vendors given as a plain string, and both values
    of each CVSS 4.0 impact: the vulnerable system impact and, in ``sub_<impact>``, the subsequent system impact.
    """
    columns = {"cve_id": col("cveid")} | {
        name: typed_field(name, data_type) for name, data_type in YEAR_FIELDS.items()
    }
    columns["impacted_vendor"] = coalesce(
        columns["impacted_vendor"],
        last_element(typed_field("impacted_vendor", STRING_ARRAY)),
    )
    for name in IMPACT_COLUMNS:
        columns[name] = coalesce(columns[name], get(typed_field(name, STRING_ARRAY), 0))
        columns[f"sub_{name}"] = get(typed_field(name, STRING_ARRAY), 1)
    return columns


def final_columns_from_normalised() -> list[Column]:
    """Build the final table's columns directly from a normalised file, matching a load via the lake and bronze."""
    columns = {
        name: col(name).cast(data_type) for name, data_type in FINAL_SCHEMA.items()
    }
    columns |= {"cve_id": col("cveid"), "impacted_vendor": lit(None).cast(STRING_ARRAY)}
    return alias_columns(
        columns
        | {name: when(~col(f"{name}_listed"), get(name, 0)) for name in IMPACT_COLUMNS}
    )
