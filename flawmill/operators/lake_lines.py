"""Validate data lake JSON lines against the four-column bronze schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    exists,
    from_json,
    lit,
    to_json,
    when,
)

from flawmill.functions import variants
from flawmill.functions.columns import (
    any_of,
    first_matching_label,
    evaluate_once,
    reused,
    struct_of,
)
from flawmill.functions.names import lake_year
from flawmill.operators.frames import with_struct_fields

RECORD_FIELD = "extracted_cve_record"
# Maps each remaining JSON field to its bronze column and the reader for its only allowed type.
SCALAR_FIELDS = {
    "cveId": ("cveid", variants.text),
    "year": ("year", variants.integer),
    "filename_string": ("filename_string", variants.text),
}


def filter_lake_lines(
    lines_df: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Keep lines from lake files, excluding temporary and backup files, and add ``lake_year``."""
    path = col("file_path")
    if years:
        lines_df = lines_df.filter(
            any_of(path.startswith(f"NDjson_files/{year:04d}/") for year in years)
        )
    return lines_df.withColumn("lake_year", lake_year(path)).dropna(subset="lake_year")


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``verdict`` ('ok' or the first error), the bronze columns and the parsed ``line``. Blank lines are dropped.

    The record may be any JSON value, including null; its content is handled by the transform stage.
    Only invalid lines keep their ``line_text``, so they can be quarantined.
    """
    text_cols = {
        RECORD_FIELD: _extract_record_text(),
        "line_text": when(~is_valid_line(), col("line_text")),
    }
    return with_struct_fields(
        lines_df.filter(is_non_blank_line()), _parse_and_validate_line()
    ).withColumns(text_cols)


def is_non_blank_line() -> Column:
    """Return whether a line contains any non-whitespace characters."""
    return col("line_text").rlike(r"\S")


def is_valid_line() -> Column:
    """Return whether a line passed validation and can be loaded."""
    return col("verdict") == "ok"


@reused
def _parse_and_validate_line() -> Column:
    def validate_line(line: Column) -> Column:
        raw_values = {
            column: variants.read(line, field, "variant")
            for field, (column, _) in SCALAR_FIELDS.items()
        }
        typed_values = {
            column: reader(raw_values[column])
            for column, reader in SCALAR_FIELDS.values()
        }
        field_names = variants.get_field_names(line)
        reject_conditions = {
            "not_object": line.isNull(),
            "unknown_field": exists(
                field_names, lambda name: ~name.isin(*SCALAR_FIELDS, RECORD_FIELD)
            ),
            "missing_id": ~variants.has_value(raw_values["cveid"]),
            "missing_record": ~array_contains(field_names, RECORD_FIELD),
            "bad_type": any_of(
                typed_values[column].isNull() & variants.has_value(raw_values[column])
                for column in raw_values
            ),
        }
        return struct_of(
            line=line,
            verdict=first_matching_label(reject_conditions, otherwise="ok"),
            **typed_values,
        )

    return evaluate_once(variants.parse_object(col("line_text")), validate_line)


def _extract_record_text() -> Column:
    """Extract the record's JSON from the raw line, since a VARIANT would sort its keys and serialise 4.0 as 4.

    Raw extraction strips the quotes from a JSON string, so string records are serialised from the VARIANT instead.
    """
    raw_json = coalesce(
        from_json("line_text", f"{RECORD_FIELD} string")[RECORD_FIELD], lit("null")
    )
    as_string, as_variant = (
        variants.read(col("line"), RECORD_FIELD, data_type)
        for data_type in ("string", "variant")
    )
    return when(as_string.isNull(), raw_json).otherwise(to_json(as_variant))
