"""Convert flat records to and from data lake JSON lines, and format them for CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    from_json,
    get,
    initcap,
    lit,
    lpad,
    nullif,
    struct,
    to_json,
    transform,
    when,
)

from flawmill.functions.columns import reused, struct_of
from flawmill.schemas import IMPACT_COLUMNS, ARRAY_COLUMNS, RECORD_SCHEMA, to_ddl

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_DECIMAL_FORMAT = "0.0" + "#" * 20


@reused
def lake_line() -> Column:
    """Serialise a normalised file as a JSON line. Requires a ``year`` column.

    The lake format stores a single impact as a string rather than an array, and a null 'automatable' as ''.
    """
    record = {name: col(name) for name in RECORD_SCHEMA}
    for name in IMPACT_COLUMNS:
        as_array = record[name].cast("variant")
        as_scalar = get(name, 0).cast("variant")
        record[name] = when(col(f"{name}_listed"), as_array).otherwise(as_scalar)
    record["ssvc_automatable"] = coalesce(
        record["ssvc_automatable"].cast("variant"), lit("").cast("variant")
    )
    line = struct_of(
        cveId=col("cveid"),
        year=col("year"),
        filename_string=concat(lpad("year", 4, "0"), lit("/"), "cveid", lit(".json")),
        extracted_cve_record=struct_of(**record),
    )
    return to_json(line, _KEEP_NULLS_OPTIONS)


def format_quarantine_line() -> Column:
    """Serialise a rejected file as a quarantine JSON line."""
    return to_json(struct("file_path", "reason", "body"), _KEEP_NULLS_OPTIONS)


def parse_lake_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines written by ``lake_line`` back into record columns. Fails on malformed lines."""
    record_ddl = to_ddl(
        RECORD_SCHEMA | dict.fromkeys((*IMPACT_COLUMNS, "ssvc_automatable"), "variant")
    )
    schema = f"cveId string, year bigint, filename_string string, extracted_cve_record struct<{record_ddl}>"
    impacts = {
        name: coalesce(
            col(name).try_cast("array<string>"), array(col(name).cast("string"))
        )
        for name in IMPACT_COLUMNS
    }
    automatable = nullif(col("ssvc_automatable").cast("string"), lit("")).cast(
        "boolean"
    )
    return (
        lines_df.select(
            from_json("line_text", schema, {"mode": "FAILFAST"}).alias("line")
        )
        .select(
            col("line.cveId").alias("cveid"),
            "line.year",
            "line.filename_string",
            "line.extracted_cve_record.*",
        )
        .withColumns(impacts | {"ssvc_automatable": automatable})
    )


def format_csv_cells() -> dict[str, Column]:
    """Format non-string record fields as CSV strings, e.g. True, 4.0, comma-joined arrays and ['HIGH', 'NONE']."""
    cells = format_list_columns()
    for name, data_type in RECORD_SCHEMA.items():
        if data_type == "boolean":
            cells[name] = initcap(col(name).cast("string"))
        elif data_type == "double":
            cells[name] = call_function(
                "format_number", col(name), lit(_DECIMAL_FORMAT)
            )
        elif name in IMPACT_COLUMNS:
            quoted_values = array_join(
                transform(name, lambda x: concat(lit("'"), x, lit("'"))), ", "
            )
            list_literal = concat(lit("["), quoted_values, lit("]"))
            cells[name] = when(col(f"{name}_listed"), list_literal).otherwise(
                get(name, 0)
            )
    return cells


def format_list_columns() -> dict[str, Column]:
    """Format products and versions as comma-separated strings, since CSV does not support arrays."""
    return {name: array_join(name, ",") for name in ARRAY_COLUMNS}
