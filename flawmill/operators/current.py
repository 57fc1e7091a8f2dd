"""Deduplicate the typed table to the latest record per advisory, since earlier runs may have left several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from flawmill.functions.cvss import valid_score
from flawmill.functions.names import name_key, name_keys
from flawmill.operators.frames import get_max_row_per_key
from flawmill.schemas import MISSING_ID, TYPED_SCHEMA

# Maps each cleaned column to its source column and cleaning function.
_CLEANED_COLUMNS = {
    "vendor_key": ("impacted_vendor", name_key),
    "product_keys": ("impacted_products", name_keys),
    "score": ("base_score", valid_score),
}


def current_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per ``cve_id``, with the requested columns (all by default) and the ID's row count, ``n_rows``.

    Ties are broken by taking the greatest row, comparing columns left to right, so the result is independent of row order.
    Columns after the last requested one cannot affect the result and are pruned.
    """
    schema_columns = list(TYPED_SCHEMA)
    output_columns = columns or schema_columns[1:]
    required_columns = schema_columns[
        : max(map(schema_columns.index, [*output_columns, "updated_date"])) + 1
    ]
    records_with_id = records.filter(col("cve_id") != MISSING_ID).select(
        required_columns
    )
    latest_records = get_max_row_per_key(
        records_with_id, ["cve_id"], ["updated_date"], n_rows=count("*")
    )
    return latest_records.select("cve_id", *output_columns, "n_rows")


def current_advisories(records: DataFrame, *columns: str) -> DataFrame:
    """Return the shared reporting view: ``cve_id`` and the requested columns of each advisory's latest record.

    Supports the stored columns plus ``vendor_key``, ``product_keys`` (deduplicated) and ``score`` (null if invalid).
    """
    cleaning_rules = {
        name: _CLEANED_COLUMNS[name] for name in columns if name in _CLEANED_COLUMNS
    }
    source_columns = dict.fromkeys(
        cleaning_rules[name][0] if name in cleaning_rules else name for name in columns
    )
    cleaned_columns = {
        name: clean(col(source)).alias(name)
        for name, (source, clean) in cleaning_rules.items()
    }
    return current_records(records, *source_columns).select(
        "cve_id", *(cleaned_columns.get(name, name) for name in columns)
    )
