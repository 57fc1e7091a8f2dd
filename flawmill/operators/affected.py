"""Extract affected products and CWE classes from advisories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
)

from flawmill.functions.columns import (
    last_element,
    last_non_null,
    evaluate_once,
    or_blank,
    coalesce_array,
    struct_of,
)
from flawmill.operators.documents import (
    ENRICHER,
    ISSUER,
    get_metadata_field,
    get_container_field,
)

_PROBLEM_TYPES_SCHEMA = "array<struct<descriptions: array<struct<type: string, cweId: string, description: string>>>>"
_VERSION_DDL = "version: string, status: string"
_VERSION_RANGE_DDL = (
    f"{_VERSION_DDL}, lessThan: string, lessThanOrEqual: string, versionType: string"
)


def products() -> Column:
    """Return a struct of vendors, products and vulnerable versions, enricher items before issuer items, keeping duplicates."""

    def build_product_struct(items: Column) -> Column:
        entries = flatten(array_compact(items["versions"]))
        vulnerable = F.filter(entries, lambda entry: entry["status"] == "affected")
        return struct_of(
            impacted_vendor=or_blank(last_element(items)["vendor"]),
            all_vendors=transform(items["vendor"], or_blank),
            impacted_products=transform(items["product"], or_blank),
            vulnerable_versions=transform(vulnerable["version"], or_blank),
        )

    return evaluate_once(
        concat(
            _extract_affected_items(ENRICHER, _VERSION_DDL),
            _extract_affected_items(ISSUER, _VERSION_DDL),
        ),
        build_product_struct,
    )


def extract_cwe(container: str) -> Column:
    """Return the first CWE entry of the container's last problem type that has one."""

    def get_first_cwe(descriptions: Column) -> Column:
        return get(F.filter(descriptions, lambda entry: entry["type"] == "CWE"), 0)

    return last_non_null(
        transform(
            get_container_field(container, "problemTypes", _PROBLEM_TYPES_SCHEMA)[
                "descriptions"
            ],
            get_first_cwe,
        )
    )


def weakness() -> Column:
    """Return a struct of the advisory's CWE and its source. The issuer's entire entry takes precedence, even if incomplete."""

    def select_cwe(candidates: Column) -> Column:
        issuer_cwe = candidates[0]
        enricher_cwe = candidates[1]
        selected = coalesce(issuer_cwe, enricher_cwe)
        return struct_of(
            cwe_number=or_blank(selected["cweId"]),
            cwe_description=or_blank(selected["description"]),
            cwe_source=when(issuer_cwe.isNotNull(), ISSUER).when(
                enricher_cwe.isNotNull(), ENRICHER
            ),
        )

    return evaluate_once(array(extract_cwe(ISSUER), extract_cwe(ENRICHER)), select_cwe)


def explode_affected_versions(
    documents: DataFrame,
    containers: Sequence[str] = (ISSUER, ENRICHER),
    origin: str = "file_path",
) -> DataFrame:
    """Explode parsed documents to one row per version entry of each affected item, keeping the column named by ``origin``.

    Positions are 1-based; an item without entries produces one row with ``version_no`` 0.
    """
    item_lists = array(
        *(
            struct_of(
                container=lit(name),
                items=_extract_affected_items(name, _VERSION_RANGE_DDL),
            )
            for name in containers
        )
    )
    exclusive_end = col("entry.lessThan")
    inclusive_end = col("entry.lessThanOrEqual")
    return (
        documents.withColumn("cve_id", get_metadata_field("cveId"))
        .select(origin, "cve_id", inline(item_lists))
        .select("*", posexplode("items").alias("item_at", "item"))
        .select("*", "item.*")
        .select("*", posexplode_outer("versions").alias("entry_at", "entry"))
        .select(
            origin,
            "cve_id",
            "container",
            (col("item_at") + 1).alias("item_no"),
            zeroifnull(col("entry_at") + 1).alias("version_no"),
            "vendor",
            "product",
            "entry.version",
            "entry.status",
            coalesce(exclusive_end, inclusive_end).alias("range_end"),
            when(exclusive_end.isNotNull(), False)
            .when(inclusive_end.isNotNull(), True)
            .alias("end_included"),
            col("entry.versionType").alias("version_type"),
        )
    )


def _extract_affected_items(container: str, version_ddl: str) -> Column:
    schema = f"array<struct<vendor: string, product: string, versions: array<struct<{version_ddl}>>>>"
    return coalesce_array(get_container_field(container, "affected", schema))
