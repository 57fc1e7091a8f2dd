"""Explicit schemas for the inputs, the flattened record and the warehouse tables. No schema is inferred."""

from __future__ import annotations

from collections.abc import Mapping

STRING_ARRAY = "array<string>"

# Sentinel value for documents without an id.
MISSING_ID = "none"

IMPACT_COLUMNS = ("confidentiality_impact", "integrity_impact", "availability_impact")
ARRAY_COLUMNS = ("impacted_products", "vulnerable_versions")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _exclude_columns(schema: Mapping[str, str], *names: str) -> dict[str, str]:
    return {name: data_type for name, data_type in schema.items() if name not in names}


# The flattened record extracted from one advisory document. Timestamps are ISO 8601 strings.
RECORD_SCHEMA = {
    "cve_id": "string",
    "published_date": "string",
    "updated_date": "string",
    "cisa_kev": "boolean",
    "cisa_kev_date": "string",
    "cvss_version": "double",
    "base_score": "double",
    "base_severity": "string",
    "attack_vector": "string",
    "attack_complexity": "string",
    "privileges_required": "string",
    "user_interaction": "string",
    "scope": "string",
    "attack_requirements": "string",
    "confidentiality_impact": STRING_ARRAY,
    "integrity_impact": STRING_ARRAY,
    "availability_impact": STRING_ARRAY,
    "impacted_vendor": "string",
    "impacted_products": STRING_ARRAY,
    "vulnerable_versions": STRING_ARRAY,
    "cwe_number": "string",
    "cwe_description": "string",
    "ssvc_timestamp": "string",
    "ssvc_exploitation": "string",
    "ssvc_automatable": "boolean",
    "ssvc_technical_impact": "string",
    "ssvc_decision": "string",
}

BRONZE_SCHEMA = {
    "cveid": "string",
    "year": "bigint",
    "filename_string": "string",
    "extracted_cve_record": "string",
}

# The typed table that analysts query.
TYPED_SCHEMA = {
    "cve_id": "string",
    "published_date": "timestamp",
    "updated_date": "timestamp",
    "cisa_kev": "boolean",
    "cisa_kev_date": "date",
    "cvss_version": "double",
    "base_score": "double",
    "base_severity": "string",
    "attack_vector": "string",
    "attack_complexity": "string",
    "privileges_required": "string",
    "user_interaction": "string",
    "scope": "string",
    "confidentiality_impact": "string",
    "integrity_impact": "string",
    "availability_impact": "string",
    "ssvc_timestamp": "timestamp",
    "ssvc_exploitation": "string",
    "ssvc_automatable": "boolean",
    "ssvc_technical_impact": "string",
    "ssvc_decision": "string",
    "impacted_vendor": "string",
    "impacted_products": STRING_ARRAY,
    "vulnerable_versions": STRING_ARRAY,
    "cwe_number": "string",
    "cwe_description": "string",
}
REQUIRED_COLUMNS = ("cve_id", "cisa_kev")

# The final table has fewer columns than the typed table and expects an array of vendors.
FINAL_SCHEMA = _exclude_columns(TYPED_SCHEMA, "base_severity", "attack_complexity") | {
    "impacted_vendor": STRING_ARRAY
}

INPUT_SCHEMAS = {
    "root_entries": {"entry_name": "string", "entry_type": "string"},
    "tree_entries": {
        "entry_path": "string",
        "parent_path": "string",
        "entry_name": "string",
        "entry_type": "string",
        "size_bytes": "bigint",
        "content_sha": "string",
        "download_url": "string",
    },
    "advisory_files": {
        "file_path": "string",
        "http_status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "advisory_revisions": {
        "revision_id": "bigint",
        "cve_id": "string",
        "file_path": "string",
        "change_type": "string",
        "committed_at": "timestamp",
        "received_at": "timestamp",
        "body": "string",
    },
    "lake_lines": {"file_path": "string", "line_no": "bigint", "line_text": "string"},
    "bronze_records": BRONZE_SCHEMA,
    "year_records": TYPED_SCHEMA,
    "installed_software": {
        "install_id": "bigint",
        "host_id": "bigint",
        "vendor": "string",
        "product": "string",
        "version": "string",
    },
}
