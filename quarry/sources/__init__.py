"""Readers: Parquet tables, delimited and positional text, catalog tables, incident lines."""

from quarry.sources.catalog import scan_catalog_table, sql_over_views
from quarry.sources.incidents import (
    dated_records,
    drop_header_exact,
    drop_header_prefix,
    read_incident_csv,
    record_lines,
    rejected_lines,
    typed_records,
)
from quarry.sources.tables import read_table
from quarry.sources.text import (
    fields_by_position,
    scan_delimited_typed,
    scan_fields_by_position,
    scan_quoted_csv,
    scan_text,
    scan_text_with_source,
)

__all__ = [
    "dated_records",
    "drop_header_exact",
    "drop_header_prefix",
    "fields_by_position",
    "read_incident_csv",
    "read_table",
    "record_lines",
    "rejected_lines",
    "scan_catalog_table",
    "scan_delimited_typed",
    "scan_fields_by_position",
    "scan_quoted_csv",
    "scan_text",
    "scan_text_with_source",
    "sql_over_views",
    "typed_records",
]
