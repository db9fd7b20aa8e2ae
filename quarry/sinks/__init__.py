"""Writers: delimited and row text, gzip, JSON lines, single files, catalog tables."""

from quarry.sinks.files import (
    FAIL_IF_EXISTS,
    OVERWRITE,
    insert_overwrite,
    refuse_overwriting_inputs,
    write_delimited,
    write_json_lines,
    write_lines,
    write_row_text,
)

__all__ = [
    "FAIL_IF_EXISTS",
    "OVERWRITE",
    "insert_overwrite",
    "refuse_overwriting_inputs",
    "write_delimited",
    "write_json_lines",
    "write_lines",
    "write_row_text",
]
