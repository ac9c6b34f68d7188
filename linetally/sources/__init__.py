"""Reading line tables and raw text files, and writing text output."""

from linetally.sources.lines import (
    LINE_SCHEMA,
    land_raw_lines,
    read_line_tables,
    read_text_files,
)
from linetally.sources.sinks import (
    key_value_lines,
    record_lines,
    write_key_values,
    write_lines,
    write_records,
    write_table,
)
from linetally.sources.tables import new_folder, read_table, spread

__all__ = [
    "LINE_SCHEMA",
    "key_value_lines",
    "land_raw_lines",
    "new_folder",
    "read_line_tables",
    "read_table",
    "read_text_files",
    "record_lines",
    "spread",
    "write_key_values",
    "write_lines",
    "write_records",
    "write_table",
]
