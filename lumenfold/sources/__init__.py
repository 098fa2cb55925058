"""Readers for the raw tables and text inputs, and the sinks jobs write to."""
from lumenfold.sources.tables import read_table
from lumenfold.sources.sinks import (
    store_split,
    store_table,
    write_csv,
    write_report,
    write_text_files,
    csv_line,
    output_path,
    checkpoint_root,
    cut_lineage,
)

__all__ = [
    "read_table",
    "store_split",
    "store_table",
    "write_csv",
    "write_report",
    "write_text_files",
    "csv_line",
    "output_path",
    "checkpoint_root",
    "cut_lineage",
]
