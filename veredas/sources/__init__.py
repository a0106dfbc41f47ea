"""Scans of raw tables (with their file order), landing, and sinks."""

from veredas.sources.raw import ORDER_COL, read_raw_table, table_path
from veredas.sources.sinks import write_csv, write_parquet

__all__ = ["ORDER_COL", "read_raw_table", "table_path", "write_csv", "write_parquet"]
