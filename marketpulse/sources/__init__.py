"""Readers with declared schemas and writers for tables and CSV folders."""

from marketpulse.sources.sinks import read_csv_folder, write_csv_folder, write_table
from marketpulse.sources.tables import read_feed_csv, read_table, table_path

__all__ = [
    "read_csv_folder",
    "read_feed_csv",
    "read_table",
    "table_path",
    "write_csv_folder",
    "write_table",
]
