"""Readers for Parquet tables, CSV files and JSON catalogs, and the versioned table store."""
from martwright.sources.store import (
    append_part, open_published, publish_version, publish_view, store_table, table_folder)
from martwright.sources.tables import read_table, scan_as_stream, table_path

__all__ = ["append_part", "open_published", "publish_version", "publish_view",
           "read_table", "scan_as_stream", "store_table", "table_folder", "table_path"]
