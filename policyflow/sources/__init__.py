"""Sources: the Parquet feed and target tables, and CSV extracts."""

from policyflow.sources.csv_feed import read_csv_feed
from policyflow.sources.tables import (
    EXTRACTS_TABLE,
    FEED_TABLE,
    FILES_TABLE,
    STORE_TABLES,
    read_extracts,
    read_feed,
    read_feed_files,
    read_store,
    read_table,
    table_path,
)

__all__ = [
    "EXTRACTS_TABLE",
    "FEED_TABLE",
    "FILES_TABLE",
    "STORE_TABLES",
    "read_csv_feed",
    "read_extracts",
    "read_feed",
    "read_feed_files",
    "read_store",
    "read_table",
    "table_path",
]
