"""Readers: Parquet tables, JSON-lines dumps, stream folders, snapshot files, logs, CSV and corpora."""

from trendloom.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
