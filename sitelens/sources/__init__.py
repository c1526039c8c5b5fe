"""Declared schemas and readers for the raw site-analytics tables."""

from sitelens.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
