"""Readers for the panel and service-log tables, and payload landing."""

from panelspark.sources.tables import read_panel, read_table, table_path

__all__ = ["read_panel", "read_table", "table_path"]
