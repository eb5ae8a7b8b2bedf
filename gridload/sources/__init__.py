"""Declared-schema readers and writers for source, target and control tables."""

from gridload.sources.tables import SourceTables, read_table, table_path
from gridload.sources.sinks import write_table

__all__ = ["SourceTables", "read_table", "table_path", "write_table"]
