"""Readers and writers: project tables, landed TSV and JSON files, the landing zone."""

from tsrefinery.sources.tables import TABLES, load_tables, read_table

__all__ = ["TABLES", "load_tables", "read_table"]
