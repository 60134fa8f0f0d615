"""Readers and writers: named tables, the change-record stream, the vector collection."""

from vectorfeed.sources.tables import read_table

__all__ = ["read_table"]
