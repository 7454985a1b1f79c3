"""Readers and writers for the retail tables."""

from shelfcast.sources.tables import read_table, read_csv, write_csv

__all__ = ["read_table", "read_csv", "write_csv"]
