"""Readers and writers for the tables the library consumes and produces."""

from tillwise.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
