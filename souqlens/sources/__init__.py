"""Readers and writers: Parquet tables with declared schemas, and headered CSV files."""
from souqlens.sources.tables import read_raw, read_table

__all__ = [ "read_raw", "read_table"]
