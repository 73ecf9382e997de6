"""Reading source tables with declared schemas and writing job outputs."""

from mallmetrics.sources.tables import read_table
from mallmetrics.sources.sinks import write_csv, write_table

__all__ = ["read_table", "write_csv", "write_table"]
