"""Readers with declared schemas, a CSV reader, and table sinks."""

from metricweave.sources.schemas import SCHEMAS
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import preview, profile_columns, read_csv, read_table

__all__ = ["SCHEMAS", "read_table", "read_csv", "preview", "profile_columns", "write_table"]
