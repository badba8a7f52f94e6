"""Table sources and dataset sinks."""

from depotlens.sources.tables import SCHEMAS, Tables, as_tables, read_table

__all__ = ["SCHEMAS", "Tables", "as_tables", "read_table"]
