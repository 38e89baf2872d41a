"""Input table schemas and readers (batch and streaming)."""

from classlens.sources.schemas import SCHEMAS
from classlens.sources.tables import Tables, read_stream, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_stream", "read_table", "table_path"]
