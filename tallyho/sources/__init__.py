"""Table schemas, readers and writers."""

from tallyho.sources.schemas import SCHEMAS, schema_of
from tallyho.sources.tables import Tables, read_csv, read_table, read_table_stream

__all__ = ["SCHEMAS", "schema_of", "Tables", "read_csv", "read_table", "read_table_stream"]
