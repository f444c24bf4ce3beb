"""Reading the source tables and writing the stored result tables."""

from topline.sources.tables import Tables, read_table
from topline.sources.store import (
    StoredTable,
    append_rows,
    read_watermarks,
    VersionedTable,
    write_market_extracts,
)

__all__ = ["Tables", "read_table", "StoredTable", "VersionedTable", "append_rows", "read_watermarks", "write_market_extracts"]
