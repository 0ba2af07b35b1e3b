"""Table schemas, the warehouse loader, the JDBC source, Parquet export and result sinks."""

from tickerlake.sources.schemas import RESPONSE_SCHEMAS, TABLE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse

__all__ = ["RESPONSE_SCHEMAS", "TABLE_SCHEMAS", "Warehouse"]
