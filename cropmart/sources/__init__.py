"""Feed schemas, readers and sinks."""

from cropmart.sources.schemas import SCHEMAS, FEEDS
from cropmart.sources.tables import TableSource

__all__ = ["SCHEMAS", "FEEDS", "TableSource"]
